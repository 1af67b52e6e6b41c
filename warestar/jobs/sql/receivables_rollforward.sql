-- receivables_rollforward: movements of each customer's open balance between daily ledger extracts.
, stamps AS (SELECT extractedat AS load_at, lag(extractedat) OVER (ORDER BY extractedat) AS before
             FROM (SELECT DISTINCT extractedat FROM customertransactionextracts)),
new_rows AS (SELECT s.load_at, x.customerid, x.customertransactionid AS id, x.outstandingbalance AS b
             FROM stamps s JOIN customertransactionextracts x ON x.extractedat = s.load_at),
old_rows AS (SELECT s.load_at, x.customerid, x.customertransactionid AS id, x.outstandingbalance AS b
             FROM stamps s JOIN customertransactionextracts x ON x.extractedat = s.before)
SELECT load_at AS extractedat, customerid, coalesce(sum(o.b), 0) AS opening,
       coalesce(sum(n.b) FILTER (o.id IS NULL), 0) AS added,
       coalesce(sum(n.b - o.b) FILTER (o.id IS NOT NULL AND n.id IS NOT NULL), 0) AS changed,
       coalesce(-sum(o.b) FILTER (n.id IS NULL), 0) AS removed, coalesce(sum(n.b), 0) AS closing
FROM new_rows n FULL JOIN old_rows o USING (load_at, customerid, id) GROUP BY load_at, customerid
