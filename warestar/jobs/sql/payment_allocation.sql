-- Overlaps of a customer's payments and dues, both laid end to end.
, due AS (
    SELECT customerid, invoiceid, min(transactiondate) FILTER (transactiontypeid = 1) AS since, sum(transactionamount) AS due
    FROM customertransactions WHERE invoiceid IS NOT NULL AND transactiontypeid IN (1, 2)
    GROUP BY 1, 2 HAVING count(*) FILTER (transactiontypeid = 1) > 0 AND sum(transactionamount) > 0),
dues AS (SELECT *, sum(due) OVER (PARTITION BY customerid ORDER BY since, invoiceid) AS upto FROM due),
pays AS (
    SELECT customertransactionid, customerid, -transactionamount AS worth,
           sum(-transactionamount) OVER (PARTITION BY customerid ORDER BY transactiondate, customertransactionid) AS upto
    FROM customertransactions WHERE transactiontypeid = 2 AND invoiceid IS NULL AND transactionamount < 0),
total AS (SELECT customerid, sum(due) AS due FROM due GROUP BY 1)
SELECT p.customertransactionid, d.invoiceid, p.customerid,
       CAST(least(p.upto, d.upto) - greatest(p.upto - p.worth, d.upto - d.due) AS DECIMAL(28,2)) AS amount
FROM pays p JOIN dues d ON d.customerid = p.customerid AND least(p.upto, d.upto) > greatest(p.upto - p.worth, d.upto - d.due)
UNION ALL
SELECT p.customertransactionid, NULL, p.customerid,
       CAST(p.upto - greatest(p.upto - p.worth, coalesce(t.due, 0)) AS DECIMAL(28,2))
FROM pays p LEFT JOIN total t ON t.customerid = p.customerid WHERE p.upto > coalesce(t.due, 0)
