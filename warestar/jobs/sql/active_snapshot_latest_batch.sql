-- active_snapshot_latest_batch: keys of the last customers extract that are new or changed since the one before.
, cx AS (SELECT DISTINCT extractedat FROM customers),
cx_rank AS (SELECT extractedat, row_number() OVER (ORDER BY extractedat DESC) AS n FROM cx),
c_prev AS (SELECT c.* EXCLUDE (extractedat) FROM customers c JOIN cx_rank r USING (extractedat) WHERE r.n = 2),
c_new AS (SELECT c.* EXCLUDE (extractedat) FROM customers c JOIN cx_rank r USING (extractedat) WHERE r.n = 1)
SELECT n.customerid, n.customername, n.customercategoryid, n.deliverycityid,
       CASE WHEN p.customerid IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS change_op
FROM c_new n LEFT JOIN c_prev p ON p.customerid = n.customerid
WHERE p.customerid IS NULL OR n IS DISTINCT FROM p
ORDER BY n.customerid
