-- snapshot_diff_customers: inserts, updates and deletes between the first two customers extracts.
, cx AS (SELECT DISTINCT extractedat FROM customers),
cx_rank AS (SELECT extractedat, row_number() OVER (ORDER BY extractedat) AS n FROM cx),
c_prev AS (SELECT c.* EXCLUDE (extractedat) FROM customers c JOIN cx_rank r USING (extractedat) WHERE r.n = 1),
c_new AS (SELECT c.* EXCLUDE (extractedat) FROM customers c JOIN cx_rank r USING (extractedat) WHERE r.n = 2),
pairs AS (SELECT n AS nrow, p AS prow, coalesce(n.customerid, p.customerid) AS customerid
          FROM c_new n FULL OUTER JOIN c_prev p ON n.customerid = p.customerid)
SELECT customerid,
       CASE WHEN prow.customerid IS NULL THEN 'INSERT' WHEN nrow.customerid IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change_op,
       CASE WHEN nrow.customerid IS NULL THEN prow.customername ELSE nrow.customername END AS customername,
       CASE WHEN nrow.customerid IS NULL THEN prow.customercategoryid ELSE nrow.customercategoryid END AS customercategoryid,
       CASE WHEN nrow.customerid IS NULL THEN prow.deliverycityid ELSE nrow.deliverycityid END AS deliverycityid,
       CASE WHEN nrow.customerid IS NULL THEN prow.validfrom ELSE nrow.validfrom END AS validfrom
FROM pairs
WHERE prow.customerid IS NULL OR nrow.customerid IS NULL OR nrow IS DISTINCT FROM prow
ORDER BY customerid
