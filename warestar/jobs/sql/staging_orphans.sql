-- staging_orphans: final query over the shared star definitions.
SELECT CAST(count(*) AS BIGINT) AS orphans FROM stg_fact_sales s
WHERE s.customerid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM stg_cust_l c WHERE c.load_no = (SELECT max(load_no) FROM stg_cust_l) AND c.customerid = s.customerid)
