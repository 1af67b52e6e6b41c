-- row_fingerprint: final query over the shared star definitions.
SELECT customerid, md5(coalesce(customername, '') || '|' || coalesce(category, '')) AS fingerprint
FROM stg_cust_l WHERE load_no = (SELECT max(load_no) FROM stg_cust_l)
