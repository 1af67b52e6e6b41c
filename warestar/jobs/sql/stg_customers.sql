-- stg_customers: final query over the shared star definitions.
SELECT customerid, customername, category, deliverycityid FROM stg_cust_l WHERE load_no = (SELECT max(load_no) FROM stg_cust_l)
