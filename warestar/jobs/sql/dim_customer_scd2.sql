-- dim_customer_scd2: final query over the shared star definitions.
SELECT * FROM dimcustomer ORDER BY customerid, version
