-- dim_employee_scd2: final query over the shared star definitions.
SELECT * FROM dimemployee ORDER BY personid, version
