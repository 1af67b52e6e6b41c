-- dim_date: final query over the shared star definitions.
SELECT * FROM dimdate ORDER BY datekey
