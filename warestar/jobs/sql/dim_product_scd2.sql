-- dim_product_scd2: final query over the shared star definitions.
SELECT * FROM dimproduct ORDER BY stockitemid, version
