-- unmapped_at_load: final query over the shared star definitions.
SELECT 'factsales' AS fact, 'salespersonpersonid' AS business_key, 'employeekey' AS surrogate_key,
       CAST(count(*) FILTER (WHERE s.salespersonpersonid IS NOT NULL AND f.employeekey IS NULL) AS BIGINT) AS unmapped
FROM stg_fact_sales s JOIN factsales f ON f.saleskey = s.saleskey
UNION ALL SELECT 'factsales', 'customerid', 'customerkey', count(*) FILTER (WHERE s.customerid IS NOT NULL AND f.customerkey IS NULL)
FROM stg_fact_sales s JOIN factsales f ON f.saleskey = s.saleskey
UNION ALL SELECT 'factsales', 'stockitemid', 'productkey', count(*) FILTER (WHERE s.stockitemid IS NOT NULL AND f.productkey IS NULL)
FROM stg_fact_sales s JOIN factsales f ON f.saleskey = s.saleskey
UNION ALL SELECT 'factsales', 'deliverycityid', 'locationkey', count(*) FILTER (WHERE s.deliverycityid IS NOT NULL AND f.locationkey IS NULL)
FROM stg_fact_sales s JOIN factsales f ON f.saleskey = s.saleskey
UNION ALL SELECT 'factinvoices', 'customerid', 'customerkey', count(*) FILTER (WHERE s.customerid IS NOT NULL AND f.customerkey IS NULL)
FROM stg_fact_invoices s JOIN factinvoices f ON f.invoiceid = s.invoiceid
UNION ALL SELECT 'factinvoices', 'deliverymethodid', 'deliverymethodkey', count(*) FILTER (WHERE s.deliverymethodid IS NOT NULL AND f.deliverymethodkey IS NULL)
FROM stg_fact_invoices s JOIN factinvoices f ON f.invoiceid = s.invoiceid
