-- profile_tables: rows, and NULLs and distinct values of the first column, per source table.
, prof AS (
    SELECT 'countries' AS table_name, 'object' AS kind, 8 AS columns, count(*) AS row_count, 'countryid' AS pk_column, count(*) - count(countryid) AS pk_null_count, count(DISTINCT countryid) AS pk_distinct_count FROM countries
    UNION ALL SELECT 'stateprovinces', 'object', 8, count(*), 'stateprovinceid', count(*) - count(stateprovinceid), count(DISTINCT stateprovinceid) FROM stateprovinces
    UNION ALL SELECT 'cities', 'object', 6, count(*), 'cityid', count(*) - count(cityid), count(DISTINCT cityid) FROM cities
    UNION ALL SELECT 'customercategories', 'object', 4, count(*), 'customercategoryid', count(*) - count(customercategoryid), count(DISTINCT customercategoryid) FROM customercategories
    UNION ALL SELECT 'deliverymethods', 'object', 4, count(*), 'deliverymethodid', count(*) - count(deliverymethodid), count(DISTINCT deliverymethodid) FROM deliverymethods
    UNION ALL SELECT 'paymentmethods', 'object', 4, count(*), 'paymentmethodid', count(*) - count(paymentmethodid), count(DISTINCT paymentmethodid) FROM paymentmethods
    UNION ALL SELECT 'people', 'object', 10, count(*), 'personid', count(*) - count(personid), count(DISTINCT personid) FROM people
    UNION ALL SELECT 'stockitems', 'object', 12, count(*), 'stockitemid', count(*) - count(stockitemid), count(DISTINCT stockitemid) FROM stockitems
    UNION ALL SELECT 'customers', 'object', 19, count(*), 'customerid', count(*) - count(customerid), count(DISTINCT customerid) FROM customers
    UNION ALL SELECT 'customertransactions', 'event', 14, count(*), 'customertransactionid', count(*) - count(customertransactionid), count(DISTINCT customertransactionid) FROM customertransactions
    UNION ALL SELECT 'invoices', 'event', 21, count(*), 'invoiceid', count(*) - count(invoiceid), count(DISTINCT invoiceid) FROM invoices
    UNION ALL SELECT 'invoicelines', 'event', 13, count(*), 'invoicelineid', count(*) - count(invoicelineid), count(DISTINCT invoicelineid) FROM invoicelines)
SELECT table_name, kind, CAST(columns AS INTEGER) AS columns, CAST(row_count AS BIGINT) AS row_count, pk_column,
       CAST(pk_null_count AS BIGINT) AS pk_null_count, CAST(pk_distinct_count AS BIGINT) AS pk_distinct_count,
       CASE WHEN row_count = 0 THEN NULL ELSE pk_distinct_count * 100.0 / row_count END AS pk_uniqueness_pct,
       CAST(NULL AS VARCHAR) AS error
FROM prof ORDER BY table_name
