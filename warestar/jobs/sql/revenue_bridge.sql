-- Every source line with the reason for which the dashboard shows it or not.
, ranked AS (
    SELECT l.*, i.invoiceid IS NOT NULL AS known, year(i.invoicedate) AS yr,
           row_number() OVER (PARTITION BY l.invoicelineid, i.invoiceid IS NOT NULL ORDER BY l.lasteditedwhen DESC) AS place
    FROM invoicelines l LEFT JOIN inv i ON i.invoiceid = l.invoiceid)
SELECT CAST(yr AS INTEGER) AS year,
       CASE WHEN NOT known THEN 'unknown_invoice' WHEN place > 1 THEN 'repeated' WHEN customerkey IS NULL THEN 'no_customer'
            WHEN locationkey IS NULL THEN 'no_location' WHEN productkey IS NULL THEN 'no_product'
            WHEN employeekey IS NULL THEN 'no_salesperson' ELSE 'shown' END AS reason,
       count(*) AS lines, CAST(coalesce(sum(r.extendedprice), 0) AS DECIMAL(28,2)) AS revenue
FROM ranked r LEFT JOIN factsales f ON f.saleskey = r.invoicelineid
GROUP BY 1, 2
