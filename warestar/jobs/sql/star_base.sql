-- Shared definitions for checking the star-schema jobs with DuckDB over the
-- source tables (registered as views under their own names). Each check file
-- appends one final SELECT to these definitions.
WITH
ext AS (
    SELECT DISTINCT extractedat FROM (
        SELECT extractedat FROM people UNION ALL SELECT extractedat FROM customers
        UNION ALL SELECT extractedat FROM stockitems)),
loads AS (SELECT extractedat AS eff, CAST(row_number() OVER (ORDER BY extractedat) AS INTEGER) AS load_no FROM ext),
stg_emp_l AS (
    SELECT DISTINCT ON (personid, load_no) l.load_no, l.eff, CAST(personid AS BIGINT) AS personid,
           NULLIF(regexp_replace(fullname, '{WS}', '', 'g'), '') AS fullname,
           CAST(issalesperson AS INTEGER) AS issalesperson
    FROM people p JOIN loads l ON p.extractedat = l.eff),
cats AS (
    SELECT DISTINCT ON (customercategoryid) customercategoryid,
           NULLIF(regexp_replace(customercategoryname, '{WS}', '', 'g'), '') AS category
    FROM customercategories),
stg_cust_l AS (
    SELECT DISTINCT ON (c.customerid, load_no) l.load_no, l.eff, CAST(c.customerid AS BIGINT) AS customerid,
           NULLIF(regexp_replace(c.customername, '{WS}', '', 'g'), '') AS customername,
           k.category, CAST(c.deliverycityid AS BIGINT) AS deliverycityid
    FROM customers c JOIN loads l ON c.extractedat = l.eff
    LEFT JOIN cats k ON k.customercategoryid = c.customercategoryid),
stg_prod_l AS (
    SELECT DISTINCT ON (stockitemid, load_no) l.load_no, l.eff, CAST(stockitemid AS BIGINT) AS stockitemid,
           NULLIF(regexp_replace(stockitemname, '{WS}', '', 'g'), '') AS stockitemname,
           NULLIF(regexp_replace(brand, '{WS}', '', 'g'), '') AS brand
    FROM stockitems s JOIN loads l ON s.extractedat = l.eff),
stg_loc AS (
    SELECT DISTINCT ON (ci.cityid) CAST(ci.cityid AS BIGINT) AS locationid,
           NULLIF(regexp_replace(ci.cityname, '{WS}', '', 'g'), '') AS city,
           NULLIF(regexp_replace(sp.stateprovincename, '{WS}', '', 'g'), '') AS state,
           NULLIF(regexp_replace(co.ountryname, '{WS}', '', 'g'), '') AS country,
           NULLIF(regexp_replace(sp.salesterritory, '{WS}', '', 'g'), '') AS salesterritory
    FROM cities ci LEFT JOIN stateprovinces sp ON sp.stateprovinceid = ci.stateprovinceid
    LEFT JOIN countries co ON co.countryid = sp.countryid),
stg_loc_l AS (SELECT l.load_no, l.eff, s.* FROM stg_loc s, loads l),
stg_dm_l AS (
    SELECT l.load_no, l.eff, CAST(deliverymethodid AS INTEGER) AS deliverymethodid,
           NULLIF(regexp_replace(deliverymethodname, '{WS}', '', 'g'), '') AS deliverymethodname
    FROM deliverymethods, loads l),
stg_pm_l AS (
    SELECT l.load_no, l.eff, CAST(paymentmethodid AS INTEGER) AS paymentmethodid,
           NULLIF(regexp_replace(paymentmethodname, '{WS}', '', 'g'), '') AS paymentmethodname
    FROM paymentmethods, loads l),
emp_o AS (
    SELECT * FROM (
        SELECT *, lag(load_no) OVER w AS p_load, lag(fullname) OVER w AS p_a, lag(issalesperson) OVER w AS p_b
        FROM stg_emp_l WHERE personid IS NOT NULL WINDOW w AS (PARTITION BY personid ORDER BY load_no))
    WHERE p_load IS NULL OR p_a IS DISTINCT FROM fullname OR p_b IS DISTINCT FROM issalesperson),
dimemployee AS (
    SELECT CAST(row_number() OVER (ORDER BY load_no, personid) AS BIGINT) AS employeekey, personid, fullname,
           issalesperson, CAST(row_number() OVER w AS INTEGER) AS version, eff AS date_from,
           lead(eff) OVER w AS date_to
    FROM emp_o WINDOW w AS (PARTITION BY personid ORDER BY load_no)),
cust_o AS (
    SELECT * FROM (
        SELECT *, lag(load_no) OVER w AS p_load, lag(customername) OVER w AS p_a, lag(category) OVER w AS p_b
        FROM stg_cust_l WHERE customerid IS NOT NULL WINDOW w AS (PARTITION BY customerid ORDER BY load_no))
    WHERE p_load IS NULL OR p_a IS DISTINCT FROM customername OR p_b IS DISTINCT FROM category),
dimcustomer AS (
    SELECT CAST(row_number() OVER (ORDER BY load_no, customerid) AS BIGINT) AS customerkey, customerid,
           customername, category, CAST(row_number() OVER w AS INTEGER) AS version, eff AS date_from,
           lead(eff) OVER w AS date_to
    FROM cust_o WINDOW w AS (PARTITION BY customerid ORDER BY load_no)),
prod_o AS (
    SELECT * FROM (
        SELECT *, lag(load_no) OVER w AS p_load, lag(stockitemname) OVER w AS p_a, lag(brand) OVER w AS p_b
        FROM stg_prod_l WHERE stockitemid IS NOT NULL WINDOW w AS (PARTITION BY stockitemid ORDER BY load_no))
    WHERE p_load IS NULL OR p_a IS DISTINCT FROM stockitemname OR p_b IS DISTINCT FROM brand),
dimproduct AS (
    SELECT CAST(row_number() OVER (ORDER BY load_no, stockitemid) AS BIGINT) AS productkey, stockitemid,
           stockitemname, brand, CAST(row_number() OVER w AS INTEGER) AS version, eff AS date_from,
           lead(eff) OVER w AS date_to
    FROM prod_o WINDOW w AS (PARTITION BY stockitemid ORDER BY load_no)),
loc_o AS (
    SELECT * FROM (
        SELECT *, lag(load_no) OVER w AS p_load, lag(city) OVER w AS p_a, lag(state) OVER w AS p_b,
               lag(country) OVER w AS p_c, lag(salesterritory) OVER w AS p_d
        FROM stg_loc_l WHERE locationid IS NOT NULL WINDOW w AS (PARTITION BY locationid ORDER BY load_no))
    WHERE p_load IS NULL OR p_a IS DISTINCT FROM city OR p_b IS DISTINCT FROM state
       OR p_c IS DISTINCT FROM country OR p_d IS DISTINCT FROM salesterritory),
dimlocation AS (
    SELECT CAST(row_number() OVER (ORDER BY load_no, locationid) AS BIGINT) AS locationkey, locationid, city,
           state, country, salesterritory, CAST(row_number() OVER w AS INTEGER) AS version, eff AS date_from,
           lead(eff) OVER w AS date_to
    FROM loc_o WINDOW w AS (PARTITION BY locationid ORDER BY load_no)),
dm_o AS (
    SELECT * FROM (
        SELECT *, lag(load_no) OVER w AS p_load, lag(deliverymethodname) OVER w AS p_a
        FROM stg_dm_l WHERE deliverymethodid IS NOT NULL WINDOW w AS (PARTITION BY deliverymethodid ORDER BY load_no))
    WHERE p_load IS NULL OR p_a IS DISTINCT FROM deliverymethodname),
dimdeliverymethod AS (
    SELECT CAST(row_number() OVER (ORDER BY load_no, deliverymethodid) AS BIGINT) AS deliverymethodkey,
           deliverymethodid, deliverymethodname, CAST(row_number() OVER w AS INTEGER) AS version,
           eff AS date_from, lead(eff) OVER w AS date_to
    FROM dm_o WINDOW w AS (PARTITION BY deliverymethodid ORDER BY load_no)),
pm_o AS (
    SELECT * FROM (
        SELECT *, lag(load_no) OVER w AS p_load, lag(paymentmethodname) OVER w AS p_a
        FROM stg_pm_l WHERE paymentmethodid IS NOT NULL WINDOW w AS (PARTITION BY paymentmethodid ORDER BY load_no))
    WHERE p_load IS NULL OR p_a IS DISTINCT FROM paymentmethodname),
dimpaymentmethod AS (
    SELECT CAST(row_number() OVER (ORDER BY load_no, paymentmethodid) AS BIGINT) AS paymentmethodkey,
           paymentmethodid, paymentmethodname, CAST(row_number() OVER w AS INTEGER) AS version,
           eff AS date_from, lead(eff) OVER w AS date_to
    FROM pm_o WINDOW w AS (PARTITION BY paymentmethodid ORDER BY load_no)),
inv AS (SELECT DISTINCT ON (invoiceid) * FROM invoices ORDER BY invoiceid, lasteditedwhen DESC),
lns AS (SELECT DISTINCT ON (invoicelineid) * FROM invoicelines ORDER BY invoicelineid, lasteditedwhen DESC),
cust_city AS (
    SELECT DISTINCT ON (customerid) customerid, CAST(deliverycityid AS BIGINT) AS deliverycityid
    FROM customers WHERE extractedat = (SELECT max(extractedat) FROM customers)),
stg_fact_sales AS (
    SELECT CAST(l.invoicelineid AS BIGINT) AS saleskey, CAST(l.invoiceid AS BIGINT) AS invoiceid, i.invoicedate,
           CAST(i.salespersonpersonid AS BIGINT) AS salespersonpersonid,
           CAST(i.accountspersonid AS BIGINT) AS accountspersonid, CAST(i.customerid AS BIGINT) AS customerid,
           CAST(l.stockitemid AS BIGINT) AS stockitemid, c.deliverycityid,
           CAST(i.deliverymethodid AS INTEGER) AS deliverymethodid, CAST(l.quantity AS INTEGER) AS quantity,
           CAST(l.unitprice AS DECIMAL(18,2)) AS unitprice, CAST(l.taxamount AS DECIMAL(18,2)) AS taxamount,
           CAST(l.extendedprice AS DECIMAL(18,2)) AS extendedprice,
           CAST(l.lineprofit AS DECIMAL(18,2)) AS lineprofit
    FROM lns l JOIN inv i ON i.invoiceid = l.invoiceid
    LEFT JOIN cust_city c ON c.customerid = i.customerid),
amounts AS (
    SELECT invoiceid, CAST(coalesce(sum(extendedprice), 0) AS DECIMAL(28,2)) AS invoiceamount
    FROM stg_fact_sales GROUP BY invoiceid),
tx_rollup AS (
    SELECT CAST(invoiceid AS BIGINT) AS invoiceid,
           CAST(coalesce(sum(outstandingbalance), 0) AS DECIMAL(28,2)) AS outstandingbalance,
           max(finalizationdate) AS last_finalization, min(transactiondate) AS first_transaction
    FROM customertransactions WHERE invoiceid IS NOT NULL GROUP BY invoiceid),
stg_fact_invoices AS (
    SELECT CAST(i.invoiceid AS BIGINT) AS invoiceid, i.invoicedate,
           CAST(i.salespersonpersonid AS BIGINT) AS salespersonpersonid,
           CAST(i.accountspersonid AS BIGINT) AS accountspersonid, CAST(i.customerid AS BIGINT) AS customerid,
           c.deliverycityid, CAST(i.deliverymethodid AS INTEGER) AS deliverymethodid, a.invoiceamount,
           CAST(coalesce(date_diff('day', i.invoicedate, r.last_finalization), 0) AS INTEGER) AS paymentdelay_days,
           CAST(coalesce(r.outstandingbalance, 0) AS DECIMAL(28,2)) AS outstandingbalance
    FROM inv i LEFT JOIN amounts a ON a.invoiceid = i.invoiceid
    LEFT JOIN tx_rollup r ON r.invoiceid = i.invoiceid
    LEFT JOIN cust_city c ON c.customerid = i.customerid),
cur_emp AS (SELECT * FROM dimemployee WHERE date_to IS NULL),
cur_cust AS (SELECT * FROM dimcustomer WHERE date_to IS NULL),
cur_prod AS (SELECT * FROM dimproduct WHERE date_to IS NULL),
cur_loc AS (SELECT * FROM dimlocation WHERE date_to IS NULL),
cur_dm AS (SELECT * FROM dimdeliverymethod WHERE date_to IS NULL),
factsales AS (
    SELECT s.saleskey, s.invoiceid,
           CAST(year(s.invoicedate) * 10000 + month(s.invoicedate) * 100 + day(s.invoicedate) AS INTEGER) AS datekey,
           e.employeekey, c.customerkey, p.productkey, l.locationkey, s.quantity,
           CAST(s.unitprice AS DECIMAL(10,2)) AS unitprice, CAST(s.taxamount AS DECIMAL(10,2)) AS taxamount,
           CAST(s.extendedprice AS DECIMAL(10,2)) AS extendedprice,
           CAST(s.lineprofit AS DECIMAL(10,2)) AS lineprofit
    FROM stg_fact_sales s
    LEFT JOIN cur_emp e ON e.personid = s.salespersonpersonid
    LEFT JOIN cur_cust c ON c.customerid = s.customerid
    LEFT JOIN cur_prod p ON p.stockitemid = s.stockitemid
    LEFT JOIN cur_loc l ON l.locationid = s.deliverycityid),
factinvoices AS (
    SELECT s.invoiceid AS invoicefactkey, s.invoiceid,
           CAST(year(s.invoicedate) * 10000 + month(s.invoicedate) * 100 + day(s.invoicedate) AS INTEGER) AS datekey,
           e.employeekey, c.customerkey, l.locationkey, a.employeekey AS accountsemployeekey,
           d.deliverymethodkey, s.paymentdelay_days, CAST(s.invoiceamount AS DECIMAL(10,2)) AS invoiceamount,
           CAST(s.outstandingbalance AS DECIMAL(10,2)) AS outstandingbalance
    FROM stg_fact_invoices s
    LEFT JOIN cur_emp e ON e.personid = s.salespersonpersonid
    LEFT JOIN cur_emp a ON a.personid = s.accountspersonid
    LEFT JOIN cur_cust c ON c.customerid = s.customerid
    LEFT JOIN cur_loc l ON l.locationid = s.deliverycityid
    LEFT JOIN cur_dm d ON d.deliverymethodid = s.deliverymethodid),
cal_bounds AS (
    SELECT coalesce(min(year(invoicedate)), 2013) AS y0, coalesce(max(year(invoicedate)), 2016) AS y1
    FROM stg_fact_invoices),
dimdate AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS datekey, CAST(d AS DATE) AS date,
           CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
    FROM (SELECT unnest(generate_series(make_date(y0, 1, 1), make_date(y1, 12, 31), INTERVAL 1 DAY)) AS d
          FROM cal_bounds)),
sales_star AS (
    SELECT f.saleskey, f.invoiceid, d.date, d.year, d.month, c.customername AS customer, c.category,
           l.salesterritory, l.country, p.stockitemname AS product, p.brand, e.fullname AS salesperson,
           e.issalesperson, f.quantity, f.extendedprice, f.lineprofit, f.customerkey, f.productkey
    FROM factsales f JOIN dimdate d ON d.datekey = f.datekey
    JOIN cur_cust c ON c.customerkey = f.customerkey JOIN cur_loc l ON l.locationkey = f.locationkey
    JOIN cur_prod p ON p.productkey = f.productkey JOIN cur_emp e ON e.employeekey = f.employeekey
    WHERE d.year BETWEEN {Y0} AND {Y1} {SALES_FILTER}),
invoice_star AS (
    SELECT f.invoiceid, d.year, d.month, c.customername AS customer, c.category, l.salesterritory,
           dm.deliverymethodname AS delivery_method, e.fullname AS salesperson, f.invoiceamount,
           f.paymentdelay_days, f.outstandingbalance
    FROM factinvoices f JOIN dimdate d ON d.datekey = f.datekey
    JOIN cur_cust c ON c.customerkey = f.customerkey JOIN cur_loc l ON l.locationkey = f.locationkey
    LEFT JOIN cur_dm dm ON dm.deliverymethodkey = f.deliverymethodkey
    LEFT JOIN cur_emp e ON e.employeekey = f.employeekey
    WHERE d.year BETWEEN {Y0} AND {Y1})
