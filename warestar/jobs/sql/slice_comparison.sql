-- slice_comparison: headline figures of five slices side by side.
SELECT 1 AS slice, s.*, i.* FROM
    (SELECT coalesce(sum(extendedprice), 0) AS revenue, coalesce(sum(lineprofit), 0) AS profit,
            coalesce(sum(quantity), 0) AS qty, count(DISTINCT customerkey) AS active_customers,
            count(DISTINCT productkey) AS products_sold
     FROM sales_star WHERE year BETWEEN 2013 AND 2016) s,
    (SELECT count(*) AS invoices, coalesce(avg(invoiceamount), 0) AS avg_invoice,
            coalesce(avg(paymentdelay_days), 0) AS avg_delay, coalesce(sum(outstandingbalance), 0) AS outstanding
     FROM invoice_star WHERE year BETWEEN 2013 AND 2016
       AND TRUE) i
UNION ALL
SELECT 2 AS slice, s.*, i.* FROM
    (SELECT coalesce(sum(extendedprice), 0) AS revenue, coalesce(sum(lineprofit), 0) AS profit,
            coalesce(sum(quantity), 0) AS qty, count(DISTINCT customerkey) AS active_customers,
            count(DISTINCT productkey) AS products_sold
     FROM sales_star WHERE year BETWEEN 2014 AND 2015 AND category IN ('Corporate', 'No|Such') AND salesterritory IN ('Islands', 'Highlands')) s,
    (SELECT count(*) AS invoices, coalesce(avg(invoiceamount), 0) AS avg_invoice,
            coalesce(avg(paymentdelay_days), 0) AS avg_delay, coalesce(sum(outstandingbalance), 0) AS outstanding
     FROM invoice_star WHERE year BETWEEN 2014 AND 2015 AND category IN ('Corporate', 'No|Such') AND salesterritory IN ('Islands', 'Highlands')
       AND TRUE) i
UNION ALL
SELECT 3 AS slice, s.*, i.* FROM
    (SELECT coalesce(sum(extendedprice), 0) AS revenue, coalesce(sum(lineprofit), 0) AS profit,
            coalesce(sum(quantity), 0) AS qty, count(DISTINCT customerkey) AS active_customers,
            count(DISTINCT productkey) AS products_sold
     FROM sales_star WHERE year BETWEEN 2013 AND 2016) s,
    (SELECT count(*) AS invoices, coalesce(avg(invoiceamount), 0) AS avg_invoice,
            coalesce(avg(paymentdelay_days), 0) AS avg_delay, coalesce(sum(outstandingbalance), 0) AS outstanding
     FROM invoice_star WHERE year BETWEEN 2013 AND 2016
       AND delivery_method IN ('Post', 'Road Freight')) i
UNION ALL
SELECT 4 AS slice, s.*, i.* FROM
    (SELECT coalesce(sum(extendedprice), 0) AS revenue, coalesce(sum(lineprofit), 0) AS profit,
            coalesce(sum(quantity), 0) AS qty, count(DISTINCT customerkey) AS active_customers,
            count(DISTINCT productkey) AS products_sold
     FROM sales_star WHERE year = 2016 AND category = 'Agent') s,
    (SELECT count(*) AS invoices, coalesce(avg(invoiceamount), 0) AS avg_invoice,
            coalesce(avg(paymentdelay_days), 0) AS avg_delay, coalesce(sum(outstandingbalance), 0) AS outstanding
     FROM invoice_star WHERE year = 2016 AND category = 'Agent'
       AND delivery_method = 'Courier') i
UNION ALL
SELECT 5 AS slice, s.*, i.* FROM
    (SELECT coalesce(sum(extendedprice), 0) AS revenue, coalesce(sum(lineprofit), 0) AS profit,
            coalesce(sum(quantity), 0) AS qty, count(DISTINCT customerkey) AS active_customers,
            count(DISTINCT productkey) AS products_sold
     FROM sales_star WHERE year BETWEEN 2020 AND 2021) s,
    (SELECT count(*) AS invoices, coalesce(avg(invoiceamount), 0) AS avg_invoice,
            coalesce(avg(paymentdelay_days), 0) AS avg_delay, coalesce(sum(outstandingbalance), 0) AS outstanding
     FROM invoice_star WHERE year BETWEEN 2020 AND 2021
       AND TRUE) i
