-- Dates, customers, territories and delivery methods, each by any of its drill steps.
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(customer) = 0 THEN 'customer' END,
                 CASE WHEN grouping(salesterritory) = 0 THEN 'salesterritory' END,
                 CASE WHEN grouping(delivery_method) = 0 THEN 'delivery_method' END) AS levels,
       year, month, category, customer, salesterritory, delivery_method, count(*) AS invoices,
       CAST(coalesce(sum(invoiceamount), 0) AS DECIMAL(28,2)) AS invoiced,
       CAST(coalesce(sum(outstandingbalance), 0) AS DECIMAL(28,2)) AS outstanding
FROM invoice_star
GROUP BY ROLLUP (year, month), ROLLUP (category, customer), ROLLUP (salesterritory), ROLLUP (delivery_method)
