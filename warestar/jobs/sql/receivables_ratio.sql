-- receivables_ratio: final query over the shared star definitions.
SELECT outstanding, invoiced,
       CASE WHEN invoiced = 0 THEN 0.0 ELSE CAST(outstanding AS DOUBLE) / CAST(invoiced AS DOUBLE) * 100 END AS outstanding_pct
FROM (SELECT CAST(coalesce(sum(outstandingbalance), 0) AS DECIMAL(20,2)) AS outstanding,
             CAST(coalesce(sum(invoiceamount), 0) AS DECIMAL(20,2)) AS invoiced FROM invoice_star)
