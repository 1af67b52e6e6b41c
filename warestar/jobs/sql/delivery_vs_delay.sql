-- delivery_vs_delay: final query over the shared star definitions.
SELECT coalesce(delivery_method, '(none)') AS delivery_method, paymentdelay_days, invoiceamount
FROM invoice_star WHERE paymentdelay_days IS NOT NULL
