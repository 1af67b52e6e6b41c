-- delay_box_stats: final query over the shared star definitions.
SELECT coalesce(delivery_method, '(none)') AS delivery_method, CAST(count(*) AS BIGINT) AS n,
       CAST(min(paymentdelay_days) AS DOUBLE) AS min,
       CAST(quantile_cont(paymentdelay_days, 0.25) AS DOUBLE) AS q1,
       CAST(quantile_cont(paymentdelay_days, 0.5) AS DOUBLE) AS median,
       CAST(quantile_cont(paymentdelay_days, 0.75) AS DOUBLE) AS q3,
       CAST(max(paymentdelay_days) AS DOUBLE) AS max
FROM invoice_star WHERE paymentdelay_days IS NOT NULL GROUP BY 1 ORDER BY 1
