-- payment_delay_distribution: final query over the shared star definitions.
SELECT paymentdelay_days FROM invoice_star WHERE paymentdelay_days IS NOT NULL
