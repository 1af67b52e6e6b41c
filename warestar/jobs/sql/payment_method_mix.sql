-- payment_method_mix: amount received per year and payment method, with its share of the year.
SELECT year, r.paymentmethodid, m.paymentmethodname AS payment_method, received, year_total,
       CASE WHEN year_total = 0 THEN 0 ELSE received / year_total * 100 END AS share_pct
FROM (SELECT *, sum(received) OVER (PARTITION BY year) AS year_total
      FROM (SELECT year(transactiondate) AS year, paymentmethodid, -sum(transactionamount) AS received
            FROM customertransactions WHERE transactiontypeid = 2 GROUP BY ALL)) r
LEFT JOIN (SELECT * FROM stg_pm_l WHERE load_no = (SELECT max(load_no) FROM stg_pm_l)) m ON m.paymentmethodid = r.paymentmethodid
