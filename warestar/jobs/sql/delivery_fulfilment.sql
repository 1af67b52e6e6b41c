-- delivery_fulfilment: invoices per delivery method and days to delivery, with the share delivered by then.
, named AS (
    SELECT coalesce(m.deliverymethodname, '(none)') AS delivery_method,
           CAST(date_diff('day', i.invoicedate, CAST(i.confirmeddeliverytime AS DATE)) AS INTEGER) AS days
    FROM inv i LEFT JOIN (SELECT * FROM stg_dm_l WHERE load_no = 1) m ON m.deliverymethodid = i.deliverymethodid)
SELECT a.delivery_method, a.days, count(*) AS invoices,
       CASE WHEN a.days IS NOT NULL THEN
           (SELECT count(*) FILTER (b.days <= a.days) * 100.0 / count(*) FROM named b
            WHERE b.delivery_method = a.delivery_method) END AS delivered_pct
FROM named a GROUP BY a.delivery_method, a.days
