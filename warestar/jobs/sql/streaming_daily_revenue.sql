-- streaming_daily_revenue: on-time revenue and lines and late lines per invoice day.
, flagged AS (
    SELECT i.invoicedate, l.extendedprice,
           l.lasteditedwhen >= CAST(i.invoicedate + INTERVAL 8 DAY AS TIMESTAMP) AS late
    FROM lns l JOIN inv i ON i.invoiceid = l.invoiceid)
SELECT invoicedate, CAST(coalesce(sum(extendedprice) FILTER (WHERE NOT late), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines
FROM flagged GROUP BY invoicedate ORDER BY invoicedate
