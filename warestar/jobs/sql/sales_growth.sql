-- sales_growth: revenue per year against the year before, per customer category and sales territory.
, long AS (SELECT 'category' AS dimension, category AS value, date, extendedprice AS x FROM sales_star
           UNION ALL SELECT 'salesterritory', salesterritory, date, extendedprice FROM sales_star),
newest AS (SELECT max(date) AS d, year(min(date)) AS y0 FROM sales_star),
sides AS (
    SELECT dimension, value, year(date) AS year, x AS revenue, NULL AS previous
    FROM long, newest WHERE year(date) > y0
    UNION ALL
    SELECT dimension, value, year(date) + 1, NULL, x FROM long, newest
    WHERE year(date) + 1 < year(d)
       OR (year(date) + 1 = year(d) AND (month(date), day(date)) <= (month(d), day(d)))),
sums AS (SELECT dimension, value, year, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(previous), 0) AS previous
         FROM sides GROUP BY ALL)
SELECT dimension, value, CAST(year AS INTEGER) AS year, revenue, previous, revenue - previous AS growth,
       CASE WHEN previous > 0 THEN CAST(revenue - previous AS DOUBLE) / CAST(previous AS DOUBLE) * 100 END AS growth_pct
FROM sums
