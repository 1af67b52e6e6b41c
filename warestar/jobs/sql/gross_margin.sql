-- gross_margin: final query over the shared star definitions.
SELECT revenue, profit,
       CASE WHEN revenue = 0 THEN 0.0 ELSE CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS gross_margin_pct
FROM (SELECT CAST(coalesce(sum(extendedprice), 0) AS DECIMAL(20,2)) AS revenue,
             CAST(coalesce(sum(lineprofit), 0) AS DECIMAL(20,2)) AS profit FROM sales_star)
