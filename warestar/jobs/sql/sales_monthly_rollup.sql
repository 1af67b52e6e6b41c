-- sales_monthly_rollup: the sales star summed per month, customer category, territory and country.
SELECT year, month, category, salesterritory, country, CAST(sum(extendedprice) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(lineprofit) AS DECIMAL(20,2)) AS profit, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(*) AS lines
FROM sales_star GROUP BY year, month, category, salesterritory, country
ORDER BY year, month, category NULLS LAST, salesterritory NULLS LAST, country NULLS LAST
