-- revenue_by_country: final query over the shared star definitions.
SELECT country, salesterritory, CAST(sum(extendedprice) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(lineprofit) AS DECIMAL(20,2)) AS profit
FROM sales_star GROUP BY country, salesterritory
ORDER BY revenue DESC NULLS LAST, country NULLS LAST, salesterritory NULLS LAST
