-- customer_revenue_pareto: final query over the shared star definitions.
, g AS (SELECT customer, category, CAST(sum(extendedprice) AS DECIMAL(20,2)) AS revenue
           FROM sales_star GROUP BY customer, category)
SELECT customer, category, revenue,
       CAST(row_number() OVER o AS BIGINT) AS rank,
       CAST(sum(coalesce(revenue, 0)) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / CAST((SELECT sum(revenue) FROM g) AS DOUBLE) * 100 AS cum_pct
FROM g WINDOW o AS (ORDER BY revenue DESC NULLS LAST, customer NULLS LAST, category NULLS LAST)
ORDER BY rank
