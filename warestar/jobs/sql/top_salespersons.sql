-- top_salespersons: final query over the shared star definitions.
, perf AS (
    SELECT salesperson, CAST(sum(extendedprice) AS DECIMAL(20,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity
    FROM sales_star WHERE issalesperson = 1 GROUP BY salesperson
    ORDER BY revenue DESC NULLS LAST, salesperson NULLS LAST LIMIT 15)
SELECT salesperson, revenue, quantity,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, salesperson NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(row_number() OVER (ORDER BY quantity DESC NULLS LAST, salesperson NULLS LAST) AS INTEGER) AS quantity_rank
FROM perf ORDER BY revenue_rank
