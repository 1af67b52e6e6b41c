-- sliced_sales_kpis: headline figures under the active slice (years, categories, territories).
SELECT CAST(coalesce(sum(extendedprice), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(lineprofit), 0) AS DECIMAL(20,2)) AS profit,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS qty,
       CAST(count(DISTINCT customerkey) AS BIGINT) AS active_customers,
       CAST(count(DISTINCT productkey) AS BIGINT) AS products_sold, CAST(count(*) AS BIGINT) AS lines
FROM sales_star
