-- category_brand_rollup: final query over the shared star definitions.
, mix AS (SELECT category, coalesce(brand, '(no brand)') AS brand, revenue FROM (
    SELECT category, brand, CAST(sum(extendedprice) AS DECIMAL(20,2)) AS revenue
    FROM sales_star GROUP BY category, brand) WHERE revenue > 0)
SELECT 'brand' AS level, category, brand, revenue FROM mix
UNION ALL
SELECT 'category' AS level, category, CAST(NULL AS VARCHAR) AS brand, CAST(sum(revenue) AS DECIMAL(20,2)) FROM mix GROUP BY category
