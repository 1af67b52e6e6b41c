-- territory_revenue_labels: final query over the shared star definitions.
SELECT salesterritory, revenue, lines,
       CASE WHEN abs(CAST(revenue AS DOUBLE)) >= 1000000 THEN '$' || format('{:,.2f}', CAST(revenue AS DOUBLE) / 1000000) || 'M'
            WHEN abs(CAST(revenue AS DOUBLE)) >= 1000 THEN '$' || format('{:,.1f}', CAST(revenue AS DOUBLE) / 1000) || 'K'
            ELSE '$' || format('{:,.0f}', CAST(revenue AS DOUBLE)) END AS revenue_label,
       format('{:,}', lines) AS lines_label
FROM (SELECT salesterritory, CAST(sum(extendedprice) AS DECIMAL(20,2)) AS revenue, CAST(count(*) AS BIGINT) AS lines
      FROM sales_star GROUP BY salesterritory)
ORDER BY revenue DESC NULLS LAST, salesterritory NULLS LAST
