-- filter_domains: final query over the shared star definitions.
, dom AS (
    SELECT 'year' AS domain, lpad(CAST(year AS VARCHAR), 4, '0') AS value FROM dimdate WHERE datekey IN (SELECT datekey FROM factsales)
    UNION SELECT 'category', category FROM cur_cust WHERE category IS NOT NULL
    UNION SELECT 'territory', salesterritory FROM cur_loc WHERE salesterritory IS NOT NULL
    UNION SELECT 'delivery', deliverymethodname FROM cur_dm WHERE deliverymethodname IS NOT NULL)
SELECT domain, value FROM dom ORDER BY domain, value
