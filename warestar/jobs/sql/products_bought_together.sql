-- Pairs of products on the same invoices.
, baskets AS (SELECT DISTINCT invoiceid, stockitemid FROM stg_fact_sales WHERE quantity > 0),
bought AS (SELECT stockitemid, count(*) AS n FROM baskets GROUP BY 1),
names AS (SELECT stockitemid, stockitemname FROM stg_prod_l WHERE load_no = (SELECT max(load_no) FROM loads)),
pairs AS (
    SELECT a.stockitemid AS a, b.stockitemid AS b, count(*) AS together
    FROM baskets a JOIN baskets b ON a.invoiceid = b.invoiceid AND a.stockitemid < b.stockitemid GROUP BY 1, 2)
SELECT a AS stockitemid_a, b AS stockitemid_b, na.stockitemname AS product_a, nb.stockitemname AS product_b, together,
       CAST(together AS DOUBLE) * (SELECT count(DISTINCT invoiceid) FROM baskets) / (CAST(ba.n AS DOUBLE) * bb.n) AS lift
FROM pairs JOIN bought ba ON ba.stockitemid = a JOIN bought bb ON bb.stockitemid = b
LEFT JOIN names na ON na.stockitemid = a LEFT JOIN names nb ON nb.stockitemid = b
