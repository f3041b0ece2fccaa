WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        SELECT DISTINCT [customer_id, store_id, date_id] AS basket, product_id
        FROM wh_sales
        WHERE quantity > 0 AND list_count([customer_id, store_id, date_id, product_id]) = 4
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
    a.baskets AS a_baskets, b.baskets AS b_baskets,
    count(*) * (SELECT count(DISTINCT basket) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents AS a JOIN contents AS b USING (basket)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
