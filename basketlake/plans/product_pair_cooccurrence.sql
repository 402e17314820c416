-- Product pairs sharing at least 20 prior baskets.
WITH b AS (
    SELECT DISTINCT order_id, product_id FROM order_products_prior WHERE product_id IS NOT NULL
),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
p AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY ALL HAVING count(*) >= 20
)
SELECT p.product_a, p.product_b, p.orders, na.orders AS orders_a, nb.orders AS orders_b
FROM p JOIN n na ON na.product_id = p.product_a JOIN n nb ON nb.product_id = p.product_b
