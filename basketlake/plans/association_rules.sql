-- Product rules with support, confidence and lift from prior baskets.
WITH b AS (
    SELECT DISTINCT order_id, product_id FROM order_products_prior WHERE product_id IS NOT NULL
),
total AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM b),
cnt AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
p AS (
    SELECT x.product_id AS a, y.product_id AS c, count(*) AS shared
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
    GROUP BY ALL HAVING count(*) >= 20
)
SELECT p.a AS antecedent, p.c AS consequent, p.shared / t.n AS support,
       p.shared / ca.orders AS confidence,
       (p.shared / ca.orders) / (cc.orders / t.n) AS lift
FROM p, total t, cnt ca, cnt cc
WHERE ca.product_id = p.a AND cc.product_id = p.c AND p.shared / ca.orders >= 0.1
