-- Orders and days between a customer's successive purchases of each product.
WITH kept AS (
    SELECT order_id, any_value(user_id) AS user_id, any_value(order_number) AS order_number,
           any_value(gap) AS gap
    FROM (SELECT DISTINCT order_id, user_id, order_number, days_since_prior_order AS gap FROM shop_orders)
    GROUP BY order_id HAVING count(*) = 1 AND any_value(user_id) IS NOT NULL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS place FROM kept
),
bought AS (
    SELECT DISTINCT user_id, product_id, place
    FROM order_products_prior JOIN placed USING (order_id) WHERE product_id IS NOT NULL
),
pairs AS (
    SELECT user_id, product_id, place,
           lag(place) OVER (PARTITION BY user_id, product_id ORDER BY place) AS earlier
    FROM bought
),
intervals AS (
    SELECT p.user_id, p.product_id, p.place, p.place - p.earlier AS orders,
           CASE WHEN count(*) FILTER (o.gap IS NULL OR isnan(o.gap) OR o.gap NOT BETWEEN 0 AND 30) = 0
                THEN sum(o.gap) END AS days
    FROM pairs p JOIN placed o ON o.user_id = p.user_id AND o.place > p.earlier AND o.place <= p.place
    WHERE p.earlier IS NOT NULL GROUP BY ALL
)
SELECT product_id, count(DISTINCT user_id) AS customers, count(*) AS intervals,
       median(orders)::DOUBLE AS median_orders, median(days) AS median_days
FROM intervals GROUP BY product_id
