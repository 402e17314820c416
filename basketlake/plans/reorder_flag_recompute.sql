-- Lines whose supplied reorder flag disagrees with the customer's purchase history.
WITH rows AS (SELECT DISTINCT * FROM shop_orders),
single AS (SELECT order_id FROM rows GROUP BY order_id HAVING count(*) = 1),
lines AS (
    SELECT *, 'prior' AS source_set FROM order_products_prior
    UNION ALL
    SELECT *, 'train' AS source_set FROM order_products_train
),
j AS (
    SELECT l.order_id, l.product_id, l.source_set, l.reordered, r.user_id, r.order_number
    FROM lines l JOIN rows r ON l.order_id = r.order_id
    WHERE l.order_id IN (SELECT order_id FROM single)
      AND r.user_id IS NOT NULL AND l.product_id IS NOT NULL AND r.order_number IS NOT NULL
),
first_buy AS (
    SELECT user_id, product_id, min(order_number) AS first_number FROM j GROUP BY ALL
),
k AS (
    SELECT order_id, product_id, source_set, any_value(user_id) AS user_id,
           any_value(order_number) AS order_number, max(reordered) AS supplied
    FROM j GROUP BY order_id, product_id, source_set
)
SELECT k.order_id, k.product_id, k.source_set, k.user_id, k.order_number, k.supplied,
       (k.order_number > f.first_number)::INTEGER AS expected
FROM k JOIN first_buy f USING (user_id, product_id)
WHERE k.supplied IS DISTINCT FROM (k.order_number > f.first_number)::INTEGER
