-- Line splits that disagree with their order's eval_set.
WITH rows AS (SELECT DISTINCT * FROM shop_orders),
lines AS (
    SELECT order_id, 'prior' AS source_set FROM order_products_prior
    UNION ALL
    SELECT order_id, 'train' AS source_set FROM order_products_train
)
SELECT l.order_id, l.source_set, r.eval_set, count(*) AS lines
FROM lines l JOIN rows r ON l.order_id = r.order_id
WHERE r.eval_set IS DISTINCT FROM l.source_set
GROUP BY l.order_id, l.source_set, r.eval_set
