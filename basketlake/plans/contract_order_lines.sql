-- Violation counts of the order-line rules, per split table.
WITH lines AS (
    SELECT 'order_products_prior' AS table_name, * FROM order_products_prior
    UNION ALL
    SELECT 'order_products_train' AS table_name, * FROM order_products_train
)
SELECT table_name, rule, violations FROM (
    SELECT table_name,
        count_if(order_id IS NULL OR product_id IS NULL OR add_to_cart_order IS NULL
                 OR reordered IS NULL) AS required,
        count_if(add_to_cart_order < 1) AS add_to_cart_min,
        count_if(reordered NOT IN (0, 1)) AS reordered_domain
    FROM lines GROUP BY table_name
) UNPIVOT (violations FOR rule IN (required, add_to_cart_min, reordered_domain))
