-- Violation counts of the combined order-line rules.
WITH lines AS (
    SELECT *, 'prior' AS source_set FROM order_products_prior
    UNION ALL
    SELECT *, 'train' AS source_set FROM order_products_train
)
SELECT rule, violations FROM (
    SELECT
        count_if(order_id IS NULL OR product_id IS NULL OR add_to_cart_order IS NULL
                 OR reordered IS NULL OR source_set IS NULL) AS required,
        count_if(add_to_cart_order < 1) AS add_to_cart_min,
        count_if(reordered NOT IN (0, 1)) AS reordered_domain,
        count_if(source_set NOT IN ('prior', 'train')) AS source_set_domain
    FROM lines
) UNPIVOT (violations FOR rule IN (required, add_to_cart_min, reordered_domain, source_set_domain))
