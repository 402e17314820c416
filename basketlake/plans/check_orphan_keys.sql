-- Combined lines whose order or product is missing, one row per missing parent.
WITH lines AS (
    SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS source_set
    FROM order_products_prior
    UNION ALL
    SELECT order_id, product_id, add_to_cart_order, reordered, 'train' AS source_set
    FROM order_products_train
)
SELECT 'orders' AS parent, l.* FROM lines l
WHERE l.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
UNION ALL
SELECT 'products' AS parent, l.* FROM lines l
WHERE l.product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
