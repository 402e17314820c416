-- Key uniqueness and foreign keys across orders, combined lines and the catalog.
WITH lines AS (
    SELECT *, 'prior' AS source_set FROM order_products_prior
    UNION ALL
    SELECT *, 'train' AS source_set FROM order_products_train
),
catalog AS (
    SELECT p.product_id FROM products p
    LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
    LEFT JOIN departments d ON p.department_id = d.department_id
)
SELECT 'unique_order_id' AS rule,
       (SELECT count(*) FROM (SELECT order_id FROM shop_orders GROUP BY order_id
                              HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique_product_id',
       (SELECT count(*) FROM (SELECT product_id FROM catalog GROUP BY product_id
                              HAVING count(*) > 1))
UNION ALL
SELECT 'unique_line_key',
       (SELECT count(*) FROM (SELECT 1 FROM lines GROUP BY order_id, product_id, source_set
                              HAVING count(*) > 1))
UNION ALL
SELECT 'lines_orders_fk',
       (SELECT count(*) FROM lines l
        WHERE l.order_id IS NULL
           OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id))
UNION ALL
SELECT 'lines_catalog_fk',
       (SELECT count(*) FROM lines l
        WHERE l.product_id IS NULL
           OR NOT EXISTS (SELECT 1 FROM catalog c WHERE c.product_id = l.product_id))
