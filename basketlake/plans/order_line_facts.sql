-- Every order line with the attributes of its order, product, aisle and department.
WITH lines AS (
    SELECT *, 'prior' AS source_set FROM order_products_prior
    UNION ALL SELECT *, 'train' FROM order_products_train
),
o AS (SELECT * FROM (SELECT DISTINCT * FROM shop_orders) QUALIFY count(*) OVER (PARTITION BY order_id) = 1),
p AS (SELECT * FROM (SELECT DISTINCT * FROM products) QUALIFY count(*) OVER (PARTITION BY product_id) = 1),
a AS (SELECT * FROM (SELECT DISTINCT * FROM aisles) QUALIFY count(*) OVER (PARTITION BY aisle_id) = 1),
d AS (SELECT * FROM (SELECT DISTINCT * FROM departments) QUALIFY count(*) OVER (PARTITION BY department_id) = 1)
SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, l.source_set,
       o.user_id, o.eval_set, o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order,
       p.product_name, p.aisle_id, a.aisle, p.department_id, d.department,
       list_filter([CASE WHEN a.aisle_id IS NULL THEN 'aisle' END,
                    CASE WHEN d.department_id IS NULL THEN 'department' END,
                    CASE WHEN o.order_id IS NULL THEN 'order' END,
                    CASE WHEN p.product_id IS NULL THEN 'product' END], lambda x: x IS NOT NULL) AS unresolved
FROM lines l LEFT JOIN o USING (order_id) LEFT JOIN p ON p.product_id = l.product_id
LEFT JOIN a ON a.aisle_id = p.aisle_id LEFT JOIN d ON d.department_id = p.department_id
