-- Distinct rows of the silver tables by the reason that sets them aside, and rows kept.
WITH order_rows AS (
    SELECT DISTINCT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
           days_since_prior_order
    FROM shop_orders
),
judged_orders AS (
    SELECT order_id, list_filter([
        CASE WHEN order_id IS NULL OR user_id IS NULL OR eval_set IS NULL OR order_number IS NULL
                  OR order_dow IS NULL OR order_hour_of_day IS NULL THEN 'required' END,
        CASE WHEN eval_set NOT IN ('prior', 'train', 'test') THEN 'eval_set_domain' END,
        CASE WHEN order_number < 1 THEN 'order_number_min' END,
        CASE WHEN order_dow NOT BETWEEN 0 AND 6 THEN 'order_dow_range' END,
        CASE WHEN order_hour_of_day NOT BETWEEN 0 AND 23 THEN 'order_hour_range' END,
        CASE WHEN isnan(days_since_prior_order) OR days_since_prior_order NOT BETWEEN 0 AND 30
             THEN 'days_since_prior_range' END,
        CASE WHEN days_since_prior_order IS NULL AND order_number <> 1 THEN 'days_since_prior_null' END,
        CASE WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'duplicate_order_id' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM order_rows
),
catalog_rows AS (
    SELECT DISTINCT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
    FROM products p LEFT JOIN aisles a USING (aisle_id) LEFT JOIN departments d USING (department_id)
),
judged_catalog AS (
    SELECT product_id, list_filter([
        CASE WHEN product_id IS NULL THEN 'null_product_id' END,
        CASE WHEN product_name IS NULL THEN 'null_product_name' END,
        CASE WHEN aisle_id IS NULL THEN 'null_aisle_id' END,
        CASE WHEN aisle IS NULL THEN 'null_aisle' END,
        CASE WHEN department_id IS NULL THEN 'null_department_id' END,
        CASE WHEN department IS NULL THEN 'null_department' END,
        CASE WHEN product_id < 1 THEN 'id_min_product_id' END,
        CASE WHEN aisle_id < 1 THEN 'id_min_aisle_id' END,
        CASE WHEN department_id < 1 THEN 'id_min_department_id' END,
        CASE WHEN count(*) OVER (PARTITION BY product_id) > 1 THEN 'unique_product_id' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM catalog_rows
),
line_rows AS (
    SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered, 'prior' AS source_set
    FROM order_products_prior
    UNION ALL
    SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered, 'train' AS source_set
    FROM order_products_train
),
judged_lines AS (
    SELECT list_filter([
        CASE WHEN l.order_id IS NULL OR l.product_id IS NULL OR add_to_cart_order IS NULL
                  OR reordered IS NULL THEN 'required' END,
        CASE WHEN add_to_cart_order < 1 THEN 'add_to_cart_min' END,
        CASE WHEN reordered NOT IN (0, 1) THEN 'reordered_domain' END,
        CASE WHEN count(*) OVER (PARTITION BY l.order_id, l.product_id, source_set) > 1
             THEN 'unique_line_key' END,
        CASE WHEN o.order_id IS NULL THEN 'lines_orders_fk' END,
        CASE WHEN c.product_id IS NULL THEN 'lines_catalog_fk' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM line_rows l
    LEFT JOIN (SELECT order_id FROM judged_orders WHERE len(reasons) = 0) o USING (order_id)
    LEFT JOIN (SELECT product_id FROM judged_catalog WHERE len(reasons) = 0) c USING (product_id)
),
judged AS (
    SELECT 'orders' AS table_name, reasons FROM judged_orders
    UNION ALL SELECT 'product_catalog', reasons FROM judged_catalog
    UNION ALL SELECT 'order_products', reasons FROM judged_lines
)
SELECT table_name, reason, count(*) AS rows
FROM (SELECT table_name, unnest(reasons) AS reason FROM judged) GROUP BY ALL
UNION ALL
SELECT table_name, 'kept', count_if(len(reasons) = 0) FROM judged GROUP BY table_name
