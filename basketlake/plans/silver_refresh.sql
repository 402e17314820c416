-- Silver rule reports of the five candidate tables and their relationships.
WITH report AS (
    SELECT 'orders' AS table_name, rule, violations FROM (
SELECT rule, violations FROM (
    SELECT
        count_if(order_id IS NULL OR user_id IS NULL OR eval_set IS NULL OR order_number IS NULL
                 OR order_dow IS NULL OR order_hour_of_day IS NULL) AS required,
        count_if(eval_set NOT IN ('prior', 'train', 'test')) AS eval_set_domain,
        count_if(order_number < 1) AS order_number_min,
        count_if(order_dow NOT BETWEEN 0 AND 6) AS order_dow_range,
        count_if(order_hour_of_day NOT BETWEEN 0 AND 23) AS order_hour_range,
        count_if(isnan(days_since_prior_order) OR days_since_prior_order NOT BETWEEN 0 AND 30)
            AS days_since_prior_range,
        count_if(days_since_prior_order IS NULL AND order_number <> 1) AS days_since_prior_null
    FROM shop_orders
) UNPIVOT (violations FOR rule IN (required, eval_set_domain, order_number_min, order_dow_range,
                                   order_hour_range, days_since_prior_range, days_since_prior_null))
    ) AS o
    UNION ALL
    SELECT table_name, rule, violations FROM (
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
    ) AS l
    UNION ALL
    SELECT 'order_products' AS table_name, rule, violations FROM (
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
    ) AS c
    UNION ALL
    SELECT 'product_catalog' AS table_name, rule, violations FROM (
WITH catalog AS (
    SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
    FROM products p
    LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
    LEFT JOIN departments d ON p.department_id = d.department_id
)
SELECT rule, violations FROM (
    SELECT
        count_if(product_id IS NULL) AS null_product_id,
        count_if(product_name IS NULL) AS null_product_name,
        count_if(aisle_id IS NULL) AS null_aisle_id,
        count_if(aisle IS NULL) AS null_aisle,
        count_if(department_id IS NULL) AS null_department_id,
        count_if(department IS NULL) AS null_department,
        count_if(product_id < 1) AS id_min_product_id,
        count_if(aisle_id < 1) AS id_min_aisle_id,
        count_if(department_id < 1) AS id_min_department_id
    FROM catalog
) UNPIVOT (violations FOR rule IN (null_product_id, null_product_name, null_aisle_id, null_aisle,
                                   null_department_id, null_department, id_min_product_id,
                                   id_min_aisle_id, id_min_department_id))
    ) AS p
    UNION ALL
    SELECT 'relationships' AS table_name, rule, violations FROM (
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
    ) AS r
)
SELECT table_name, rule, violations, violations = 0 AS passed FROM report
