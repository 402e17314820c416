-- Violation counts of the product-performance mart rules.
WITH mart AS (
WITH metrics AS (
    SELECT product_id,
           count(order_id) AS total_orders,
           count(DISTINCT order_id) AS unique_orders,
           avg(reordered)::DOUBLE AS reorder_rate,
           avg(add_to_cart_order)::DOUBLE AS avg_cart_position
    FROM order_products_prior GROUP BY product_id
),
catalog AS (
    SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
    FROM products p
    LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
    LEFT JOIN departments d ON p.department_id = d.department_id
)
SELECT c.product_id, c.product_name, c.aisle_id, c.aisle, c.department_id, c.department,
       m.total_orders, m.unique_orders, m.reorder_rate, m.avg_cart_position
FROM metrics m JOIN catalog c ON m.product_id = c.product_id
)
SELECT rule, violations FROM (
    SELECT
        count_if(product_id IS NULL) AS null_product_id,
        count_if(product_name IS NULL) AS null_product_name,
        count_if(aisle_id IS NULL) AS null_aisle_id,
        count_if(aisle IS NULL) AS null_aisle,
        count_if(department_id IS NULL) AS null_department_id,
        count_if(department IS NULL) AS null_department,
        count_if(total_orders IS NULL) AS null_total_orders,
        count_if(unique_orders IS NULL) AS null_unique_orders,
        count_if(reorder_rate IS NULL) AS null_reorder_rate,
        count_if(avg_cart_position IS NULL) AS null_avg_cart_position,
        (SELECT count(*) FROM (SELECT 1 FROM mart GROUP BY product_id HAVING count(*) > 1)) AS unique_product_id,
        count_if(total_orders <= 0) AS positive_total_orders,
        count_if(unique_orders <= 0) AS positive_unique_orders,
        count_if(avg_cart_position <= 0) AS positive_avg_cart_position,
        count_if(isnan(reorder_rate::DOUBLE) OR reorder_rate NOT BETWEEN 0 AND 1) AS range_reorder_rate
    FROM mart
) UNPIVOT (violations FOR rule IN (null_product_id, null_product_name, null_aisle_id, null_aisle, null_department_id, null_department, null_total_orders, null_unique_orders, null_reorder_rate, null_avg_cart_position, unique_product_id, positive_total_orders, positive_unique_orders, positive_avg_cart_position, range_reorder_rate))
