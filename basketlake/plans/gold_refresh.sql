-- Row count and failed contract rules per mart; a mart is published when none fail.
WITH report AS (
SELECT 'user_behavior' AS mart,
       (SELECT count(*) FROM (
WITH active AS (
    SELECT o.* FROM shop_orders o
    WHERE o.order_id IN (SELECT order_id FROM order_products_prior)
),
order_habits AS (
    SELECT user_id,
           count(DISTINCT order_id) AS total_orders,
           avg(days_since_prior_order) AS avg_days_between_orders,
           avg(order_dow)::DOUBLE AS avg_order_dow,
           avg(order_hour_of_day)::DOUBLE AS avg_order_hour,
           avg(CASE WHEN order_dow IN (0, 1) THEN 1.0 ELSE 0.0 END)::DOUBLE AS weekend_order_ratio
    FROM active GROUP BY user_id
),
product_habits AS (
    SELECT o.user_id,
           count(l.product_id) AS total_products,
           count(DISTINCT l.product_id) AS unique_products,
           avg(l.reordered)::DOUBLE AS reorder_rate
    FROM order_products_prior l JOIN shop_orders o ON l.order_id = o.order_id
    GROUP BY o.user_id
)
SELECT a.user_id, a.total_orders, p.total_products, p.unique_products, p.reorder_rate,
       a.avg_days_between_orders, a.avg_order_dow, a.avg_order_hour, a.weekend_order_ratio,
       p.total_products::DOUBLE / a.total_orders AS avg_basket_size
FROM order_habits a JOIN product_habits p ON a.user_id = p.user_id
       ) AS m) AS rows,
       (SELECT count_if(violations > 0) FROM (
WITH mart AS (
WITH active AS (
    SELECT o.* FROM shop_orders o
    WHERE o.order_id IN (SELECT order_id FROM order_products_prior)
),
order_habits AS (
    SELECT user_id,
           count(DISTINCT order_id) AS total_orders,
           avg(days_since_prior_order) AS avg_days_between_orders,
           avg(order_dow)::DOUBLE AS avg_order_dow,
           avg(order_hour_of_day)::DOUBLE AS avg_order_hour,
           avg(CASE WHEN order_dow IN (0, 1) THEN 1.0 ELSE 0.0 END)::DOUBLE AS weekend_order_ratio
    FROM active GROUP BY user_id
),
product_habits AS (
    SELECT o.user_id,
           count(l.product_id) AS total_products,
           count(DISTINCT l.product_id) AS unique_products,
           avg(l.reordered)::DOUBLE AS reorder_rate
    FROM order_products_prior l JOIN shop_orders o ON l.order_id = o.order_id
    GROUP BY o.user_id
)
SELECT a.user_id, a.total_orders, p.total_products, p.unique_products, p.reorder_rate,
       a.avg_days_between_orders, a.avg_order_dow, a.avg_order_hour, a.weekend_order_ratio,
       p.total_products::DOUBLE / a.total_orders AS avg_basket_size
FROM order_habits a JOIN product_habits p ON a.user_id = p.user_id
)
SELECT rule, violations FROM (
    SELECT
        count_if(user_id IS NULL) AS null_user_id,
        count_if(total_orders IS NULL) AS null_total_orders,
        count_if(total_products IS NULL) AS null_total_products,
        count_if(unique_products IS NULL) AS null_unique_products,
        count_if(reorder_rate IS NULL) AS null_reorder_rate,
        count_if(avg_days_between_orders IS NULL) AS null_avg_days_between_orders,
        count_if(avg_order_dow IS NULL) AS null_avg_order_dow,
        count_if(avg_order_hour IS NULL) AS null_avg_order_hour,
        count_if(weekend_order_ratio IS NULL) AS null_weekend_order_ratio,
        count_if(avg_basket_size IS NULL) AS null_avg_basket_size,
        (SELECT count(*) FROM (SELECT 1 FROM mart GROUP BY user_id HAVING count(*) > 1)) AS unique_user_id,
        count_if(total_orders <= 0) AS positive_total_orders,
        count_if(total_products <= 0) AS positive_total_products,
        count_if(unique_products <= 0) AS positive_unique_products,
        count_if(avg_basket_size <= 0) AS positive_avg_basket_size,
        count_if(isnan(reorder_rate::DOUBLE) OR reorder_rate NOT BETWEEN 0 AND 1) AS range_reorder_rate,
        count_if(isnan(weekend_order_ratio::DOUBLE) OR weekend_order_ratio NOT BETWEEN 0 AND 1) AS range_weekend_order_ratio,
        count_if(isnan(avg_order_dow::DOUBLE) OR avg_order_dow NOT BETWEEN 0 AND 6) AS range_avg_order_dow,
        count_if(isnan(avg_order_hour::DOUBLE) OR avg_order_hour NOT BETWEEN 0 AND 23) AS range_avg_order_hour,
        count_if(isnan(avg_days_between_orders::DOUBLE) OR avg_days_between_orders NOT BETWEEN 0 AND 30) AS range_avg_days_between_orders
    FROM mart
) UNPIVOT (violations FOR rule IN (null_user_id, null_total_orders, null_total_products, null_unique_products, null_reorder_rate, null_avg_days_between_orders, null_avg_order_dow, null_avg_order_hour, null_weekend_order_ratio, null_avg_basket_size, unique_user_id, positive_total_orders, positive_total_products, positive_unique_products, positive_avg_basket_size, range_reorder_rate, range_weekend_order_ratio, range_avg_order_dow, range_avg_order_hour, range_avg_days_between_orders))
       ) AS c)::INTEGER AS failed_rules
UNION ALL
SELECT 'reorder_features' AS mart,
       (SELECT count(*) FROM (
SELECT o.user_id, l.product_id,
       count(*) AS times_ordered,
       sum(l.reordered)::BIGINT AS times_reordered,
       avg(l.add_to_cart_order)::DOUBLE AS avg_cart_position,
       max(o.order_number) AS last_order_number,
       sum(l.reordered)::DOUBLE / count(*) AS reorder_ratio
FROM order_products_prior l JOIN shop_orders o ON l.order_id = o.order_id
GROUP BY o.user_id, l.product_id
       ) AS m) AS rows,
       (SELECT count_if(violations > 0) FROM (
WITH mart AS (
SELECT o.user_id, l.product_id,
       count(*) AS times_ordered,
       sum(l.reordered)::BIGINT AS times_reordered,
       avg(l.add_to_cart_order)::DOUBLE AS avg_cart_position,
       max(o.order_number) AS last_order_number,
       sum(l.reordered)::DOUBLE / count(*) AS reorder_ratio
FROM order_products_prior l JOIN shop_orders o ON l.order_id = o.order_id
GROUP BY o.user_id, l.product_id
)
SELECT rule, violations FROM (
    SELECT
        count_if(user_id IS NULL) AS null_user_id,
        count_if(product_id IS NULL) AS null_product_id,
        count_if(times_ordered IS NULL) AS null_times_ordered,
        count_if(times_reordered IS NULL) AS null_times_reordered,
        count_if(avg_cart_position IS NULL) AS null_avg_cart_position,
        count_if(last_order_number IS NULL) AS null_last_order_number,
        count_if(reorder_ratio IS NULL) AS null_reorder_ratio,
        (SELECT count(*) FROM (SELECT 1 FROM mart GROUP BY user_id, product_id HAVING count(*) > 1)) AS unique_user_product,
        count_if(times_ordered <= 0) AS positive_times_ordered,
        count_if(avg_cart_position <= 0) AS positive_avg_cart_position,
        count_if(last_order_number <= 0) AS positive_last_order_number,
        count_if(times_reordered < 0) AS nonnegative_times_reordered,
        count_if(times_reordered > times_ordered) AS reordered_le_ordered,
        count_if(isnan(reorder_ratio::DOUBLE) OR reorder_ratio NOT BETWEEN 0 AND 1) AS range_reorder_ratio
    FROM mart
) UNPIVOT (violations FOR rule IN (null_user_id, null_product_id, null_times_ordered, null_times_reordered, null_avg_cart_position, null_last_order_number, null_reorder_ratio, unique_user_product, positive_times_ordered, positive_avg_cart_position, positive_last_order_number, nonnegative_times_reordered, reordered_le_ordered, range_reorder_ratio))
       ) AS c)::INTEGER AS failed_rules
UNION ALL
SELECT 'product_performance' AS mart,
       (SELECT count(*) FROM (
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
       ) AS m) AS rows,
       (SELECT count_if(violations > 0) FROM (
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
       ) AS c)::INTEGER AS failed_rules
UNION ALL
SELECT 'retention_segments' AS mart,
       (SELECT count(*) FROM (
SELECT user_id, count(*) AS total_orders,
       CASE WHEN count(*) = 1 THEN 'one_and_done'
            WHEN count(*) BETWEEN 2 AND 4 THEN 'light_repeat'
            WHEN count(*) BETWEEN 5 AND 11 THEN 'regular'
            ELSE 'power_user' END AS retention_segment
FROM shop_orders WHERE eval_set = 'prior'
GROUP BY user_id
       ) AS m) AS rows,
       (SELECT count_if(violations > 0) FROM (
WITH mart AS (
SELECT user_id, count(*) AS total_orders,
       CASE WHEN count(*) = 1 THEN 'one_and_done'
            WHEN count(*) BETWEEN 2 AND 4 THEN 'light_repeat'
            WHEN count(*) BETWEEN 5 AND 11 THEN 'regular'
            ELSE 'power_user' END AS retention_segment
FROM shop_orders WHERE eval_set = 'prior'
GROUP BY user_id
)
SELECT rule, violations FROM (
    SELECT
        count_if(user_id IS NULL) AS null_user_id,
        count_if(total_orders IS NULL) AS null_total_orders,
        count_if(retention_segment IS NULL) AS null_retention_segment,
        (SELECT count(*) FROM (SELECT 1 FROM mart GROUP BY user_id HAVING count(*) > 1)) AS unique_user_id,
        count_if(total_orders <= 0) AS positive_total_orders,
        count_if(retention_segment NOT IN ('one_and_done', 'light_repeat', 'regular', 'power_user')) AS segment_domain
    FROM mart
) UNPIVOT (violations FOR rule IN (null_user_id, null_total_orders, null_retention_segment, unique_user_id, positive_total_orders, segment_domain))
       ) AS c)::INTEGER AS failed_rules
UNION ALL
SELECT 'temporal_volume' AS mart,
       (SELECT count(*) FROM (
SELECT order_dow, order_hour_of_day, count(order_id) AS order_count
FROM shop_orders WHERE eval_set IN ('prior', 'train', 'test')
GROUP BY order_dow, order_hour_of_day
       ) AS m) AS rows,
       (SELECT count_if(violations > 0) FROM (
WITH mart AS (
SELECT order_dow, order_hour_of_day, count(order_id) AS order_count
FROM shop_orders WHERE eval_set IN ('prior', 'train', 'test')
GROUP BY order_dow, order_hour_of_day
)
SELECT rule, violations FROM (
    SELECT
        count_if(order_dow IS NULL) AS null_order_dow,
        count_if(order_hour_of_day IS NULL) AS null_order_hour_of_day,
        count_if(order_count IS NULL) AS null_order_count,
        (SELECT count(*) FROM (SELECT 1 FROM mart GROUP BY order_dow, order_hour_of_day HAVING count(*) > 1)) AS unique_bucket,
        count_if(isnan(order_dow::DOUBLE) OR order_dow NOT BETWEEN 0 AND 6) AS range_order_dow,
        count_if(isnan(order_hour_of_day::DOUBLE) OR order_hour_of_day NOT BETWEEN 0 AND 23) AS range_order_hour_of_day,
        count_if(order_count <= 0) AS positive_order_count
    FROM mart
) UNPIVOT (violations FOR rule IN (null_order_dow, null_order_hour_of_day, null_order_count, unique_bucket, range_order_dow, range_order_hour_of_day, positive_order_count))
       ) AS c)::INTEGER AS failed_rules
)
SELECT mart, rows, failed_rules, failed_rules = 0 AS published FROM report
