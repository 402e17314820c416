-- Violation counts of the customer-behaviour mart rules.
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
