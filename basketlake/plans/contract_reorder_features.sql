-- Violation counts of the reorder-features mart rules.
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
