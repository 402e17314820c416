-- Violation counts of the weekday-hour volume mart rules.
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
