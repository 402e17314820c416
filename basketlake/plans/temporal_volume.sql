-- Weekday-hour order volume over the three splits.
SELECT order_dow, order_hour_of_day, count(order_id) AS order_count
FROM shop_orders WHERE eval_set IN ('prior', 'train', 'test')
GROUP BY order_dow, order_hour_of_day
ORDER BY order_dow NULLS FIRST, order_hour_of_day NULLS FIRST
