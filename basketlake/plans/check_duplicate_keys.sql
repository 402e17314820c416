-- Order ids on two or more rows, with row count and number of distinct rows.
WITH versions AS (
    SELECT order_id, count(*) AS n FROM shop_orders
    GROUP BY order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
             days_since_prior_order
)
SELECT order_id, sum(n)::BIGINT AS count, count(*) AS versions
FROM versions GROUP BY order_id HAVING sum(n) > 1
