-- Customers with repeated or missing order numbers or a gap on a first order.
WITH rows AS (SELECT DISTINCT * FROM shop_orders WHERE user_id IS NOT NULL),
per_user AS (
    SELECT user_id, count(DISTINCT order_id) AS orders, max(order_number) AS max_order_number,
           count(DISTINCT CASE WHEN order_number = 1 AND days_since_prior_order IS NOT NULL
                               THEN order_id END) AS gap_on_first
    FROM rows GROUP BY user_id
),
per_number AS (
    SELECT user_id, order_number, count(DISTINCT order_id) AS ids
    FROM rows WHERE order_number IS NOT NULL GROUP BY user_id, order_number
),
numbers AS (
    SELECT user_id, count_if(ids >= 2) AS repeated_numbers, count_if(order_number >= 1) AS held
    FROM per_number GROUP BY user_id
),
out AS (
    SELECT u.user_id, u.orders, u.max_order_number,
           coalesce(n.repeated_numbers, 0) AS repeated_numbers,
           greatest(coalesce(u.max_order_number, 0) - coalesce(n.held, 0), 0)::BIGINT
               AS missing_numbers,
           u.gap_on_first
    FROM per_user u LEFT JOIN numbers n USING (user_id)
)
SELECT * FROM out WHERE repeated_numbers > 0 OR missing_numbers > 0 OR gap_on_first > 0
