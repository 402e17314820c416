-- Share of each customer's joined prior lines per department.
WITH j AS (
    SELECT o.user_id, p.department_id, count(*) AS lines
    FROM order_products_prior l
    JOIN shop_orders o ON l.order_id = o.order_id
    JOIN products p ON l.product_id = p.product_id
    WHERE o.user_id IS NOT NULL
    GROUP BY o.user_id, p.department_id
)
SELECT user_id, department_id, lines, lines / sum(lines) OVER (PARTITION BY user_id) AS share
FROM j
