-- Per customer and aisle: lines, share of the customer's lines, lift over all customers.
WITH j AS (
    SELECT o.user_id, p.aisle_id, count(*) AS lines
    FROM order_products_prior l
    JOIN shop_orders o ON l.order_id = o.order_id
    JOIN products p ON l.product_id = p.product_id
    WHERE o.user_id IS NOT NULL
    GROUP BY o.user_id, p.aisle_id
),
s AS (
    SELECT *, lines / sum(lines) OVER (PARTITION BY user_id) AS share,
           sum(lines) OVER (PARTITION BY aisle_id) AS aisle_lines,
           sum(lines) OVER () AS total
    FROM j
)
SELECT user_id, aisle_id, lines, share, share / (aisle_lines / total) AS affinity FROM s
