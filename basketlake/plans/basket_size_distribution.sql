-- Prior orders per basket size and their share.
WITH s AS (SELECT order_id, count(*) AS basket_size FROM order_products_prior GROUP BY order_id)
SELECT basket_size, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM s GROUP BY basket_size
