-- Rows and first orders per days-since-prior-order value.
SELECT days_since_prior_order, count(*) AS orders, count_if(order_number = 1) AS first_orders
FROM shop_orders GROUP BY days_since_prior_order
