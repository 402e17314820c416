-- Prior lines and distinct orders per department, weekday code and hour.
SELECT p.department_id, d.department, o.order_dow, o.order_hour_of_day,
       count(*) AS lines, count(DISTINCT o.order_id) AS orders
FROM order_products_prior l
JOIN shop_orders o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
LEFT JOIN departments d ON p.department_id = d.department_id
GROUP BY p.department_id, d.department, o.order_dow, o.order_hour_of_day
