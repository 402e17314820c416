-- Prior lines rolled up from product to aisle to department to the grand total.
SELECT CASE grouping(p.department_id, p.aisle_id, p.product_id)
            WHEN 0 THEN 'product' WHEN 1 THEN 'aisle' WHEN 3 THEN 'department' ELSE 'total' END
           AS level,
       p.department_id, p.aisle_id, p.product_id,
       count(*) AS lines, count(DISTINCT p.product_id) AS products,
       avg(l.reordered)::DOUBLE AS reorder_rate
FROM order_products_prior l JOIN products p ON l.product_id = p.product_id
GROUP BY ROLLUP (p.department_id, p.aisle_id, p.product_id)
