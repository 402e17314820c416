-- Later orders by whether the first basket had a department, within groups of like customers.
WITH kept AS (
    SELECT order_id, any_value(user_id) AS user_id, any_value(order_number) AS order_number,
           any_value(order_dow) AS order_dow
    FROM (SELECT DISTINCT order_id, user_id, order_number, days_since_prior_order, order_dow FROM shop_orders)
    GROUP BY order_id HAVING count(*) = 1 AND any_value(user_id) IS NOT NULL
),
bought AS (
    SELECT DISTINCT order_id, product_id
    FROM (SELECT order_id, product_id FROM order_products_prior
          UNION ALL SELECT order_id, product_id FROM order_products_train)
    WHERE product_id IS NOT NULL
),
starts AS (
    SELECT user_id, min(order_id) AS order_id, any_value(later) AS y
    FROM (SELECT *, count_if(order_number > 1) OVER (PARTITION BY user_id) AS later FROM kept)
    WHERE order_number = 1 GROUP BY user_id
),
customers AS (
    SELECT s.user_id, s.order_id, s.y, k.order_dow, count(*) AS size
    FROM starts s JOIN kept k USING (order_id) JOIN bought b USING (order_id) GROUP BY ALL
),
sides AS (
    SELECT d.department_id, c.*, EXISTS (
               SELECT 1 FROM bought b JOIN products p USING (product_id)
               WHERE b.order_id = c.order_id AND p.department_id = d.department_id) AS treated
    FROM customers c, (SELECT DISTINCT department_id FROM products WHERE department_id IS NOT NULL) d
),
cells AS (
    SELECT department_id, size, order_dow, count_if(treated) AS n1, count_if(NOT treated) AS n0,
           sum(y) FILTER (treated) AS s1, sum(y) FILTER (NOT treated) AS s0,
           avg(y) FILTER (treated) - avg(y) FILTER (NOT treated) AS difference,
           var_samp(y) FILTER (treated) AS v1, var_samp(y) FILTER (NOT treated) AS v0
    FROM sides GROUP BY ALL HAVING n1 > 1 AND n0 > 1
),
weighted AS (SELECT *, n1 / sum(n1) OVER (PARTITION BY department_id) AS w FROM cells)
SELECT department_id, sum(n1)::BIGINT AS treated, sum(n0)::BIGINT AS untreated,
       sum(s1) / sum(n1) - sum(s0) / sum(n0) AS plain_difference,
       sum(w * difference) AS adjusted_difference,
       sqrt(sum(w * w * (v1 / n1 + v0 / n0))) AS standard_error
FROM weighted GROUP BY department_id
