-- Difference in basket size between customers with odd and with even ids.
WITH kept AS (
    SELECT order_id, any_value(user_id) AS user_id, any_value(order_number) AS order_number,
           any_value(gap) AS gap
    FROM (SELECT DISTINCT order_id, user_id, order_number, days_since_prior_order AS gap FROM shop_orders)
    GROUP BY order_id HAVING count(*) = 1 AND any_value(user_id) IS NOT NULL
),
bought AS (
    SELECT DISTINCT order_id, product_id, user_id, order_number
    FROM (SELECT order_id, product_id FROM order_products_prior
          UNION ALL SELECT order_id, product_id FROM order_products_train)
    JOIN kept USING (order_id) WHERE product_id IS NOT NULL
),
sizes AS (SELECT order_id, count(*) AS basket_size FROM bought GROUP BY order_id),
known AS (
    SELECT k.*, s.basket_size,
           CASE WHEN NOT isnan(gap) AND gap BETWEEN 0 AND 30 THEN gap END AS known_gap
    FROM kept k LEFT JOIN sizes s USING (order_id)
),
past AS (
    SELECT o.order_id, count(e.order_id) AS orders_before, avg(e.known_gap) AS mean_gap_before,
           avg(e.basket_size) AS mean_basket_before
    FROM known o LEFT JOIN known e ON e.user_id = o.user_id AND e.order_number < o.order_number
    GROUP BY o.order_id
),
products_past AS (
    SELECT o.order_id, count(DISTINCT b.product_id) AS products_before
    FROM known o LEFT JOIN bought b ON b.user_id = o.user_id AND b.order_number < o.order_number
    GROUP BY o.order_id
),
novel AS (
    SELECT order_id, count(*) AS new_products FROM bought b
    WHERE NOT EXISTS (SELECT 1 FROM bought e WHERE e.user_id = b.user_id
                      AND e.product_id = b.product_id AND e.order_number < b.order_number)
    GROUP BY order_id
),
features AS (
    SELECT o.order_id, o.user_id, o.order_number, p.orders_before, p.mean_gap_before,
           p.mean_basket_before, pp.products_before, o.gap, o.basket_size,
           CASE WHEN o.basket_size IS NOT NULL THEN coalesce(n.new_products, 0) END AS new_products
    FROM known o JOIN past p USING (order_id) JOIN products_past pp USING (order_id)
    LEFT JOIN novel n USING (order_id)
),
chosen AS (
    SELECT user_id, basket_size AS y, mean_basket_before AS x, user_id % 2 <> 0 AS treated FROM features
    WHERE basket_size IS NOT NULL AND mean_basket_before IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id) = 1
),
slope AS (
    SELECT coalesce(CASE WHEN var_samp(x) > 0 THEN covar_samp(y, x) / var_samp(x) END, 0) AS t,
           avg(x) AS mean_x FROM chosen
),
valued AS (
    SELECT 'plain' AS estimate, treated, y AS v FROM chosen
    UNION ALL SELECT 'adjusted', treated, y - t * (x - mean_x) FROM chosen, slope
)
SELECT estimate, count(*) AS customers,
       avg(v) FILTER (NOT treated) AS control_mean, avg(v) FILTER (treated) AS treatment_mean,
       avg(v) FILTER (treated) - avg(v) FILTER (NOT treated) AS difference,
       sqrt(var_samp(v) FILTER (NOT treated) / count(*) FILTER (NOT treated)
            + var_samp(v) FILTER (treated) / count(*) FILTER (treated)) AS standard_error
FROM valued GROUP BY estimate
