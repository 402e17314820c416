-- Order rows breaking a silver order rule, one row per (row, broken rule).
WITH flagged AS (
    SELECT *,
        [CASE WHEN order_id IS NULL OR user_id IS NULL OR eval_set IS NULL OR order_number IS NULL
                   OR order_dow IS NULL OR order_hour_of_day IS NULL THEN 'required' END,
         CASE WHEN eval_set NOT IN ('prior', 'train', 'test') THEN 'eval_set_domain' END,
         CASE WHEN order_number < 1 THEN 'order_number_min' END,
         CASE WHEN order_dow NOT BETWEEN 0 AND 6 THEN 'order_dow_range' END,
         CASE WHEN order_hour_of_day NOT BETWEEN 0 AND 23 THEN 'order_hour_range' END,
         CASE WHEN isnan(days_since_prior_order) OR days_since_prior_order NOT BETWEEN 0 AND 30
              THEN 'days_since_prior_range' END,
         CASE WHEN days_since_prior_order IS NULL AND order_number <> 1
              THEN 'days_since_prior_null' END] AS rules
    FROM shop_orders
)
SELECT r.rule, order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       days_since_prior_order
FROM flagged, unnest(rules) AS r(rule)
WHERE r.rule IS NOT NULL
