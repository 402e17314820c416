-- Violation counts of the silver orders rules.
SELECT rule, violations FROM (
    SELECT
        count_if(order_id IS NULL OR user_id IS NULL OR eval_set IS NULL OR order_number IS NULL
                 OR order_dow IS NULL OR order_hour_of_day IS NULL) AS required,
        count_if(eval_set NOT IN ('prior', 'train', 'test')) AS eval_set_domain,
        count_if(order_number < 1) AS order_number_min,
        count_if(order_dow NOT BETWEEN 0 AND 6) AS order_dow_range,
        count_if(order_hour_of_day NOT BETWEEN 0 AND 23) AS order_hour_range,
        count_if(isnan(days_since_prior_order) OR days_since_prior_order NOT BETWEEN 0 AND 30)
            AS days_since_prior_range,
        count_if(days_since_prior_order IS NULL AND order_number <> 1) AS days_since_prior_null
    FROM shop_orders
) UNPIVOT (violations FOR rule IN (required, eval_set_domain, order_number_min, order_dow_range,
                                   order_hour_range, days_since_prior_range, days_since_prior_null))
