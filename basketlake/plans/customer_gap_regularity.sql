-- Per customer: count, mean, sample spread and variation of valid gaps between orders.
WITH rows AS (
    SELECT DISTINCT * FROM shop_orders
    WHERE user_id IS NOT NULL AND order_number > 1 AND days_since_prior_order IS NOT NULL
      AND NOT isnan(days_since_prior_order) AND days_since_prior_order BETWEEN 0 AND 30
)
SELECT user_id, count(*) AS gaps, avg(days_since_prior_order) AS mean_gap,
       stddev_samp(days_since_prior_order) AS stddev_gap,
       CASE WHEN avg(days_since_prior_order) = 0 THEN NULL
            ELSE stddev_samp(days_since_prior_order) / avg(days_since_prior_order) END AS variation
FROM rows GROUP BY user_id
