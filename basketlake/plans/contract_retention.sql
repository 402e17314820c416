-- Violation counts of the retention-segment mart rules.
WITH mart AS (
SELECT user_id, count(*) AS total_orders,
       CASE WHEN count(*) = 1 THEN 'one_and_done'
            WHEN count(*) BETWEEN 2 AND 4 THEN 'light_repeat'
            WHEN count(*) BETWEEN 5 AND 11 THEN 'regular'
            ELSE 'power_user' END AS retention_segment
FROM shop_orders WHERE eval_set = 'prior'
GROUP BY user_id
)
SELECT rule, violations FROM (
    SELECT
        count_if(user_id IS NULL) AS null_user_id,
        count_if(total_orders IS NULL) AS null_total_orders,
        count_if(retention_segment IS NULL) AS null_retention_segment,
        (SELECT count(*) FROM (SELECT 1 FROM mart GROUP BY user_id HAVING count(*) > 1)) AS unique_user_id,
        count_if(total_orders <= 0) AS positive_total_orders,
        count_if(retention_segment NOT IN ('one_and_done', 'light_repeat', 'regular', 'power_user')) AS segment_domain
    FROM mart
) UNPIVOT (violations FOR rule IN (null_user_id, null_total_orders, null_retention_segment, unique_user_id, positive_total_orders, segment_domain))
