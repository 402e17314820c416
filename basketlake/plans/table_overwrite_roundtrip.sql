-- The orders extract read back unchanged after replacing an older table.
SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       days_since_prior_order
FROM shop_orders
