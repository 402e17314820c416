-- All order lines that have an order, with the order's customer, number and time.
SELECT l.order_id, product_id, add_to_cart_order, reordered, source_set,
       user_id, order_number, order_dow, order_hour_of_day
FROM (
    SELECT *, 'prior' AS source_set FROM order_products_prior
    UNION ALL
    SELECT *, 'train' AS source_set FROM order_products_train
) l JOIN shop_orders o USING (order_id)
