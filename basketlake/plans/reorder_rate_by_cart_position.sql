-- Lines and mean reorder flag per add-to-cart position.
SELECT add_to_cart_order, count(*) AS lines, avg(reordered)::DOUBLE AS reorder_rate
FROM order_products_prior GROUP BY add_to_cart_order
