-- NULL counts of the required columns of every extract.
SELECT 'shop_orders' AS table_name, column_name, nulls FROM (
    SELECT count_if(order_id IS NULL) AS order_id, count_if(user_id IS NULL) AS user_id,
           count_if(eval_set IS NULL) AS eval_set, count_if(order_number IS NULL) AS order_number,
           count_if(order_dow IS NULL) AS order_dow,
           count_if(order_hour_of_day IS NULL) AS order_hour_of_day
    FROM shop_orders
) UNPIVOT (nulls FOR column_name IN (order_id, user_id, eval_set, order_number, order_dow,
                                     order_hour_of_day))
UNION ALL
SELECT 'order_products_prior', column_name, nulls FROM (
    SELECT count_if(order_id IS NULL) AS order_id, count_if(product_id IS NULL) AS product_id,
           count_if(add_to_cart_order IS NULL) AS add_to_cart_order,
           count_if(reordered IS NULL) AS reordered
    FROM order_products_prior
) UNPIVOT (nulls FOR column_name IN (order_id, product_id, add_to_cart_order, reordered))
UNION ALL
SELECT 'order_products_train', column_name, nulls FROM (
    SELECT count_if(order_id IS NULL) AS order_id, count_if(product_id IS NULL) AS product_id,
           count_if(add_to_cart_order IS NULL) AS add_to_cart_order,
           count_if(reordered IS NULL) AS reordered
    FROM order_products_train
) UNPIVOT (nulls FOR column_name IN (order_id, product_id, add_to_cart_order, reordered))
UNION ALL
SELECT 'products', column_name, nulls FROM (
    SELECT count_if(product_id IS NULL) AS product_id,
           count_if(product_name IS NULL) AS product_name,
           count_if(aisle_id IS NULL) AS aisle_id, count_if(department_id IS NULL) AS department_id
    FROM products
) UNPIVOT (nulls FOR column_name IN (product_id, product_name, aisle_id, department_id))
UNION ALL
SELECT 'aisles', column_name, nulls FROM (
    SELECT count_if(aisle_id IS NULL) AS aisle_id, count_if(aisle IS NULL) AS aisle FROM aisles
) UNPIVOT (nulls FOR column_name IN (aisle_id, aisle))
UNION ALL
SELECT 'departments', column_name, nulls FROM (
    SELECT count_if(department_id IS NULL) AS department_id,
           count_if(department IS NULL) AS department
    FROM departments
) UNPIVOT (nulls FOR column_name IN (department_id, department))
