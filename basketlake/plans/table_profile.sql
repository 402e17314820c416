-- Rows, NULLs and exact distinct values per column of the seven extracts.
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows, count_if(order_id IS NULL) AS nulls, count(DISTINCT order_id) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'user_id' AS column_name, count(*) AS rows, count_if(user_id IS NULL) AS nulls, count(DISTINCT user_id) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'eval_set' AS column_name, count(*) AS rows, count_if(eval_set IS NULL) AS nulls, count(DISTINCT eval_set) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_number' AS column_name, count(*) AS rows, count_if(order_number IS NULL) AS nulls, count(DISTINCT order_number) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_dow' AS column_name, count(*) AS rows, count_if(order_dow IS NULL) AS nulls, count(DISTINCT order_dow) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_hour_of_day' AS column_name, count(*) AS rows, count_if(order_hour_of_day IS NULL) AS nulls, count(DISTINCT order_hour_of_day) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'days_since_prior_order' AS column_name, count(*) AS rows, count_if(days_since_prior_order IS NULL) AS nulls, count(DISTINCT days_since_prior_order) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'order_products_prior' AS table_name, 'order_id' AS column_name, count(*) AS rows, count_if(order_id IS NULL) AS nulls, count(DISTINCT order_id) AS distinct_values FROM order_products_prior
UNION ALL
SELECT 'order_products_prior' AS table_name, 'product_id' AS column_name, count(*) AS rows, count_if(product_id IS NULL) AS nulls, count(DISTINCT product_id) AS distinct_values FROM order_products_prior
UNION ALL
SELECT 'order_products_prior' AS table_name, 'add_to_cart_order' AS column_name, count(*) AS rows, count_if(add_to_cart_order IS NULL) AS nulls, count(DISTINCT add_to_cart_order) AS distinct_values FROM order_products_prior
UNION ALL
SELECT 'order_products_prior' AS table_name, 'reordered' AS column_name, count(*) AS rows, count_if(reordered IS NULL) AS nulls, count(DISTINCT reordered) AS distinct_values FROM order_products_prior
UNION ALL
SELECT 'order_products_train' AS table_name, 'order_id' AS column_name, count(*) AS rows, count_if(order_id IS NULL) AS nulls, count(DISTINCT order_id) AS distinct_values FROM order_products_train
UNION ALL
SELECT 'order_products_train' AS table_name, 'product_id' AS column_name, count(*) AS rows, count_if(product_id IS NULL) AS nulls, count(DISTINCT product_id) AS distinct_values FROM order_products_train
UNION ALL
SELECT 'order_products_train' AS table_name, 'add_to_cart_order' AS column_name, count(*) AS rows, count_if(add_to_cart_order IS NULL) AS nulls, count(DISTINCT add_to_cart_order) AS distinct_values FROM order_products_train
UNION ALL
SELECT 'order_products_train' AS table_name, 'reordered' AS column_name, count(*) AS rows, count_if(reordered IS NULL) AS nulls, count(DISTINCT reordered) AS distinct_values FROM order_products_train
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS rows, count_if(product_id IS NULL) AS nulls, count(DISTINCT product_id) AS distinct_values FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) AS rows, count_if(product_name IS NULL) AS nulls, count(DISTINCT product_name) AS distinct_values FROM products
UNION ALL
SELECT 'products' AS table_name, 'aisle_id' AS column_name, count(*) AS rows, count_if(aisle_id IS NULL) AS nulls, count(DISTINCT aisle_id) AS distinct_values FROM products
UNION ALL
SELECT 'products' AS table_name, 'department_id' AS column_name, count(*) AS rows, count_if(department_id IS NULL) AS nulls, count(DISTINCT department_id) AS distinct_values FROM products
UNION ALL
SELECT 'aisles' AS table_name, 'aisle_id' AS column_name, count(*) AS rows, count_if(aisle_id IS NULL) AS nulls, count(DISTINCT aisle_id) AS distinct_values FROM aisles
UNION ALL
SELECT 'aisles' AS table_name, 'aisle' AS column_name, count(*) AS rows, count_if(aisle IS NULL) AS nulls, count(DISTINCT aisle) AS distinct_values FROM aisles
UNION ALL
SELECT 'departments' AS table_name, 'department_id' AS column_name, count(*) AS rows, count_if(department_id IS NULL) AS nulls, count(DISTINCT department_id) AS distinct_values FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'department' AS column_name, count(*) AS rows, count_if(department IS NULL) AS nulls, count(DISTINCT department) AS distinct_values FROM departments
UNION ALL
SELECT 'landing_lines' AS table_name, 'file_path' AS column_name, count(*) AS rows, count_if(file_path IS NULL) AS nulls, count(DISTINCT file_path) AS distinct_values FROM landing_lines
UNION ALL
SELECT 'landing_lines' AS table_name, 'line_number' AS column_name, count(*) AS rows, count_if(line_number IS NULL) AS nulls, count(DISTINCT line_number) AS distinct_values FROM landing_lines
UNION ALL
SELECT 'landing_lines' AS table_name, 'line' AS column_name, count(*) AS rows, count_if(line IS NULL) AS nulls, count(DISTINCT line) AS distinct_values FROM landing_lines
UNION ALL
SELECT 'landing_lines' AS table_name, 'landed_at' AS column_name, count(*) AS rows, count_if(landed_at IS NULL) AS nulls, count(DISTINCT landed_at) AS distinct_values FROM landing_lines
