-- Each extract's column names in order, compared with its source contract.
WITH expected(table_name, columns) AS (
    VALUES ('shop_orders', 'order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order'),
           ('order_products_prior', 'order_id,product_id,add_to_cart_order,reordered'),
           ('order_products_train', 'order_id,product_id,add_to_cart_order,reordered'),
           ('products', 'product_id,product_name,aisle_id,department_id'),
           ('aisles', 'aisle_id,aisle'),
           ('departments', 'department_id,department')
),
actual AS (
    SELECT table_name, string_agg(column_name, ',' ORDER BY ordinal_position) AS actual
    FROM information_schema.columns GROUP BY table_name
)
SELECT e.table_name, a.actual, coalesce(a.actual = e.columns, false) AS matches
FROM expected e JOIN actual a USING (table_name)
