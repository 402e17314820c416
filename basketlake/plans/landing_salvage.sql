-- Data lines of rejected files: the good ones with their fields, the others with a reason.
WITH lines AS (
    SELECT file_path, line_number, any_value(line) AS line, min(landed_at) AS landed_at
    FROM landing_lines GROUP BY file_path, line_number
),
clean AS (
    SELECT file_path,
           regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS drop_path,
           regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
           line_number, landed_at,
           CASE WHEN line_number = 1
                THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
                ELSE regexp_replace(line, '\r$', '') END AS text
    FROM lines
),
contracts(file_name, table_name, header, width, columns, numeric_pos) AS (
    VALUES
        ('orders.csv', 'orders', 'order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order', 7, ['order_id', 'user_id', 'eval_set', 'order_number', 'order_dow', 'order_hour_of_day', 'days_since_prior_order'], [1, 2, 4, 5, 6, 7]),
        ('order_products__prior.csv', 'order_products_prior', 'order_id,product_id,add_to_cart_order,reordered', 4, ['order_id', 'product_id', 'add_to_cart_order', 'reordered'], [1, 2, 3, 4]),
        ('order_products__train.csv', 'order_products_train', 'order_id,product_id,add_to_cart_order,reordered', 4, ['order_id', 'product_id', 'add_to_cart_order', 'reordered'], [1, 2, 3, 4]),
        ('products.csv', 'products', 'product_id,product_name,aisle_id,department_id', 4, ['product_id', 'product_name', 'aisle_id', 'department_id'], [1, 3, 4]),
        ('aisles.csv', 'aisles', 'aisle_id,aisle', 2, ['aisle_id', 'aisle'], [1]),
        ('departments.csv', 'departments', 'department_id,department', 2, ['department_id', 'department'], [1])
),
data AS (
    SELECT c.file_path, c.file_name, c.line_number, c.text, k.table_name, k.width,
           k.columns, k.numeric_pos,
           list_transform(
               regexp_extract_all(',' || c.text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: nullif(CASE WHEN length(f) >= 2 AND f LIKE '"%"'
                                     THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           ) AS fields
    FROM clean c JOIN contracts k USING (file_name)
    WHERE c.line_number > 1 AND NOT regexp_full_match(c.text, '\s*')
),
checked AS (
    SELECT *, len(fields) = width AS width_ok,
           len(list_filter(numeric_pos, lambda i: fields[i] IS NOT NULL
                                                  AND NOT regexp_full_match(fields[i], '\d+(\.\d+)?'))) = 0
               AS numeric_ok
    FROM data
),
headers AS (
    SELECT c.file_path,
           coalesce(max(CASE WHEN c.line_number = 1 THEN c.text END) = any_value(k.header), false) AS exact,
           coalesce(lower(max(CASE WHEN c.line_number = 1 THEN c.text END)) = lower(any_value(k.header)), false)
               AS usable
    FROM clean c JOIN contracts k USING (file_name) GROUP BY c.file_path
),
rejected AS (
    SELECT h.file_path, h.usable
    FROM headers h LEFT JOIN checked d USING (file_path)
    GROUP BY h.file_path, h.exact, h.usable
    HAVING NOT h.exact OR count_if(NOT d.width_ok OR NOT d.numeric_ok) > 0
),
reasons AS (
    SELECT file_path, table_name, line_number,
           CASE WHEN NOT usable THEN 'header' WHEN NOT width_ok THEN 'field_count'
                WHEN NOT numeric_ok THEN 'not_numeric' END AS reason,
           fields, text
    FROM checked JOIN rejected USING (file_path)
)
SELECT file_path, table_name, line_number, reason,
       CASE WHEN reason IS NULL THEN fields END AS fields, text AS line
FROM reasons
