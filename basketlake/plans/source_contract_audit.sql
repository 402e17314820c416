-- Per drop and source file: present, header as contracted, physical data lines.
WITH lines AS (
    SELECT DISTINCT file_path, line_number,
           regexp_replace(line, '\r$', '') AS text
    FROM landing_lines
),
files AS (
    SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS drop_path,
           regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
           count(*) FILTER (WHERE line_number > 1) AS data_lines,
           max(CASE WHEN line_number = 1 THEN regexp_replace(text, '^\x{FEFF}', '') END) AS header
    FROM lines GROUP BY ALL
),
contracts(file_name, header) AS (
    VALUES ('orders.csv', 'order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order'),
           ('order_products__prior.csv', 'order_id,product_id,add_to_cart_order,reordered'),
           ('order_products__train.csv', 'order_id,product_id,add_to_cart_order,reordered'),
           ('products.csv', 'product_id,product_name,aisle_id,department_id'),
           ('aisles.csv', 'aisle_id,aisle'),
           ('departments.csv', 'department_id,department')
),
drops AS (SELECT DISTINCT drop_path FROM files)
SELECT d.drop_path, c.file_name, f.file_name IS NOT NULL AS present,
       CASE WHEN f.file_name IS NOT NULL THEN coalesce(f.header = c.header, false) END AS header_ok,
       f.data_lines
FROM drops d CROSS JOIN contracts c
LEFT JOIN files f ON f.drop_path = d.drop_path AND f.file_name = c.file_name
