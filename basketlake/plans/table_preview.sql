-- The five catalog rows with the smallest product id and the catalog's row count.
WITH catalog AS (
    SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
    FROM products p
    LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
    LEFT JOIN departments d ON p.department_id = d.department_id
)
SELECT *, (SELECT count(*) FROM catalog) AS total_rows
FROM catalog ORDER BY product_id, aisle NULLS FIRST LIMIT 5
