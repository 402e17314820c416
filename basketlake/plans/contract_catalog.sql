-- Violation counts of the product catalog rules.
WITH catalog AS (
    SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
    FROM products p
    LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
    LEFT JOIN departments d ON p.department_id = d.department_id
)
SELECT rule, violations FROM (
    SELECT
        count_if(product_id IS NULL) AS null_product_id,
        count_if(product_name IS NULL) AS null_product_name,
        count_if(aisle_id IS NULL) AS null_aisle_id,
        count_if(aisle IS NULL) AS null_aisle,
        count_if(department_id IS NULL) AS null_department_id,
        count_if(department IS NULL) AS null_department,
        count_if(product_id < 1) AS id_min_product_id,
        count_if(aisle_id < 1) AS id_min_aisle_id,
        count_if(department_id < 1) AS id_min_department_id
    FROM catalog
) UNPIVOT (violations FOR rule IN (null_product_id, null_product_name, null_aisle_id, null_aisle,
                                   null_department_id, null_department, id_min_product_id,
                                   id_min_aisle_id, id_min_department_id))
