-- The ten most bought products of each department.
WITH c AS (
    SELECT p.department_id, p.product_id, p.product_name, count(*) AS lines
    FROM order_products_prior l JOIN products p ON l.product_id = p.product_id
    GROUP BY p.department_id, p.product_id, p.product_name
),
r AS (
    SELECT *, (row_number() OVER (PARTITION BY department_id
                                  ORDER BY lines DESC, product_id))::INTEGER AS rank
    FROM c
)
SELECT department_id, rank, product_id, product_name, lines FROM r WHERE rank <= 10
