-- Products whose names match after Unicode NFC, white-space folding and lower case.
WITH named AS (
    SELECT product_id,
           lower(trim(regexp_replace(nfc_normalize(product_name), '\s+', ' ', 'g'))) AS normalized_name
    FROM products WHERE product_id IS NOT NULL
)
SELECT normalized_name, count(DISTINCT product_id)::INTEGER AS products,
       list_sort(list(DISTINCT product_id)) AS product_ids
FROM named GROUP BY normalized_name HAVING count(DISTINCT product_id) >= 2
