-- Combined order-line rows per split.
SELECT 'prior' AS source_set, count(*) AS rows FROM order_products_prior
UNION ALL
SELECT 'train' AS source_set, count(*) AS rows FROM order_products_train
