, demand AS (SELECT DISTINCT store_id, sku FROM silver_sales)
SELECT 'store' AS kind, store_id AS value,
       CAST(row_number() OVER (ORDER BY store_id) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT store_id FROM demand)
UNION ALL
SELECT 'sku' AS kind, sku AS value,
       CAST(row_number() OVER (ORDER BY sku) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT sku FROM demand)
