, demand AS (
  SELECT order_date, store_id, sku, CAST(sum(quantity) AS BIGINT) AS units
  FROM silver_sales GROUP BY order_date, store_id, sku
)
SELECT order_date, store_id, sku, units,
       CASE WHEN order_date <= (SELECT max(order_date) FROM demand) - INTERVAL 30 DAY
            THEN 'train' ELSE 'test' END AS split
FROM demand
