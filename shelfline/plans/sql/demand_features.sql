SELECT order_date, store_id, sku, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(dayofweek(order_date) AS INTEGER) AS day_of_week,
       CAST(day(order_date) AS INTEGER) AS day_of_month,
       CAST(month(order_date) AS INTEGER) AS month
FROM silver_sales GROUP BY order_date, store_id, sku
