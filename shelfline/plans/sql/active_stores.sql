SELECT (SELECT max(order_date) FROM silver_sales) AS as_of,
       count(DISTINCT store_id) AS active_stores
FROM silver_sales
WHERE order_date > (SELECT max(order_date) FROM silver_sales) - INTERVAL 30 DAY
