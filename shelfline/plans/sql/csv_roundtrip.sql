SELECT NULLIF(order_id, '') AS order_id, NULLIF(order_date, '') AS order_date,
       NULLIF(store_id, '') AS store_id, NULLIF(sku, '') AS sku,
       NULLIF(quantity, '') AS quantity, NULLIF(unit_price, '') AS unit_price
FROM sales_log
