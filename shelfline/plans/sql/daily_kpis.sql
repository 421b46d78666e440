SELECT * FROM daily ORDER BY order_date
