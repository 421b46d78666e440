SELECT store_id, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, store_id) AS INTEGER) AS rank
FROM (SELECT store_id, sum(revenue) AS revenue FROM silver_sales GROUP BY store_id)
ORDER BY revenue DESC, store_id LIMIT 10
