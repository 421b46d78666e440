SELECT sku, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, sku) AS INTEGER) AS rank
FROM (SELECT sku, sum(revenue) AS revenue FROM silver_sales GROUP BY sku)
ORDER BY revenue DESC, sku LIMIT 10
