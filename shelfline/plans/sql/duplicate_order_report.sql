, raw AS (
  SELECT NULLIF(trim(order_id, ' '), '') AS oid, source_file, line_no, received_at,
         order_date, store_id, sku, quantity, unit_price
  FROM sales_log
),
firsts AS (
  SELECT oid, source_file, line_no, received_at,
         row_number() OVER (PARTITION BY oid ORDER BY received_at, source_file, line_no) AS k
  FROM raw WHERE oid IS NOT NULL
),
kept_ids AS (SELECT DISTINCT order_id FROM silver_sales)
SELECT r.oid AS order_id,
       count(*) AS copies,
       count(DISTINCT r.source_file) AS files,
       count(DISTINCT (r.order_date, r.store_id, r.sku, r.quantity, r.unit_price)) AS versions,
       any_value(f.source_file) AS first_file,
       any_value(f.line_no) AS first_line,
       any_value(k.order_id IS NOT NULL) AS kept
FROM raw r
JOIN firsts f ON f.oid = r.oid AND f.k = 1
LEFT JOIN kept_ids k ON k.order_id = r.oid
WHERE r.oid IS NOT NULL
GROUP BY r.oid
HAVING count(*) >= 2
