, demand AS (
  SELECT order_date, store_id, sku, CAST(sum(quantity) AS BIGINT) AS units
  FROM silver_sales GROUP BY order_date, store_id, sku
),
split AS (
  SELECT units, order_date <= (SELECT max(order_date) FROM demand) - INTERVAL 30 DAY AS is_train
  FROM demand
),
base AS (SELECT count(*) AS train_rows, avg(units::DOUBLE) AS baseline FROM split WHERE is_train)
SELECT b.train_rows,
       (SELECT count(*) FROM split WHERE NOT is_train) AS test_rows,
       b.baseline,
       CASE WHEN b.train_rows > 0 AND (SELECT count(*) FROM split WHERE NOT is_train) > 0
            THEN (SELECT avg(abs(units - b.baseline)) FROM split WHERE NOT is_train) END AS baseline_mae
FROM base b
