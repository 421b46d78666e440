, lines AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, store_id, sku,
         CAST(sum(quantity) AS DOUBLE) AS units, sum(revenue) AS revenue
  FROM silver_sales GROUP BY ALL
),
months AS (SELECT DISTINCT month, CAST(month - INTERVAL 1 MONTH AS DATE) AS earlier FROM lines),
stores AS (SELECT DISTINCT month, store_id FROM lines),
changes AS (
  SELECT m.month, n.revenue AS now, 0.0 AS before,
         CASE WHEN s.store_id IS NULL THEN 'gained' WHEN p.sku IS NULL THEN 'range' ELSE 'both' END AS cause,
         n.units, p.units AS old_units, p.revenue AS old_revenue
  FROM months m JOIN lines n USING (month)
  LEFT JOIN stores s ON s.month = m.earlier AND s.store_id = n.store_id
  LEFT JOIN lines p ON p.month = m.earlier AND p.store_id = n.store_id AND p.sku = n.sku
  UNION ALL
  SELECT m.month, 0.0, p.revenue,
         CASE WHEN s.store_id IS NULL THEN 'lost' WHEN n.sku IS NULL THEN 'range' ELSE 'counted above' END,
         NULL, NULL, NULL
  FROM months m JOIN lines p ON p.month = m.earlier
  LEFT JOIN stores s ON s.month = m.month AND s.store_id = p.store_id
  LEFT JOIN lines n ON n.month = m.month AND n.store_id = p.store_id AND n.sku = p.sku
)
SELECT month, sum(now) AS revenue, sum(before) AS previous_revenue,
       coalesce(sum(now) FILTER (cause = 'gained'), 0) AS gained_stores,
       coalesce(-sum(before) FILTER (cause = 'lost'), 0) AS lost_stores,
       coalesce(sum(now - before) FILTER (cause = 'range'), 0) AS range_change,
       coalesce(sum((units - old_units) * old_revenue / old_units) FILTER (cause = 'both'), 0) AS volume_change,
       coalesce(sum((now / units - old_revenue / old_units) * units) FILTER (cause = 'both'), 0) AS price_change
FROM changes GROUP BY month
