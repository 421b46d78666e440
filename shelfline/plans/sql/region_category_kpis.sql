, regions AS (
  SELECT s.order_date, s.store_id, s.sku, s.revenue, s.quantity, m.valid_from, m.record_id,
         s.order_id, upper(trim(m.region, ' ')) AS region
  FROM silver_sales s LEFT JOIN store_master m
    ON upper(trim(m.store_id, ' ')) = s.store_id AND m.valid_from <= s.order_date
  QUALIFY row_number() OVER (PARTITION BY s.order_id ORDER BY m.valid_from DESC NULLS LAST, m.record_id DESC) = 1
),
placed AS (
  SELECT r.*, upper(trim(p.category, ' ')) AS category
  FROM regions r LEFT JOIN product_master p
    ON upper(trim(p.sku, ' ')) = r.sku AND p.valid_from <= r.order_date
  QUALIFY row_number() OVER (PARTITION BY r.order_id ORDER BY p.valid_from DESC NULLS LAST, p.record_id DESC) = 1
)
SELECT order_date, coalesce(nullif(region, ''), 'UNKNOWN') AS region,
       coalesce(nullif(category, ''), 'UNKNOWN') AS category, sum(revenue) AS revenue,
       count(*) AS orders, sum(quantity) AS units, count(DISTINCT store_id) AS active_stores
FROM placed
GROUP BY ALL
