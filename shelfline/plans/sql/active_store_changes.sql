, days AS (SELECT DISTINCT store_id, order_date FROM silver_sales),
asked AS (
  SELECT *, range_start IS NULL OR range_end IS NULL AS whole,
         range_start - CAST(range_end - range_start + 1 AS INTEGER) AS back
  FROM kpi_requests
),
activity AS (
  SELECT r.request_id, d.store_id,
         bool_or(r.whole OR d.order_date BETWEEN r.range_start AND r.range_end) AS now,
         bool_or(NOT r.whole AND r.range_start <= r.range_end
                 AND d.order_date BETWEEN r.back AND r.range_start - 1) AS before
  FROM asked r JOIN days d
    ON r.whole OR (d.order_date BETWEEN r.back AND r.range_end)
  GROUP BY r.request_id, d.store_id
)
SELECT r.request_id,
       count(*) FILTER (a.now) AS active_stores,
       count(*) FILTER (a.before) AS previous_active_stores,
       count(*) FILTER (a.now AND NOT a.before) AS gained_stores,
       count(*) FILTER (a.before AND NOT a.now) AS lost_stores
FROM kpi_requests r LEFT JOIN activity a USING (request_id)
GROUP BY r.request_id
