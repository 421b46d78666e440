SELECT r.request_id,
       coalesce(sum(d.revenue), 0.0) AS revenue,
       CAST(coalesce(sum(d.orders), 0) AS BIGINT) AS orders,
       count(d.order_date) AS days
FROM kpi_requests r
LEFT JOIN daily d
  ON (r.range_start IS NULL OR r.range_end IS NULL
      OR d.order_date BETWEEN r.range_start AND r.range_end)
GROUP BY r.request_id
