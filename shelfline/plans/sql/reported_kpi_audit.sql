SELECT r.request_id,
       coalesce(sum(s.revenue) FILTER (s.received_at < r.requested_at), 0.0) AS revenue_then,
       count(*) FILTER (s.received_at < r.requested_at) AS orders_then,
       coalesce(sum(s.revenue), 0.0) AS revenue_now,
       count(s.order_id) AS orders_now
FROM kpi_requests r
LEFT JOIN silver_sales s
  ON (r.range_start IS NULL OR r.range_end IS NULL
      OR s.order_date BETWEEN r.range_start AND r.range_end)
GROUP BY r.request_id
