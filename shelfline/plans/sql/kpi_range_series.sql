SELECT r.request_id, d.order_date, d.revenue,
       avg(d.revenue) OVER (PARTITION BY r.request_id ORDER BY d.order_date
                            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7d_avg
FROM kpi_requests r
JOIN daily d
  ON (r.range_start IS NULL OR r.range_end IS NULL
      OR d.order_date BETWEEN r.range_start AND r.range_end)
