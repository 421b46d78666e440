SELECT r.request_id,
       coalesce(sum(d.revenue), 0.0) AS revenue,
       CAST(coalesce(sum(d.orders), 0) AS BIGINT) AS orders,
       (SELECT count(DISTINCT store_id) FROM silver_sales
         WHERE order_date > (SELECT max(order_date) FROM silver_sales) - INTERVAL 30 DAY) AS active_stores,
       (SELECT count(*) FROM silver_quarantine) AS quarantined_rows,
       (SELECT count(*) FROM silver_sales) / ((SELECT count(*) FROM silver_sales) + (SELECT count(*) FROM silver_quarantine)) AS clean_share
FROM kpi_requests r
LEFT JOIN daily d
  ON (r.range_start IS NULL OR r.range_end IS NULL
      OR d.order_date BETWEEN r.range_start AND r.range_end)
GROUP BY r.request_id
