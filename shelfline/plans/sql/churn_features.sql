, cutoff AS (SELECT CAST(max(order_date) - INTERVAL 45 DAY AS DATE) AS asof FROM silver_sales)
SELECT s.store_id, c.asof,
       count(*) AS order_count,
       sum(s.revenue) AS lifetime_spend,
       sum(s.revenue) / count(*) AS avg_basket_size,
       CAST(date_diff('day', max(s.order_date), c.asof) AS INTEGER) AS days_since_last_order,
       CASE WHEN EXISTS (SELECT 1 FROM silver_sales s2
                         WHERE s2.store_id = s.store_id AND s2.order_date > c.asof)
            THEN 0 ELSE 1 END AS churned
FROM silver_sales s, cutoff c
WHERE s.order_date <= c.asof
GROUP BY s.store_id, c.asof
