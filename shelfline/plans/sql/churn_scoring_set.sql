, cutoff AS (SELECT max(order_date) AS asof FROM silver_sales)
SELECT s.store_id, c.asof,
       count(*) AS order_count,
       sum(s.revenue) AS lifetime_spend,
       sum(s.revenue) / count(*) AS avg_basket_size,
       CAST(date_diff('day', max(s.order_date), c.asof) AS INTEGER) AS days_since_last_order
FROM silver_sales s, cutoff c
WHERE s.order_date <= c.asof
GROUP BY s.store_id, c.asof
