-- Common table expressions that type, rank and classify sales_log lines,
-- ending in the silver_sales and silver_quarantine relations.
typed AS (
  SELECT source_file, line_no, received_at,
         NULLIF(trim(order_id, ' '), '') AS order_id,
         COALESCE(
           CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(trim(order_date, ' '), '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(trim(order_date, ' '), '%d/%m/%Y') END
         )::DATE AS order_date,
         upper(trim(store_id, ' ')) AS store_id,
         upper(trim(sku, ' ')) AS sku,
         CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(round(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38, 10)), 0) AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(trim(unit_price, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(unit_price, ' ') AS DOUBLE) END AS unit_price
  FROM sales_log
),
ranked AS (
  SELECT *, CASE WHEN order_id IS NOT NULL THEN row_number() OVER (
              PARTITION BY order_id ORDER BY received_at, source_file, line_no) END AS rn
  FROM typed
),
classified AS (
  SELECT *, CASE
      WHEN order_id IS NULL THEN 'missing_order_id'
      WHEN order_date IS NULL THEN 'unparseable_or_missing_date'
      WHEN quantity IS NULL THEN 'non_numeric_quantity'
      WHEN quantity <= 0 THEN 'non_positive_quantity'
      WHEN unit_price IS NULL OR unit_price <= 0 THEN 'invalid_price'
      WHEN store_id IS NULL OR store_id = '' THEN 'missing_store'
      WHEN sku IS NULL OR sku = '' THEN 'missing_sku'
      WHEN rn > 1 THEN 'duplicate_order_id'
    END AS rejection_reason
  FROM ranked
),
silver_sales AS (
  SELECT order_id, order_date, store_id, sku, quantity, unit_price,
         quantity * unit_price AS revenue, source_file, line_no, received_at
  FROM classified WHERE rejection_reason IS NULL
),
silver_quarantine AS (
  SELECT order_id, order_date, store_id, sku, quantity, unit_price,
         source_file, line_no, received_at, rn, rejection_reason
  FROM classified WHERE rejection_reason IS NOT NULL
),
daily AS (
  SELECT order_date, sum(revenue) AS revenue, count(*) AS orders,
         CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT store_id) AS active_stores
  FROM silver_sales GROUP BY order_date
)
