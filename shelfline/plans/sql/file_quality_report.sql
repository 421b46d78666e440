, per_line AS (
  SELECT c.source_file, c.received_at, c.rejection_reason FROM classified c
)
SELECT source_file, received_at,
       count(*) AS lines,
       count(*) FILTER (WHERE rejection_reason IS NULL) AS clean,
       count(*) FILTER (WHERE rejection_reason = 'missing_order_id') AS missing_order_id,
       count(*) FILTER (WHERE rejection_reason = 'unparseable_or_missing_date') AS unparseable_or_missing_date,
       count(*) FILTER (WHERE rejection_reason = 'non_numeric_quantity') AS non_numeric_quantity,
       count(*) FILTER (WHERE rejection_reason = 'non_positive_quantity') AS non_positive_quantity,
       count(*) FILTER (WHERE rejection_reason = 'invalid_price') AS invalid_price,
       count(*) FILTER (WHERE rejection_reason = 'missing_store') AS missing_store,
       count(*) FILTER (WHERE rejection_reason = 'missing_sku') AS missing_sku,
       count(*) FILTER (WHERE rejection_reason = 'duplicate_order_id') AS duplicate_order_id,
       (count(*) FILTER (WHERE rejection_reason IS NULL))::DOUBLE / count(*) AS clean_share
FROM per_line GROUP BY source_file, received_at
