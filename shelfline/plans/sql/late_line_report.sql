SELECT source_file, received_at,
       any_value(try_strptime(regexp_extract(source_file, '_([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE) AS file_day,
       count(*) AS clean_lines,
       count(*) FILTER (WHERE date_diff('day', order_date,
           try_strptime(regexp_extract(source_file, '_([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE) >= 1) AS late_lines,
       CAST(max(date_diff('day', order_date,
           try_strptime(regexp_extract(source_file, '_([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE))
           FILTER (WHERE date_diff('day', order_date,
           try_strptime(regexp_extract(source_file, '_([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE) >= 1) AS INTEGER) AS max_days_late
FROM silver_sales
GROUP BY source_file, received_at
