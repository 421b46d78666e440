SELECT c AS clean_rows, q AS quarantined_rows,
       CASE WHEN c + q > 0 THEN c / (c + q) END AS clean_share
FROM (SELECT (SELECT count(*) FROM silver_sales) AS c,
             (SELECT count(*) FROM silver_quarantine) AS q)
