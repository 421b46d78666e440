SELECT rejection_reason, count(*) AS row_count
FROM silver_quarantine GROUP BY rejection_reason
ORDER BY row_count DESC, rejection_reason
