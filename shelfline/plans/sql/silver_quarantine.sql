SELECT * FROM silver_quarantine
