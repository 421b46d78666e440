"""Jobs and per-question plans composed from the operators.

Each public function here takes a session and the folder holding the landed
tables (``sales_log``, ``kpi_requests``, ``forecast_requests``,
``sql_submissions`` as Parquet) and returns a DataFrame.
"""
