"""shelfline: a Spark-native sales analytics engine.

Raw order-line extracts are landed as Bronze, typed and validated into
Silver (with a quarantine that keeps every rejected line and its reason),
and summarised into Gold tables: daily KPIs, demand features and
point-in-time store snapshots for churn. MLlib models forecast demand and
score churn, and a guarded SQL entry point answers read-only questions over
the Silver and Gold tables.

Every operator is a function from DataFrames to a DataFrame, built from
Spark's own expressions so Catalyst can prune, push down and plan it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
