"""DataFrame -> DataFrame operators: cleansing, KPIs, features, risk, models."""
