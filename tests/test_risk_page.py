"""The risk page's table on hand-made scores."""

from shelfline.plans.risk_page import risk_table


def test_positions_and_band_sizes(spark):
    scores = spark.createDataFrame(
        [("ST3", 0.9, "High"), ("ST1", 0.9, "High"), ("ST2", 0.5, "Medium"), ("ST4", 0.1, "Low")],
        "store_id string, churn_probability double, risk_band string").selectExpr(
        "*", "2L AS order_count", "4.0D AS lifetime_spend", "2.0D AS avg_basket_size", "3 AS days_since_last_order")
    rows = sorted(risk_table(scores).collect(), key=lambda r: r.position)
    assert [(r.store_id, r.position, r.band_stores) for r in rows] == [("ST1", 1, 2), ("ST3", 2, 2), ("ST2", 3, 1), ("ST4", 4, 1)]
