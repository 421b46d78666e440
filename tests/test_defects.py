"""Laws of deliberate corruption: shares, matching reasons, clean repairs."""

import pytest
from pyspark.sql import functions as F

from shelfline.operators.cleanse import classify
from shelfline.operators.defects import DEFECT_SHARES, EXPECTED_REASON, inject_defects, inject_duplicates
from shelfline.plans.common import silver


@pytest.fixture(scope="module")
def clean(spark, sf001):
    s = silver(spark, sf001)
    return s.select("order_id", F.date_format("order_date", "yyyy-MM-dd").alias("order_date"),
                    "store_id", "sku", F.col("quantity").cast("string").alias("quantity"),
                    F.format_string("%.2f", "unit_price").alias("unit_price")).cache()


def _as_landed(df):
    return df.withColumns({"source_file": F.lit("f.csv"),
                           "line_no": F.monotonically_increasing_id(),
                           "received_at": F.lit("2025-01-01 00:00:00").cast("timestamp")})


def test_shares(clean):
    out = inject_defects(clean, seed=42)
    n = out.count()
    assert n >= 10_000
    got = {r.defect: r["count"] for r in out.groupBy("defect").count().collect()}
    for name, share in DEFECT_SHARES:
        assert abs(100.0 * got[name] / n - share) <= 0.5, name


def test_cleansing_rejects_exactly_the_rejecting_defects(clean):
    out = inject_defects(clean, seed=42)
    classified = classify(_as_landed(out), hot_key_rows=0)
    mismatches = classified.where(
        F.coalesce(F.col("rejection_reason"), F.lit("-")) !=
        F.coalesce(F.create_map(*[F.lit(x) for kv in EXPECTED_REASON.items() for x in kv])[F.col("defect")],
                   F.lit("-")))
    assert mismatches.count() == 0


def test_repairable_defects_clean_back(clean):
    out = inject_defects(clean, seed=42).where(F.col("defect").isin("day_first_date", "messy_sku"))
    repaired = classify(_as_landed(out), hot_key_rows=0).select(
        "order_id", F.date_format("order_date", "yyyy-MM-dd").alias("order_date"), "sku")
    original = clean.select("order_id", "order_date", "sku")
    assert repaired.join(original, ["order_id", "order_date", "sku"], "left_anti").count() == 0


def test_same_seed_same_rows(clean):
    a, b = inject_defects(clean, seed=42), inject_defects(clean, seed=42)
    assert a.exceptAll(b).count() == 0
    assert inject_defects(clean, seed=7).exceptAll(a).count() > 0


def test_duplicates(clean):
    dirty = inject_defects(clean, seed=42)
    out = inject_duplicates(dirty, seed=42)
    n = dirty.count()
    copies = out.where("copy = 1").count()
    assert abs(100.0 * copies / n - 1.0) <= 0.2
    classified = classify(_as_landed(out), hot_key_rows=0).cache()
    kept = classified.where(F.col("rejection_reason").isNull())
    assert kept.groupBy("order_id").count().where("count > 1").count() == 0
    picked = out.where("copy = 1").select("order_id")
    pair = classified.join(picked, "order_id").groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.coalesce("rejection_reason", F.lit("clean")))).alias("r"))
    bad = pair.where(~((F.col("r")[0] == F.col("r")[1]) |
                       ((F.col("r")[0] == "clean") & (F.col("r")[1] == "duplicate_order_id"))))
    assert bad.count() == 0
