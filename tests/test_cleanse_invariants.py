"""Laws of the Bronze -> Silver split on the landed tables."""

import pytest
from pyspark.sql import functions as F

from shelfline.operators.cleanse import (REJECTION_REASONS, classify, silver_quarantine,
                                         silver_sales)
from shelfline.plans.common import bronze_lines


@pytest.fixture(scope="module")
def split(spark, sf001):
    classified = classify(bronze_lines(spark, sf001)).cache()
    return classified, silver_sales(classified), silver_quarantine(classified)


def test_every_line_has_one_outcome(split):
    classified, silver, quarantine = split
    assert silver.count() + quarantine.count() == classified.count()


def test_silver_ids_are_unique(split):
    _, silver, _ = split
    assert silver.select("order_id").distinct().count() == silver.count()


def test_only_known_reasons(split):
    _, _, quarantine = split
    reasons = {r[0] for r in quarantine.select("rejection_reason").distinct().collect()}
    assert reasons <= set(REJECTION_REASONS)


def test_units_are_preserved_by_gold(spark, split):
    from shelfline.operators.features import demand_features
    from shelfline.operators.kpis import daily_kpis
    _, silver, _ = split
    total = silver.agg(F.sum("quantity")).first()[0]
    assert daily_kpis(silver).agg(F.sum("units")).first()[0] == total
    assert demand_features(silver).agg(F.sum("units")).first()[0] == total


def test_hot_key_path_gives_the_same_ranks(spark, sf001):
    """Forcing every repeated id through the range-partitioned path changes nothing."""
    bronze = bronze_lines(spark, sf001).cache()
    plain = classify(bronze, hot_key_rows=0).select("source_file", "line_no", "received_at", "rn", "rejection_reason")
    routed = classify(bronze, hot_key_rows=1).select("source_file", "line_no", "received_at", "rn", "rejection_reason")
    key = ["source_file", "line_no", "received_at"]
    # Identical landed rows may swap ranks, so compare multisets per line key.
    a = plain.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("rn", "rejection_reason"))).alias("v"))
    b = routed.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("rn", "rejection_reason"))).alias("v"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf001):
    base = bronze_lines(spark, sf001)
    one = silver_sales(classify(base.coalesce(1), hot_key_rows=0)).select("order_id", "source_file", "line_no")
    many = silver_sales(classify(base.repartition(13), hot_key_rows=0)).select("order_id", "source_file", "line_no")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_empty_input_gives_empty_tables(spark, sf001):
    from shelfline.operators.features import churn_features, churn_scoring_set
    from shelfline.operators.kpis import active_stores, date_bounds
    empty = bronze_lines(spark, sf001).limit(0)
    silver = silver_sales(classify(empty, hot_key_rows=0))
    assert silver.count() == 0
    assert churn_features(silver).count() == 0
    assert churn_scoring_set(silver).count() == 0
    row = active_stores(silver).first()
    assert row.as_of is None and row.active_stores == 0
    assert date_bounds(silver).first().last_date is None


def test_lines_without_id_are_spread_over_tasks(spark):
    """A third of all lines with no order id must not land in one window task."""
    from tests.lines import RAW_SCHEMA
    import datetime as dt
    rows = [("f.csv", i, dt.datetime(2024, 7, 1), None if i % 3 == 0 else f"A{i}",
             "2024-07-01", "S1", "K1", "1", "1.0") for i in range(30_000)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(4)
    ranked = classify(raw, hot_key_rows=0).where("order_id IS NULL")
    sizes = [r["count"] for r in ranked.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert sum(sizes) == 10_000
    assert max(sizes) < 0.3 * 10_000


def test_build_of_empty_input_writes_empty_tables(spark, sf001):
    from shelfline.plans.medallion import BUILD_TABLES, run_build
    from shelfline.sources.tables import read_source
    db = "empty_build"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    counts = {r.table_name: r.row_count
              for r in run_build(spark, read_source(spark, sf001, "sales_log").limit(0), db).collect()}
    assert counts == {t: 0 for t in BUILD_TABLES}
