"""Incremental loads equal the batch build and are idempotent."""

import datetime as dt

from pyspark.sql import functions as F

from shelfline.operators.cleanse import classify, silver_quarantine, silver_sales
from shelfline.sources.bronze import audit_columns
from shelfline.streaming import incremental
from tests.lines import RAW_SCHEMA

T1 = dt.datetime(2024, 7, 1, 6)
T2 = dt.datetime(2024, 7, 3, 6)
# Made-up landed lines for this test: two files, repeated ids across them,
# an identical line landed twice, a late line and a line without an id.
ROWS = [
    ("f1.csv", 1, T1, "A1", "2024-07-01", "S1", "K1", "2", "1.0"),
    ("f1.csv", 2, T1, "A2", "2024-07-01", "S1", "K1", "abc", "1.0"),
    ("f1.csv", 3, T1, "A3", "2024-07-01", "S2", "K2", "1", "2.0"),
    ("f1.csv", 3, T1, "A3", "2024-07-01", "S2", "K2", "1", "2.0"),
    ("f2.csv", 1, T2, "A1", "2024-07-02", "S1", "K1", "5", "1.0"),
    ("f2.csv", 2, T2, "A2", "2024-07-02", "S1", "K1", "3", "1.0"),
    ("f2.csv", 3, T2, "A4", "2024-06-01", "S3", "K1", "4", "1.5"),
    ("f2.csv", 4, T2, None, "2024-07-02", "S1", "K1", "1", "1.0"),
]


def _load(spark, database, rows, load_id):
    incremental.merge_load(spark.createDataFrame(rows, RAW_SCHEMA), load_id, database, hot_key_rows=0)


def _state(spark, database):
    s = incremental.silver_table(spark, database).drop("_ingested_at", "_batch_id")
    q = incremental.quarantine_table(spark, database).drop("_ingested_at", "_batch_id")
    return s, q


def test_two_loads_equal_one_batch(spark, database):
    _load(spark, database, ROWS[:4], 0)
    _load(spark, database, ROWS[4:], 1)
    s, q = _state(spark, database)
    batch = classify(audit_columns(spark.createDataFrame(ROWS, RAW_SCHEMA)), hot_key_rows=0)
    bs = silver_sales(batch).drop("_ingested_at", "_batch_id")
    bq = silver_quarantine(batch).drop("_ingested_at", "_batch_id")
    assert s.exceptAll(bs).count() == 0 and bs.exceptAll(s).count() == 0
    assert q.exceptAll(bq).count() == 0 and bq.exceptAll(q).count() == 0
    reasons = {(r.order_id, r.line_no, r.source_file): r.rejection_reason for r in q.collect()}
    assert reasons[("A1", 1, "f2.csv")] == "duplicate_order_id"
    assert reasons[("A2", 2, "f2.csv")] == "duplicate_order_id"


def test_rerunning_a_load_changes_nothing(spark, database):
    _load(spark, database, ROWS[:4], 0)
    _load(spark, database, ROWS[4:], 1)
    s1, q1 = [df.collect() for df in _state(spark, database)]
    _load(spark, database, ROWS[4:], 1)
    s2, q2 = [df.collect() for df in _state(spark, database)]
    def key(row):
        return [(v is None, str(v)) for v in row]
    assert sorted(map(tuple, s1), key=key) == sorted(map(tuple, s2), key=key)
    assert sorted(map(tuple, q1), key=key) == sorted(map(tuple, q2), key=key)
    bronze = spark.table(f"`{database}`.bronze_sales")
    assert bronze.count() == len(ROWS)


def test_daily_view_takes_late_lines(spark, database):
    _load(spark, database, ROWS[:4], 0)
    _load(spark, database, ROWS[4:], 1)
    daily = {r.order_date: r for r in incremental.publish_daily_kpis(spark, database).collect()}
    assert daily[dt.date(2024, 6, 1)].revenue == 6.0
    assert daily[dt.date(2024, 7, 1)].orders == 2


def test_stream_resumes_from_its_checkpoint(spark, database, tmp_path):
    schema = spark.createDataFrame([], RAW_SCHEMA).schema
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    spark.createDataFrame(ROWS[:4], RAW_SCHEMA).coalesce(1).write.parquet(f"{landing}/a")
    q = incremental.start_ingest_stream(spark, f"{landing}/*", schema, database, ckpt)
    q.awaitTermination()
    spark.createDataFrame(ROWS[4:], RAW_SCHEMA).coalesce(1).write.parquet(f"{landing}/b")
    q = incremental.start_ingest_stream(spark, f"{landing}/*", schema, database, ckpt)
    q.awaitTermination()
    s, _ = _state(spark, database)
    assert sorted(r.order_id for r in s.collect()) == ["A1", "A3", "A4"]
    assert spark.table(f"`{database}`.bronze_sales").count() == len(ROWS)
    assert spark.table(f"`{database}`.bronze_sales").agg(F.countDistinct("_load")).first()[0] == 2


def test_loads_open_only_the_counts_they_may_need(spark, database):
    # Made-up ids in order, as they are given out; each load repeats one id of the load before, and the last one the very first id.
    rows, n = [], 12
    for load in range(n):
        ids = [f"ORD{load * 10_000 + i:012d}" for i in range(5)]
        ids += [f"ORD{(load - 1) * 10_000:012d}"] if load else []
        ids += ["ORD000000000000", "odd", ""] if load == n - 1 else []
        at = T1 + dt.timedelta(days=load)
        rows.append([(f"f{load}.csv", i, at, order, "2024-07-01", "S1", "K1", "1", "1.0") for i, order in enumerate(ids)])
        _load(spark, database, rows[-1], load)
    opened = [incremental.loads_sharing_ids(spark, database, load, spark.createDataFrame([(r[3],) for r in rows[load]], "order_id string"))
              for load in range(n)]
    assert opened[0] == [] and opened[1:-1] == [[load - 1] for load in range(1, n - 1)] and opened[-1] == [0, 1, n - 2]
    s, q = _state(spark, database)
    batch = classify(audit_columns(spark.createDataFrame(sum(rows, []), RAW_SCHEMA)), hot_key_rows=0)
    for got, want in ((s, silver_sales(batch)), (q, silver_quarantine(batch))):
        want = want.drop("_ingested_at", "_batch_id")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_duplicate_report_on_hand_made_lines(spark):
    from shelfline.operators.reports import duplicate_order_report
    report = {r.order_id: r for r in duplicate_order_report(
        audit_columns(spark.createDataFrame(ROWS, RAW_SCHEMA))).collect()}
    assert set(report) == {"A1", "A2", "A3"}
    a1, a2, a3 = report["A1"], report["A2"], report["A3"]
    assert (a1.copies, a1.files, a1.versions, a1.first_file, a1.first_line, a1.kept) == (2, 2, 2, "f1.csv", 1, True)
    assert (a2.copies, a2.files, a2.versions, a2.first_file, a2.first_line, a2.kept) == (2, 2, 2, "f1.csv", 2, False)
    assert (a3.copies, a3.files, a3.versions, a3.kept) == (2, 1, 1, True)
