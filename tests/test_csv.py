"""CSV export and all-text re-import keep every non-empty value exactly."""

from shelfline.sources.csv import export_csv, read_csv_log, read_csv_text

COLUMNS = ["order_id", "sku", "note"]
# Made-up values for this test: padding, tabs, no-break spaces, quotes,
# commas, embedded line breaks, non-ASCII text and a long free-text note.
VALUES = [
    ("  ORD1 ", "\tSKU-0001", "plain"),
    ("ORD2", " sku-0002", 'say "hi", then go'),
    ("ORD3", "SKU-0003", "line one\nline two"),
    ("ORD4", "café ✓ 📦", "x" * 5000),
    ("ORD5", "", None),
    ("ORD6", None, ","),
]


def test_round_trip_keeps_values(spark, tmp_path):
    df = spark.createDataFrame(VALUES, "order_id string, sku string, note string")
    export_csv(df, str(tmp_path / "out"))
    back = read_csv_text(spark, str(tmp_path / "out"), COLUMNS)
    got = sorted((r.order_id, r.sku, r.note) for r in back.collect())
    want = sorted((a, b if b else None, c if c else None) for a, b, c in VALUES)
    assert got == want


def test_large_exports_are_split_into_files_in_order(spark, tmp_path):
    df = spark.range(25).coalesce(1).selectExpr("concat('ORD', id) AS order_id")
    export_csv(df, str(tmp_path / "out"), file_rows=10)
    back = read_csv_log(spark, str(tmp_path / "out"), ["order_id"]).orderBy("source_file", "line_no").collect()
    assert len({r.source_file for r in back}) == 3
    assert [r.order_id for r in back] == [f"ORD{i}" for i in range(25)]


def test_compressed_exports_read_back_the_same(spark, tmp_path):
    df = spark.createDataFrame(VALUES, "order_id string, sku string, note string").coalesce(1)
    export_csv(df, str(tmp_path / "out"), file_rows=4, compression="gzip")
    assert len(list((tmp_path / "out").glob("*.csv.gz"))) == 2
    back = read_csv_log(spark, str(tmp_path / "out"), COLUMNS).orderBy("source_file", "line_no").collect()
    assert [(r.order_id, r.sku, r.note) for r in back] == [(a, b or None, c or None) for a, b, c in VALUES]


def test_export_never_replaces_an_existing_path(spark, tmp_path):
    import pytest
    df = spark.createDataFrame(VALUES[:1], "order_id string, sku string, note string")
    export_csv(df, str(tmp_path / "out"))
    with pytest.raises(Exception):
        export_csv(df, str(tmp_path / "out"))
