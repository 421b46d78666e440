"""The SQL page: text rule and guarded execution."""

import pytest

from shelfline.operators import sql_page
from shelfline.operators.sql_page import RefusedStatement, normalise_statement, readonly_sql, text_check


@pytest.fixture(scope="module")
def tables(spark):
    spark.range(5).selectExpr("id", "id * 2 AS revenue").write.mode("overwrite").saveAsTable("silver_sales")
    yield
    spark.sql("DROP TABLE IF EXISTS silver_sales")


# Made-up submissions for this test, including writes and tricks the page must refuse.
TEXT_CASES = [
    ("select count(*) from silver_sales;", "select count(*) from silver_sales", True),
    ("WITH t AS (SELECT 1 AS x) SELECT * FROM t", None, True),
    ("DESCRIBE silver_sales", None, True),
    ("SHOW TABLES", None, True),
    ("  \n\tSELECT 1 ;  ", "SELECT 1 ", True),
    ("　SELECT 1;;", "SELECT 1", True),
    ("DROP TABLE silver_sales", None, False),
    ("", "", False),
    (None, None, False),
    ("-- leading comment\nSELECT 1", None, False),
    ("SELECT 1; SELECT 2", None, False),
    ("SELECT ';'", None, False),
    ("selectx * from silver_sales", None, False),
    ("select_1", None, False),
]


@pytest.mark.parametrize("text,statement,passes", TEXT_CASES)
def test_text_rule_in_python(text, statement, passes):
    s = normalise_statement(text)
    if statement is not None:
        assert s == statement
    assert text_check(s) is passes


def test_text_rule_in_spark_agrees(spark):
    rows = [(i, t) for i, (t, _, _) in enumerate(TEXT_CASES)]
    df = spark.createDataFrame(rows, "submission_id bigint, sql_text string")
    got = {r.submission_id: (r.statement, r.passes_text_check) for r in sql_page.sql_guard(df).collect()}
    for i, (t, _, passes) in enumerate(TEXT_CASES):
        assert got[i] == (normalise_statement(t), passes)


def test_accepted_statements_run(spark, tables):
    assert readonly_sql(spark, "select count(*) from silver_sales;").first()[0] == 5
    assert readonly_sql(spark, "WITH t AS (SELECT 1 AS x) SELECT * FROM t").first().x == 1
    assert readonly_sql(spark, "DESCRIBE silver_sales").count() == 2


def test_unknown_column_raises_sparks_error(spark, tables):
    from pyspark.errors import AnalysisException
    with pytest.raises(AnalysisException):
        readonly_sql(spark, "SELECT missing_column FROM silver_sales").collect()


@pytest.mark.parametrize("text", [
    "DROP TABLE silver_sales",
    "SELECT 1; SELECT 2",
    "SELECT reflect('java.lang.Math', 'abs', -1)",
    "SELECT IDENTIFIER(concat('ref', 'lect'))('java.lang.Math', 'abs', -1)",
    "SELECT java_method('java.lang.Math', 'abs', -1)",
    "SELECT " + ", ".join(f"{i} AS c{i}" for i in range(40)) + ", reflect('java.lang.Math', 'abs', -1) AS c40",
    "SELECT struct(" + ", ".join(map(str, range(40))) + ", reflect('java.lang.Math', 'abs', -1)) AS wide",
    "SELECT id FROM silver_sales WHERE id IN (SELECT reflect('java.lang.Math', 'abs', -1) FROM silver_sales)",
])
def test_refused(spark, tables, text):
    with pytest.raises(RefusedStatement):
        readonly_sql(spark, text)


def test_views_that_call_java_are_refused_and_text_about_them_is_not(spark, tables):
    spark.sql("CREATE OR REPLACE VIEW silver_calls AS SELECT reflect('java.lang.Math', 'abs', -1) AS x")
    with pytest.raises(RefusedStatement):
        readonly_sql(spark, "SELECT * FROM silver_calls")
    spark.sql("DROP VIEW silver_calls")
    assert readonly_sql(spark, "SELECT 'reflect(' AS note").first().note == "reflect("


def test_write_inside_with_never_runs(spark, tables):
    with pytest.raises(Exception):
        readonly_sql(spark, "WITH t AS (SELECT * FROM silver_sales) INSERT INTO silver_sales SELECT * FROM t")
    assert spark.table("silver_sales").count() == 5


def test_path_tables_are_not_readable(spark, tables, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "p"))
    with pytest.raises(Exception):
        readonly_sql(spark, f"SELECT * FROM parquet.`{tmp_path / 'p'}`").collect()


def test_parameters_are_bound_as_values(spark, tables):
    df = sql_page.parameterized_sql(spark, "SELECT count(*) AS n FROM silver_sales WHERE id >= ?", [3])
    assert df.first().n == 2
    injected = sql_page.parameterized_sql(spark, "SELECT count(*) AS n FROM silver_sales WHERE CAST(id AS STRING) = ?",
                                          ["1 OR 1=1"])
    assert injected.first().n == 0
