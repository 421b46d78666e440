"""Header CSV export and all-text import that lose nothing.

The writer quotes every field, doubles embedded quotes and keeps leading and
trailing white space (Spark's CSV writer trims by default). The reader uses
the header for names, reads every column as text with no inference, and
allows quoted fields to span lines. As such a file is read by one task, exports
start a new one after a million records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
}

FILE_ROWS = 1_000_000


def export_csv(df: DataFrame, path: str, file_rows: int = FILE_ROWS, compression: str = "none") -> None:
    """Write ``df`` as header CSV files of at most ``file_rows`` records under ``path``, which must not exist.

    In order of their names the files hold the rows in order of ``df``. Both readers here
    also take files compressed with ``gzip``, which need about a third of the space.
    """
    (df.write.mode("errorifexists")
     .option("maxRecordsPerFile", file_rows)
     .option("compression", compression)
     .options(**_OPTIONS)
     .option("quoteAll", "true")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read header CSV files with every column as text.

    ``columns`` names the expected header; an empty field and a missing value
    both come back as NULL.
    """
    return _text_files(spark, path, columns).select(_filled(columns))


def read_csv_log(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Like :func:`read_csv_text`, with ``source_file`` and ``line_no``, which put the records in order.

    ``line_no`` rises from record to record of a file, with gaps between files: a
    file with line breaks inside fields is read by one task from start to end.
    """
    files = _text_files(spark, path, columns)
    return files.select(F.col("_metadata.file_name").alias("source_file"),
                        F.monotonically_increasing_id().alias("line_no"), *_filled(columns))


def _filled(columns: list[str]) -> list[Column]:
    return [F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns]


def _text_files(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (spark.read.options(**_OPTIONS)
            .option("multiLine", "true")
            .option("enforceSchema", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST")
            .schema(schema)
            .csv(path))
