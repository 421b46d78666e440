"""The read-only SQL page: text rule, guarded execution and table listing.

The text rule is the page's first gate: after stripping white space and
trailing semicolons, a statement must start with SELECT, WITH, DESCRIBE or
SHOW and contain no ';' at all. It is evaluated as Spark expressions so a
whole table of submissions is checked in one distributed pass.

Passing the text rule does not make a statement safe (``WITH x AS (...)
INSERT ...`` passes it). Execution therefore also:

1. runs in a separate session with ``spark.sql.runSQLOnFiles=false``, so
   path tables such as ``parquet.`/data``` cannot be read;
2. for SELECT and WITH, first analyses the text wrapped as a subquery, where
   any write is a parse error, before running it;
3. refuses plans that call Java (``reflect``, ``java_method``,
   ``try_reflect``) or external scripts (``TRANSFORM ... USING``), looking at
   the analysed plan so names assembled with ``IDENTIFIER(...)`` are caught.

This guards against mistakes; access control belongs to storage permissions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space stripped around a statement: Java's \s plus the other Unicode
# space characters (NEL, NBSP, Ogham, the U+2000 block, line and paragraph
# separators, narrow NBSP, medium math space, ideographic space, and the
# information separators U+001C..U+001F).
_WS = r"[\s\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\u001C-\u001F]"
_LEADING_KEYWORD = r"(?iu)\A(select|with|describe|show)([^\p{L}\p{N}_]|\z)"
# Plan nodes that call Java methods or external scripts.
_FORBIDDEN_NODES = re.compile(r"\.(CallMethodViaReflection|TryReflect|ScriptTransformation)\b")
#: Why the text rule turns a statement down.
TEXT_RULE = "A statement starts with SELECT, WITH, DESCRIBE or SHOW and holds no ';' before its end."

# Python-side twins of the patterns above, for single statements.
_PY_WS = (" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
          "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
          "\u2028\u2029\u202f\u205f\u3000")
_PY_KEYWORD = re.compile(r"(select|with|describe|show)(?!\w)", re.IGNORECASE)


class RefusedStatement(ValueError):
    """The statement is not one read-only SELECT, WITH, DESCRIBE or SHOW."""


def statement_text(sql_text: Column | str) -> Column:
    """Text with surrounding white space removed, then trailing ';' removed."""
    c = F.col(sql_text) if isinstance(sql_text, str) else sql_text
    stripped = F.regexp_replace(F.regexp_replace(c, rf"\A{_WS}+", ""), rf"{_WS}+\z", "")
    return F.regexp_replace(stripped, r";+\z", "")


def passes_text_check(statement: Column | str) -> Column:
    s = F.col(statement) if isinstance(statement, str) else statement
    return F.coalesce(s.rlike(_LEADING_KEYWORD) & ~F.instr(s, ";").cast("boolean"), F.lit(False))


def sql_guard(submissions: DataFrame) -> DataFrame:
    """Per submission: the normalised statement and whether it passes the text rule."""
    return (submissions.withColumn("statement", statement_text("sql_text"))
            .select("submission_id", "statement",
                    passes_text_check("statement").alias("passes_text_check")))


def normalise_statement(text: str | None) -> str | None:
    if text is None:
        return None
    return text.strip(_PY_WS).rstrip(";")


def text_check(statement: str | None) -> bool:
    if not statement or ";" in statement:
        return False
    m = _PY_KEYWORD.match(statement)
    return m is not None


# Broadcast joins without equal keys go through all pairs without ever noticing that their task was ended.
# Pairing partitions does notice, as long as it reads the inner rows through its sorter.
_STOPPABLE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.cartesianProductExec.buffer.in.memory.threshold": "1",
}


def guarded_session(spark: SparkSession, stoppable: bool = False) -> SparkSession:
    """A session sharing the catalog but unable to read files by path.

    In a ``stoppable`` one, tasks of inner joins end soon after their job was cancelled.
    """
    session = spark.newSession()
    for name, value in ({"spark.sql.runSQLOnFiles": "false"} | (_STOPPABLE if stoppable else {})).items():
        session.conf.set(name, value)
    return session


def _analysed_plan(df: DataFrame) -> str:
    """Every node and expression of the plan; the printed plan leaves out all but the first columns."""
    return df._jdf.queryExecution().analyzed().toJSON()


def readonly_sql(spark: SparkSession, text: str | None,
                 args: list | dict | None = None, stoppable: bool = False,
                 session: SparkSession | None = None) -> DataFrame:
    """Run one read-only statement and return its result, or raise.

    It runs in ``session``, a guarded one; without it, in a new one.

    Raises :class:`RefusedStatement` for anything the page does not allow;
    Spark's own errors (unknown columns, syntax) propagate unchanged.
    """
    statement = normalise_statement(text)
    if not text_check(statement):
        raise RefusedStatement(TEXT_RULE)
    session = session or guarded_session(spark, stoppable)
    keyword = _PY_KEYWORD.match(statement).group(1).lower()
    if keyword in ("select", "with"):
        probe = session.sql(f"SELECT * FROM ({statement}\n) AS __readonly_probe", args=args)
        if _FORBIDDEN_NODES.search(_analysed_plan(probe)):
            raise RefusedStatement("Statements may not call Java methods or external scripts.")
        return session.sql(statement, args=args)
    # DESCRIBE and SHOW run eagerly and only read catalog metadata.
    return session.sql(statement, args=args)


def parameterized_sql(spark: SparkSession, text: str, params: list) -> DataFrame:
    """Run a read-only statement with ``?`` markers bound to ``params`` as values."""
    return readonly_sql(spark, text, args=list(params))


def list_tables(spark: SparkSession, prefixes: tuple[str, ...] = ("silver", "gold"),
                database: str | None = None) -> DataFrame:
    """Sorted names of tables and views whose names start with a prefix."""
    names = sorted(t.name for t in spark.catalog.listTables(database)
                   if not t.isTemporary and t.name.startswith(prefixes))
    return spark.createDataFrame([(n,) for n in names], "table_name string")
