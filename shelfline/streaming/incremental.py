"""Incremental Bronze/Silver/quarantine upkeep, one idempotent load at a time.

A *load* is a set of landed lines that arrived after every earlier load (a
micro-batch of the stream, or one merged batch). Each table is partitioned
by ``_load``, and a load only ever (over)writes its own partition with
dynamic partition overwrite. Re-running a load after a failure, or merging
the same batch twice, therefore replaces exactly what that load wrote and
never touches earlier rows.

Duplicate ranks span loads: the rank of a line is the number of lines with
the same order id in earlier loads plus its rank inside the load. Counts per id
are kept load by load, beside a directory of the id blocks that each load holds:
ids that agree in all but their last characters. A load opens the counts of only
those earlier loads that share a block with it. As ids are given out in order,
those are recent ones, so a load costs the same after years as at the start; ids
without any order only cost more, never a wrong rank. Ranks inside the load use
the same skew-aware ranking as the batch build. Only earlier loads are read, so
a re-run sees the same state.

The daily KPI table is kept as per-(date, store) increments written by each
load; the published view sums them, so late lines simply add to their day.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.operators.cleanse import (ARRIVAL_ORDER, QUARANTINE_COLUMNS, SILVER_COLUMNS,
                                         rejection_reason, typed_lines)
from shelfline.operators.ranking import rank_within_key
from shelfline.concurrency import run_concurrently
from shelfline.sources.bronze import audit_columns
from shelfline.sources.tables import ensure_database, path_exists, publish_view, qualified, table_folder

LOAD = "_load"
BRONZE = "bronze_sales"
SILVER = "silver_sales"
QUARANTINE = "silver_quarantine"
ID_LINES = "order_id_lines"
ID_BLOCKS = "order_id_blocks"
#: Last characters of an id in which the ids of a block differ.
BLOCK_TAIL = 4
DAY_STORE = "daily_store_increments"
DAILY_KPIS = "gold_daily_kpis"

DAILY_KPIS_VIEW = """
SELECT order_date, sum(revenue) AS revenue, sum(orders) AS orders, sum(units) AS units,
       count(DISTINCT store_id) AS active_stores
FROM {increments}
GROUP BY order_date
ORDER BY order_date
"""


def _load_folder(spark: SparkSession, name: str, database: str) -> str:
    return f"{table_folder(spark, name, database)}/loads"


def load_table_exists(spark: SparkSession, name: str, database: str) -> bool:
    """Whether any load was written; a table of an earlier process is registered with its loads."""
    if spark.catalog.tableExists(f"{database}.{name}"):
        return True
    path = _load_folder(spark, name, database)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return False
    ensure_database(spark, database)
    spark.sql(f"CREATE TABLE {qualified(name, database)} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {qualified(name, database)} RECOVER PARTITIONS")
    return True


def _write_load(df: DataFrame, name: str, database: str, load_id: int) -> None:
    """Write ``df`` as partition ``_load = load_id`` of the table, replacing it."""
    spark = df.sparkSession
    target = qualified(name, database)
    if not load_table_exists(spark, name, database):
        (df.withColumn(LOAD, F.lit(load_id).cast("long")).write.format("parquet").mode("append")
         .option("path", _load_folder(spark, name, database)).partitionBy(LOAD).saveAsTable(target))
        return
    cols = [c for c in spark.table(target).columns if c != LOAD]
    view = f"__shelfline_load_{name}_{load_id}"
    df.select(*cols).createOrReplaceTempView(view)
    try:
        # A static partition spec: only this load's partition is replaced.
        spark.sql(f"INSERT OVERWRITE TABLE {target} PARTITION ({LOAD} = {int(load_id)}) "
                  f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)


def _load_batch_id(load_id: int, tag: str) -> str:
    return hashlib.sha1(f"{tag}:{load_id}".encode()).hexdigest()[:12]


def _id_blocks(ids: DataFrame) -> DataFrame:
    return ids.select(F.expr(f"left(order_id, greatest(length(order_id) - {BLOCK_TAIL}, 0))").alias("block")).distinct()


def loads_sharing_ids(spark: SparkSession, database: str, load_id: int, ids: DataFrame) -> list[int]:
    """Loads before ``load_id`` that may hold some of the ids: one number per load comes to the driver."""
    held = spark.table(qualified(ID_BLOCKS, database)).where(F.col(LOAD) < load_id)
    return sorted(r[0] for r in held.join(_id_blocks(ids), "block").select(LOAD).distinct().collect())


def _prior_lines(spark: SparkSession, database: str, load_id: int,
                 ids: DataFrame) -> DataFrame | None:
    """Lines per order id in loads before ``load_id``, for the ids of this load.

    Only the partitions of loads that may hold such an id are opened. Whether
    the load's ids are broadcast is left to AQE, which decides from their
    measured size.
    """
    if not (load_table_exists(spark, ID_LINES, database) and load_table_exists(spark, ID_BLOCKS, database)):
        return None
    state = (spark.table(qualified(ID_LINES, database))
             .where(F.col(LOAD).isin(loads_sharing_ids(spark, database, load_id, ids))).select("order_id", "lines"))
    return (state.join(ids, "order_id")
            .groupBy("order_id").agg(F.sum("lines").alias("__prior")))


def merge_load(lines: DataFrame, load_id: int, database: str, tag: str = "load",
               hot_key_rows: int | None = None) -> None:
    """Merge one load of raw landed lines into the incremental tables."""
    spark = lines.sparkSession
    ensure_database(spark, database)
    lines = lines.select(*[c for c in lines.columns if c != LOAD and not c.startswith("__")])
    parallelism = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < parallelism:
        # A load from a few large files would otherwise be written and
        # ranked by a few tasks; spread it once before persisting.
        lines = lines.repartition(parallelism)
    bronze = audit_columns(lines, batch_id=_load_batch_id(load_id, tag)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_load(bronze, BRONZE, database, load_id)
        typed = typed_lines(bronze)
        ids = typed.where(F.col("order_id").isNotNull()).groupBy("order_id") \
            .agg(F.count(F.lit(1)).alias("lines")).persist(StorageLevel.MEMORY_AND_DISK)
        ranked = rank_within_key(typed, key="order_id", order=list(ARRIVAL_ORDER),
                                 out="__local_rn", hot_key_rows=hot_key_rows)
        prior = _prior_lines(spark, database, load_id, ids.select("order_id"))
        if prior is not None:
            ranked = ranked.join(prior, "order_id", "left")
        else:
            ranked = ranked.withColumn("__prior", F.lit(None).cast("long"))
        classified = (ranked.withColumn("rn", F.col("__local_rn") + F.coalesce("__prior", F.lit(0)))
                      .withColumn("rejection_reason", rejection_reason())
                      .persist(StorageLevel.MEMORY_AND_DISK))
        clean = (classified.where(F.col("rejection_reason").isNull())
                 .withColumn("revenue", F.col("quantity") * F.col("unit_price"))
                 .select(*SILVER_COLUMNS))
        rejected = classified.where(F.col("rejection_reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        increments = (clean.groupBy("order_date", "store_id")
                      .agg(F.sum("revenue").alias("revenue"),
                           F.count(F.lit(1)).alias("orders"),
                           F.sum(F.col("quantity").cast("long")).alias("units")))
        # The five writes depend only on the persisted classification.
        run_concurrently(
            lambda: _write_load(clean, SILVER, database, load_id),
            lambda: _write_load(rejected, QUARANTINE, database, load_id),
            lambda: _write_load(ids, ID_LINES, database, load_id),
            lambda: _write_load(_id_blocks(ids).coalesce(1), ID_BLOCKS, database, load_id),
            lambda: _write_load(increments, DAY_STORE, database, load_id))
        classified.unpersist()
        ids.unpersist()
    finally:
        bronze.unpersist()


def publish_daily_kpis(spark: SparkSession, database: str) -> DataFrame:
    """(Re)publish the daily KPI view over the per-load increments."""
    return publish_view(spark, DAILY_KPIS_VIEW.format(increments=qualified(DAY_STORE, database)),
                        DAILY_KPIS, database)


def silver_table(spark: SparkSession, database: str) -> DataFrame:
    load_table_exists(spark, SILVER, database)
    return spark.table(qualified(SILVER, database)).select(*SILVER_COLUMNS)


def quarantine_table(spark: SparkSession, database: str) -> DataFrame:
    load_table_exists(spark, QUARANTINE, database)
    return spark.table(qualified(QUARANTINE, database)).select(*QUARANTINE_COLUMNS)


def start_ingest_stream(spark: SparkSession, landing: str, schema, database: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True, tag: str = "stream") -> StreamingQuery:
    """Stream landed Parquet files into the incremental tables.

    The file source hands over files in arrival order; each micro-batch is
    merged by :func:`merge_load` with its batch id as the load id, and the
    checkpoint records finished batches, so a stopped query resumes where it
    left off and a batch interrupted mid-way is re-run idempotently.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = reader.load(landing)

    def _each(batch: DataFrame, batch_id: int) -> None:
        merge_load(batch, batch_id, database, tag=tag)

    writer = (source.writeStream.foreachBatch(_each)
              .option("checkpointLocation", checkpoint)
              .queryName(f"shelfline_ingest_{database}"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    publish_daily_kpis_when_ready(spark, database)
    return query


def publish_daily_kpis_when_ready(spark: SparkSession, database: str) -> None:
    if load_table_exists(spark, DAY_STORE, database):
        publish_daily_kpis(spark, database)
