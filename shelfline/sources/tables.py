"""Named tables: landed Parquet inputs, catalog tables and views.

Landed inputs live as ``<folder>/<name>.parquet``. Outputs are catalog tables
(Parquet, full refresh) in an optional database, so the SQL page and later
jobs find them by name.

Every refresh writes a new version folder, and the catalog then points at it.
A failed write leaves the old contents, jobs that write one table at once don't
touch each other's files, and a new process finds the newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def qualified(name: str, database: str | None = None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def _in_catalog(spark: SparkSession, name: str, database: str | None) -> bool:
    return spark.catalog.tableExists(f"{database}.{name}" if database else name)


def table_exists(spark: SparkSession, name: str, database: str | None = None) -> bool:
    """Whether the table can be read; one that an earlier process wrote is registered first."""
    if _in_catalog(spark, name, database):
        return True
    path = latest_version(spark, table_folder(spark, name, database), "_SUCCESS")
    if path:
        ensure_database(spark, database)
        _point_at(spark, name, database, path)
    return bool(path)


def ensure_database(spark: SparkSession, database: str | None) -> None:
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_folder(spark: SparkSession, name: str, database: str | None = None) -> str:
    """Where the versions of a table are kept."""
    return f"{storage_root(spark, 'tables')}/{database or 'default'}/{name}"


def _point_at(spark: SparkSession, name: str, database: str | None, path: str) -> None:
    target = qualified(name, database)
    if _in_catalog(spark, name, database):
        kind = "VIEW" if _is_view(spark, name, database) else "TABLE"
        spark.sql(f"DROP {kind} {target}")
    spark.sql(f"CREATE TABLE {target} USING parquet LOCATION '{path}'")


def write_table(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Replace the whole table with ``df`` and return a reader of the result.

    A view of the same name is dropped. Readers of the old contents keep them.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    path = new_version(spark, table_folder(spark, name, database))
    df.write.parquet(path, compression="zstd")
    _point_at(spark, name, database, path)
    return spark.table(qualified(name, database))


def set_mark(spark: SparkSession, path: str) -> None:
    """Leave an empty folder as a mark; doing so again, or at the same time, does no harm."""
    p, fs = _hadoop_path(spark, path)
    fs.mkdirs(p)


def delete_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def marks(spark: SparkSession, folder: str, prefix: str = "") -> set[str]:
    """Names of the marks in ``folder`` that start with ``prefix``, without it."""
    p, fs = _hadoop_path(spark, folder)
    if not fs.exists(p):
        return set()
    names = {st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()}
    return {n.removeprefix(prefix) for n in names if n.startswith(prefix)}


def table_path(spark: SparkSession, name: str, database: str | None = None) -> str:
    """The version folder that the catalog points at."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(name, database)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def publish_view(spark: SparkSession, sql_text: str, name: str,
                 database: str | None = None) -> DataFrame:
    """Create or replace a catalog view defined by ``sql_text``."""
    ensure_database(spark, database)
    target = qualified(name, database)
    if table_exists(spark, name, database) and not _is_view(spark, name, database):
        spark.sql(f"DROP TABLE {target}")
    spark.sql(f"CREATE OR REPLACE VIEW {target} AS {sql_text}")
    return spark.table(target)


def _is_view(spark: SparkSession, name: str, database: str | None) -> bool:
    if not table_exists(spark, name, database):
        return False
    return spark.catalog.getTable(qualified(name, database).replace("`", "")).tableType == "VIEW"


def storage_root(spark: SparkSession, kind: str) -> str:
    """A shared folder for durable artefacts of one kind (models, landings).

    ``shelfline.<kind>.dir`` wins when set; otherwise a folder under the
    session's warehouse, which every executor of a cluster can reach.
    """
    explicit = spark.conf.get(f"shelfline.{kind}.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + f"/_shelfline/{kind}"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    It must be set by the cluster; :func:`shelfline.session.ensure_checkpoint_dir`
    sets one for local runs where it is unset.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    return path.rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def source_fingerprint(spark: SparkSession, folder: str, name: str) -> str:
    """A short id of a landed table's files (path, sizes, modification times).

    Artefacts derived from the table (saved models) are stored under it, so a
    changed input never reuses a model fitted on different data.
    """
    import hashlib

    path = f"{folder.rstrip('/')}/{name}.parquet"
    p, fs = _hadoop_path(spark, path)
    digest, files = hashlib.sha1(path.encode()), fs.listFiles(p, True)
    found = []
    while files.hasNext():
        st = files.next()
        found.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    digest.update("|".join(sorted(found)).encode())
    return digest.hexdigest()[:16]


def new_version(spark: SparkSession, folder: str) -> str:
    """A fresh version folder name under ``folder``; later versions sort last."""
    import time
    import uuid

    return f"{folder.rstrip('/')}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:6]}"


def latest_version(spark: SparkSession, folder: str, marker: str) -> str | None:
    """The newest version folder under ``folder`` that contains ``marker``."""
    p, fs = _hadoop_path(spark, folder)
    if not fs.exists(p):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()),
                   reverse=True)
    for name in names:
        candidate = f"{folder.rstrip('/')}/{name}"
        if name.startswith("v") and path_exists(spark, f"{candidate}/{marker}"):
            return candidate
    return None
