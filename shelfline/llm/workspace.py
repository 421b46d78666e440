"""Intermediate tables that cut lineage and survive lost executors.

They are Parquet tables in the folder that ``spark.checkpoint.dir`` names, so
every executor can read them again.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import ensure_checkpoint_dir


class Workspace:
    """A job's own folder of intermediate tables.

    Tables that the returned result still reads are left to the clean-up of
    the checkpoint folder; :meth:`drop` removes others as soon as they are used.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        if not spark.conf.get("spark.checkpoint.dir", None):
            # Only a local session comes without one.
            ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="shelfline-"))
        shared = spark.conf.get("spark.checkpoint.dir").rstrip("/")
        self._root = f"{shared}/work-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under ``name`` and return a reader of the written table."""
        path = f"{self._root}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop_all_but(self, *names: str) -> None:
        """Remove all tables of this workspace except those that a result still reads."""
        self.drop(*self._made.difference(names))

    def drop(self, *names: str) -> None:
        """Remove tables that this workspace wrote and nothing reads any more."""
        for name in names:
            self._made.remove(name)
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._root}/{name}")
            path.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
