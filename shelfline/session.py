"""Session helpers for local runs and tests.

On a cluster the session comes from the platform; library code only reads
its settings. These helpers build a local session and fill in settings the
library needs when they are unset.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(master: str = "local[*]", app_name: str = "shelfline",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's ``spark.checkpoint.dir``; set ``fallback`` only if unset."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    path = current or fallback
    if not current:
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path
