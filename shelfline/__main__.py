"""Run a job from the command line.

    python -m shelfline build   <folder>   # Bronze, Silver, quarantine, Gold
    python -m shelfline build-csv <folder> # the same from a log of header CSV files in <folder>
    python -m shelfline refresh <folder>   # build, train both models, score churn

Otherwise ``<folder>`` holds the landed tables as ``<name>.parquet``. The session comes
from ``spark-submit`` settings when run on a cluster.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from shelfline.plans.medallion import build_from_csv, medallion_build
from shelfline.plans.refresh import nightly_refresh

JOBS = {"build": medallion_build, "build-csv": build_from_csv, "refresh": nightly_refresh}


def main(argv: list[str]) -> int:
    if len(argv) != 2 or argv[0] not in JOBS:
        print(__doc__)
        return 2
    spark = SparkSession.builder.appName(f"shelfline-{argv[0]}").getOrCreate()
    JOBS[argv[0]](spark, argv[1]).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
