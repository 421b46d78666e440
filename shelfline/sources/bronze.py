"""Bronze landing: raw text kept as received, plus audit columns.

One load time and one batch id are minted per run on the driver and added as
literals, so every row of the run shares them and a recomputed partition
gets the same values (``current_timestamp`` or ``uuid`` per row would not).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_batch_id() -> str:
    """12 lower-case hexadecimal characters, new for every run."""
    return uuid.uuid4().hex[:12]


def audit_columns(raw: DataFrame, batch_id: str | None = None,
                  ingested_at: _dt.datetime | None = None) -> DataFrame:
    """All input columns unchanged, plus ``_ingested_at`` and ``_batch_id``."""
    batch_id = batch_id or new_batch_id()
    ingested_at = ingested_at or _dt.datetime.now(_dt.timezone.utc)
    return raw.withColumns({
        "_ingested_at": F.lit(ingested_at).cast("timestamp"),
        "_batch_id": F.lit(batch_id),
    })
