"""Broadcast only what has been measured to be small, and persist safely."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every task by ``bounded_broadcast``.
DEFAULT_MAX_BROADCAST_ROWS = 100_000


def persist_once(df: DataFrame) -> DataFrame:
    """Persist ``df`` for this call only.

    Spark's cache matches plans, not file contents: a table re-read after it
    was appended to would otherwise hit the old cached rows. A per-call tag
    value makes the cached plan unique (plan matching ignores column names,
    so the value itself must differ). Lost blocks are recomputed from lineage.
    """
    return df.withColumn("_call", F.lit(uuid.uuid4().hex)).persist(StorageLevel.MEMORY_AND_DISK).drop("_call")


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The side is persisted and counted with an early-stopping limit. Beyond
    the bound the frame is returned unmarked, so the join falls back to a
    shuffle join.
    """
    kept = persist_once(df)
    n = kept.limit(max_rows + 1).count()
    return F.broadcast(kept) if n <= max_rows else kept
