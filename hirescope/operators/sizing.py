"""Size checks for broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side that is copied to every executor, as text, and what a row costs besides.
MAX_BYTES = 64 << 20
ROW_BYTES = 40


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when it takes at most ``max_bytes`` in memory.

    Its size is added up where the rows lie. A larger side is left to the planner,
    which then shuffles both sides.
    """
    widths = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns]
    size = df.select(sum(widths, F.lit(ROW_BYTES)).cast("long").alias("size")).agg(F.sum("size")).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df


def keys_present(store: DataFrame, batch: DataFrame, key: str = "job_id",
                 max_bytes: int = MAX_BYTES) -> DataFrame:
    """Distinct non-NULL ``key`` values of ``batch`` that ``store`` already holds.

    A new batch is small next to the table it is checked against, so its
    distinct keys are broadcast (after a size check) and the table's key scan
    is filtered against them where it lies: the large table is never
    shuffled. A batch above the limit falls back to a shuffled semi join.
    """
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    probe = broadcast_if_small(keys, max_bytes)
    return store.select(key).join(probe, key, "left_semi").distinct()
