"""Batch preparation: quarantine NULL keys, collapse repeated lines, find conflicts.

Each step is one aggregation keyed by the match key. ``min``/``max`` of the
row as a struct are partial aggregates, so exact repeats collapse map-side
before the shuffle, and a key repeated many times (a hot key) costs no more
than one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_key_condition(keys) -> Column:
    """True for rows where any key column is NULL."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def reduce_by_key(df: DataFrame, keys, order_by=(), greatest: bool = False) -> DataFrame:
    """One row per key plus a ``_conflict`` flag.

    The kept row is the smallest (or the ``greatest``) by ``order_by`` and then
    by the remaining columns, NULL being lowest, so the choice is repeatable.
    ``_conflict`` is true when the key had rows that differ in any column
    (exact repeats do not count).
    """
    keys = list(keys)
    order_by = [c for c in order_by if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    payload = order_by + rest
    if not payload:
        return df.select(*keys).distinct().withColumn("_conflict", F.lit(False))
    row = F.struct(*[F.col(c) for c in payload])
    agg = df.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.select(
        *keys,
        *[F.col("_hi" if greatest else "_lo").getField(c).alias(c) for c in payload],
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict"),
    ).select(*df.columns, "_conflict")


class BatchRejected(Exception):
    """A batch broke a rule that makes the whole batch fail (nothing is written)."""
