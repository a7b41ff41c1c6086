"""As-of join: match each probe row to the latest earlier row of the same key.

Spark has no native as-of join.  Both sides are unioned, sorted per key by
time (matches before probes at equal times, then by a tie-breaker), and a
running ``last(..., ignorenulls)`` carries the latest match forward to each
probe.  One shuffle by key, no pair generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(
    probes: DataFrame,
    matches: DataFrame,
    keys: Sequence[str],
    ts: str,
    tie: str,
    payload: Sequence[str],
) -> DataFrame:
    """Add to each probe row the payload of the latest match with ``ts`` at or before its own.

    Among matches at the latest time the greatest ``tie`` wins.  Payload
    columns come back prefixed ``match_``; they are NULL when nothing
    qualifies.  Probe rows are returned one for one, repeats included.
    """
    probe_cols = probes.columns
    match_struct = F.struct(*[F.col(c).alias(c) for c in payload])
    match_type = matches.select(match_struct.alias("m")).schema["m"].dataType
    left = probes.select(
        *[F.col(c) for c in probe_cols],
        F.lit(1).alias("_side"),
        F.lit(None).cast(match_type).alias("_m"),
        F.lit(None).cast(matches.schema[tie].dataType).alias("_tie"),
    )
    right = matches.select(
        *[F.col(k) for k in keys],
        F.col(ts),
        *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_cols if c not in (*keys, ts)],
        F.lit(0).alias("_side"),
        match_struct.alias("_m"),
        F.col(tie).alias("_tie"),
    ).select(*left.columns)
    both = left.unionByName(right)
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col(ts), F.col("_side"), F.col("_tie"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = both.withColumn("_latest", F.last("_m", ignorenulls=True).over(w))
    out = carried.where(F.col("_side") == 1).select(
        *[F.col(c) for c in probe_cols],
        *[F.col(f"_latest.{c}").alias(f"match_{c}") for c in payload],
    )
    return out
