"""Order statistics over a whole DataFrame without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  ``running_total`` instead range-partitions the rows by the order,
computes one total per partition (a handful of rows), turns those into
per-partition offsets, and finishes with a running sum inside each
partition.  ``rows_before`` builds on it to count, for each row, the rows
with a strictly smaller (or larger) value -- the rank statistic behind
score bands, deciles and Pareto classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir


def running_total(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and every row before it in ``order``.

    ``order`` should be a total order (add a unique tie-breaker); rows tied
    in it are summed in an unspecified order.  The range-partitioned,
    sorted rows are checkpointed to the shared folder so that the partition
    each row lives in is fixed before the per-partition offsets are
    computed from it; the offsets table has one row per partition and is
    broadcast.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = staged.groupBy("_part").agg(F.sum(value).alias("_part_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.sum("_part_total").over(before).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        staged.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.coalesce(F.col("_offset"), F.lit(0)) + F.sum(value).over(local))
        .drop("_part", "_offset")
    )


def rows_before(df: DataFrame, value: str, out: str, descending: bool = False) -> DataFrame:
    """Add ``out``: the number of rows whose ``value`` is strictly before this row's.

    Ascending order counts strictly smaller values (NULL is the smallest);
    descending counts strictly larger ones (NULL the smallest, so last).
    Ties share a count.  Rows collapse to one per distinct value before the
    running total, and the counts join back on the value (null-safe).
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    cumulative = running_total(counts, [key], "_n", "_cum")
    table = cumulative.select(F.col(value).alias("_v"), (F.col("_cum") - F.col("_n")).alias(out))
    return df.join(table, F.col(value).eqNullSafe(F.col("_v")), "left").drop("_v")


def rows_before_each(df: DataFrame, specs: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """``rows_before`` for several columns at once, with a single running total.

    ``specs`` holds (value column, output column, descending).  The distinct
    values of every column are stacked into one table, each in its own key
    slot and tagged with its position, so one range-partitioned running total
    orders them all.  Every column counts the same rows, so within column j
    the running total is offset by exactly j times the row count.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    slots = [f"_k{j}" for j in range(len(specs))]
    types = [df.schema[value].dataType for value, _, _ in specs]
    parts = []
    for j, (value, _, _) in enumerate(specs):
        counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            counts.select(
                F.lit(j).alias("_metric"),
                *[
                    (F.col(value) if i == j else F.lit(None)).cast(types[i]).alias(slots[i])
                    for i in range(len(specs))
                ],
                "_n",
            )
        )
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    order = [F.col("_metric")] + [
        F.col(slot).desc_nulls_last() if descending else F.col(slot).asc_nulls_first()
        for slot, (_, _, descending) in zip(slots, specs)
    ]
    cumulative = running_total(stacked, order, "_n", "_cum").select(
        "_metric", *slots, (F.col("_cum") - F.col("_n") - F.col("_metric") * total).alias("_before")
    )
    out = df
    for j, (value, name, _) in enumerate(specs):
        table = cumulative.where(F.col("_metric") == j).select(F.col(slots[j]).alias("_v"), F.col("_before").alias(name))
        out = out.join(table, F.col(value).eqNullSafe(F.col("_v")), "left").drop("_v")
    return out
