"""Heavy hitters in bounded memory: mergeable Misra-Gries summaries.

Each partition keeps at most ``k`` counters while it streams Arrow batches:
a batch's value counts are added to the counters and, when more than ``k``
remain, the (k+1)-th largest count is subtracted from all of them and the
non-positive ones dropped.  Every decrement removes at least k+1 units of
count, so a counter underestimates the true count by at most n/(k+1) for a
partition of n rows.  Summaries are then added up per item with an ordinary
group-by (at most k rows per partition), giving an estimate below the true
count by at most T/(k+1) over T rows in total.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summaries(column: str, k: int):
    def summarize(batches):
        counters: dict = {}
        rows = 0
        for pdf in batches:
            values = pdf[column]
            rows += len(values)
            for item, count in values.value_counts(dropna=True).items():
                counters[item] = counters.get(item, 0) + int(count)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {item: c - cut for item, c in counters.items() if c - cut > 0}
        items = list(counters)
        yield pd.DataFrame(
            {
                "item": pd.Series(items + [None], dtype="object"),
                "counter": pd.Series([counters[i] for i in items] + [rows], dtype="int64"),
                "is_total": pd.Series([False] * len(items) + [True], dtype="bool"),
            }
        )

    return summarize


def heavy_hitters(
    df: DataFrame,
    column: str,
    report_share: float = 0.005,
    exclude_below: float = 0.004,
    accuracy: float = 0.001,
) -> DataFrame:
    """Items of ``column`` holding at least ``report_share`` of the rows.

    Guarantees: every item with count >= report_share*T is returned, none
    with count < exclude_below*T is, and ``est`` is within accuracy*T of the
    true count.  Returns (item, est, total) with ``est`` and ``total`` as
    doubles.
    """
    slack = min((report_share - exclude_below) / 2.0, accuracy)
    k = math.ceil(1.0 / slack)
    item_type = df.schema[column].dataType.simpleString()
    summaries = df.select(column).mapInPandas(
        _summaries(column, k), f"item {item_type}, counter long, is_total boolean"
    )
    merged = summaries.groupBy("item", "is_total").agg(F.sum("counter").alias("counter"))
    total = merged.where("is_total").agg(F.sum("counter")).scalar()
    estimates = merged.where(~F.col("is_total")).select(
        "item", F.col("counter").cast("double").alias("est"), total.cast("double").alias("total")
    )
    return estimates.where(F.col("est") >= F.lit(report_share - slack) * F.col("total"))
