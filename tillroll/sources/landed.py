"""The landed line table and its current view.

Workbook lines are landed once per load: a reloaded workbook lands all of its
rows again with a later ``loaded_at``, and a loader retry can write a row twice
byte for byte.  The *current* raw table keeps only each file's latest load and
one copy of each (sheet, row).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINEAGE_COLUMNS = ["source_file", "sheet_name", "row_no", "loaded_at"]
BUSINESS_COLUMNS = [
    "invoice_no",
    "stock_code",
    "product_description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]
LANDED_COLUMNS = LINEAGE_COLUMNS + BUSINESS_COLUMNS
ROW_KEY = ["source_file", "sheet_name", "row_no"]
#: Lines that one task de-duplicates in memory, as long as ``MOST_TASKS`` suffice.
LINES_PER_TASK = 500_000
#: Up to so many partitions, Spark writes each to its own file; beyond, it sorts the lines in memory first.
MOST_TASKS = 200


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def latest_loads(landed: DataFrame) -> DataFrame:
    """One row per source_file with the ``loaded_at`` of its latest load.

    A plain grouped max: partial aggregation runs before the shuffle, so a
    file holding a large share of all rows costs one row per map task.
    """
    return landed.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))


def tasks_for(spark: SparkSession, count: int) -> int:
    """Number of tasks for grouping ``count`` invoice lines in memory.

    Adaptive execution merges partitions by their compressed size, and invoice lines take
    tens of times as much memory, so the number grows with the lines instead.
    """
    tasks = max(min(count // LINES_PER_TASK + 1, MOST_TASKS), count // (4 * LINES_PER_TASK))
    return max(tasks, spark.sparkContext.defaultParallelism)


def _distinct_lines(lines: DataFrame, count: int) -> DataFrame:
    """Drop repeated lines, in a number of tasks that grows with their count.

    Neighbouring rows of a sheet stay together: they compress well, and often belong to one
    invoice.
    """
    if count <= LINES_PER_TASK:
        return lines.distinct()
    blocks = lines.withColumn("_block", F.shiftright("row_no", 10))
    tasks = tasks_for(lines.sparkSession, count)
    return blocks.repartition(tasks, "source_file", "sheet_name", "_block").distinct().drop("_block")


def current_raw_lines(landed: DataFrame, columns: Iterable[str] = BUSINESS_COLUMNS, latest: DataFrame | None = None) -> DataFrame:
    """Rows of each file's latest load, one per (source_file, sheet_name, row_no).

    Earlier loads of a reloaded file disappear; repeated writes collapse to
    one row; equal lines at different row numbers all stay.  The latest loads,
    one row per file, are broadcast: a shuffled join would bring all lines of a
    file into one task.

    Rows of one load that share (source_file, sheet_name, row_no) are
    byte-identical copies, so a whole-row ``distinct`` keeps exactly one per
    row key; it runs as a hash aggregate on the row, where a de-duplication
    by key alone would need a sort-based aggregate to carry the text columns.

    Business columns not named in ``columns`` are NULL: every grouped column is
    read and shuffled, so a caller names only those it uses.  ``latest`` is what
    ``latest_loads`` gives over ``landed``, from a caller that has it stored.
    """
    columns = set(columns)
    count = landed.count()
    landed = landed.select(
        *LINEAGE_COLUMNS,
        *[c if c in columns else F.lit(None).cast(landed.schema[c].dataType).alias(c) for c in BUSINESS_COLUMNS],
    )
    latest = latest_loads(landed) if latest is None else latest
    kept = landed.join(F.broadcast(latest), ["source_file", "loaded_at"], "left_semi")
    return _distinct_lines(kept.select(*LANDED_COLUMNS), count)
