"""Load audits over the landed lines: column profile, duplicate lines, per-file load audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.sources.landed import BUSINESS_COLUMNS

TEXT_COLUMNS = {"invoice_no", "stock_code", "product_description", "country"}
TIMESTAMP_COLUMNS = {"invoice_date"}


def _render(c: Column, name: str) -> Column:
    """A profiled value as text: numbers in plain decimal, timestamps 'YYYY-MM-DD HH:MM:SS'."""
    if name in TIMESTAMP_COLUMNS:
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def raw_column_profile(landed: DataFrame) -> DataFrame:
    """Nulls, blanks, exact distinct count and min/max per business column.

    Each column is read and grouped by itself, and all its figures follow from its distinct
    values and their counts.  Min and max compare in the column's own type (numbers
    numerically, text in binary order) and are rendered as text afterwards.
    """

    def profile(name: str) -> DataFrame:
        values = landed.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        blank = F.trim("value") == "" if name in TEXT_COLUMNS else F.lit(False)
        rows, nulls, blanks = (F.coalesce(F.sum(n), F.lit(0)) for n in ("n", F.when(F.col("value").isNull(), F.col("n")), F.when(blank, F.col("n"))))
        return values.agg(
            F.lit(name).alias("column_name"),
            rows.alias("rows"),
            nulls.alias("nulls"),
            blanks.alias("blanks"),
            F.count("value").alias("distinct_values"),
            _render(F.min("value"), name).alias("min_value"),
            _render(F.max("value"), name).alias("max_value"),
        )

    return reduce(DataFrame.unionByName, map(profile, BUSINESS_COLUMNS))


def duplicate_line_report(raw_current: DataFrame) -> DataFrame:
    """Groups of current raw lines equal in all eight business columns (NULL equals NULL).

    Grouping keys compare NULLs as equal, which is exactly the required
    equality.  Nothing is removed from the data.
    """
    return (
        raw_current.groupBy(*BUSINESS_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
        )
        .where(F.col("copies") >= 2)
    )


def load_audit(landed: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Per workbook file: loads, latest-load rows, repeated writes and late lines.

    Three partially aggregated group-bys and no join: rows collapse to one
    per (file, load, sheet, row), then to one per (file, load), then to one
    per file, where the latest load's figures are picked by ``max_by``.
    """
    per_row = landed.groupBy("source_file", "loaded_at", "sheet_name", "row_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("invoice_date").alias("invoice_date"),
    )
    late = F.col("invoice_date") < F.col("loaded_at") - F.make_dt_interval(F.lit(late_after_days))
    per_load = per_row.groupBy("source_file", "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("copies").alias("written"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("invoice_date").isNull()).alias("undated_rows"),
        F.min("invoice_date").alias("min_invoice_date"),
        F.max("invoice_date").alias("max_invoice_date"),
    )
    latest_stats = F.struct("rows", "late_rows", "undated_rows", "min_invoice_date", "max_invoice_date")
    per_file = per_load.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        (F.sum("written") - F.sum("rows")).alias("repeated_writes"),
        F.max_by(latest_stats, F.col("loaded_at")).alias("latest"),
    )
    return per_file.select(
        "source_file",
        F.col("loads").cast("bigint"),
        "first_loaded_at",
        "last_loaded_at",
        F.col("latest.rows").cast("bigint").alias("rows_latest"),
        F.col("repeated_writes").cast("bigint"),
        F.col("latest.late_rows").cast("bigint").alias("late_rows"),
        F.col("latest.undated_rows").cast("bigint").alias("undated_rows"),
        F.col("latest.min_invoice_date").alias("min_invoice_date"),
        F.col("latest.max_invoice_date").alias("max_invoice_date"),
    )


def invoice_line_gaps(lines: DataFrame, tasks: int) -> DataFrame:
    """Invoices with two or more days or two or more customers, from staged lines with ``source_file``.

    Such invoices point to a loader that split a file or merged two invoices.  Lines are first
    counted per combination of the columns.  Each combination then gives one row per column with
    only that column set, so that grouping leaves every distinct value once and a long invoice
    spreads over many tasks.  ``tasks`` is the number of tasks of each step: ``count_distinct``
    would leave it to adaptive execution, and its memory would grow with the lines.
    """
    columns = ("invoice_day", "customer_id", "source_file")

    def grouped(rows: DataFrame, *keys: str) -> GroupedData:
        return rows.repartition(tasks, *keys).groupBy(*keys)

    parts = grouped(lines, "invoice_no", *columns).agg(F.count(F.lit(1)).alias("lines"))
    single = parts.withColumn("_column", F.explode(F.array(*map(F.lit, columns)))).select(
        "invoice_no",
        *[F.when(F.col("_column") == c, F.col(c)).alias(c) for c in columns],
        F.when(F.col("_column") == columns[0], F.col("lines")).alias("lines"),
    )
    values = grouped(single, "invoice_no", *columns).agg(F.sum("lines").alias("lines"))
    return (
        grouped(values, "invoice_no")
        .agg(
            F.count("invoice_day").alias("days"),
            F.count("customer_id").alias("customers"),
            F.min("invoice_day").alias("first_day"),
            F.max("invoice_day").alias("last_day"),
            F.sum("lines").alias("lines"),
            F.count("source_file").alias("files"),
        )
        .where((F.col("days") > 1) | (F.col("customers") > 1))
    )
