"""The landed-line stream: loads as batches, a one-week watermark and late lines.

Landed lines arrive load by load; rows with equal ``loaded_at`` form one
batch, and batches are processed in ``loaded_at`` order.  A row whose
(source_file, sheet_name, row_no) appeared in an earlier batch, or earlier in
its own batch, is a repeat and is ignored.  The watermark of a batch is the
greatest ``invoice_date`` of all earlier batches minus the allowed lateness
(7 days); a non-repeat row whose ``invoice_date`` is below its batch's
watermark is late and goes to quarantine.  The other rows are accepted.

``classify`` states these rules for any set of batches given the state left
by the batches before them (the greatest event time of each load and the row
keys already seen).  The same function serves two uses:

* ``replay`` applies it to a whole landed table at once with empty prior
  state: the exact final result the stream produces, as one batch job.
* ``LandedStream`` runs it inside Structured Streaming (``foreachBatch``).
  A micro-batch may hold several loads, or part of one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import is_c_prefixed, moment
from tillroll.plans.models import build_fact_sales_star, stage_lines, valid_sales
from tillroll.sources.landed import LANDED_COLUMNS, ROW_KEY

ALLOWED_LATENESS_DAYS = 7

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(18, 4)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)


def load_maxima(rows: DataFrame) -> DataFrame:
    """The greatest ``invoice_date`` of each load."""
    return rows.groupBy("loaded_at").agg(F.max("invoice_date").alias("max_event"))


def classify(
    rows: DataFrame,
    earlier_maxima: DataFrame | None = None,
    seen_keys: DataFrame | None = None,
    lateness_days: int = ALLOWED_LATENESS_DAYS,
) -> DataFrame:
    """Tag each first occurrence of a row key with its load's watermark and a late flag.

    Returns one row per row key not seen before (its earliest load, one
    copy), with the landed columns plus ``watermark`` and ``is_late``.
    Repeats are dropped here.  ``earlier_maxima`` (as ``load_maxima`` gives
    them) and ``seen_keys`` carry the state of the rows processed before.

    The maxima form a table with one row per load, and the running maximum
    over it is the only ordered computation; a load that arrives in parts is
    judged by the loads before it, never by its own first part.
    """
    first = (
        rows.groupBy(*ROW_KEY)
        .agg(F.min_by(F.struct(*[F.col(c) for c in LANDED_COLUMNS]), F.col("loaded_at")).alias("r"))
        .select("r.*")
    )
    if seen_keys is not None:
        first = first.join(seen_keys.select(*ROW_KEY), ROW_KEY, "left_anti")

    maxima = load_maxima(rows)
    if earlier_maxima is not None:
        both = maxima.unionByName(earlier_maxima.select("loaded_at", "max_event"))
        maxima = both.groupBy("loaded_at").agg(F.max("max_event").alias("max_event"))
    earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    lateness = F.make_dt_interval(F.lit(lateness_days))
    marks = maxima.select("loaded_at", (F.max("max_event").over(earlier) - lateness).alias("watermark"))
    tagged = first.join(marks, "loaded_at", "left")
    return tagged.select(
        *LANDED_COLUMNS,
        "watermark",
        F.coalesce(F.col("invoice_date") < F.col("watermark"), F.lit(False)).alias("is_late"),
    )


def late_lines(classified: DataFrame) -> DataFrame:
    """Quarantine rows: late first occurrences with their watermark and lag in days."""
    return classified.where("is_late").select(
        "source_file",
        "sheet_name",
        "row_no",
        "loaded_at",
        "invoice_no",
        "invoice_date",
        "watermark",
        F.datediff(F.to_date("loaded_at"), F.to_date("invoice_date")).cast("int").alias("lag_days"),
    )


def accepted_lines(classified: DataFrame) -> DataFrame:
    """First occurrences that are not late, as landed lines."""
    return classified.where(~F.col("is_late")).select(*LANDED_COLUMNS)


# ------------------------------------------------------------------ results over accepted rows


def daily_kpis(accepted: DataFrame) -> DataFrame:
    """Orders, units and revenue per sales date over accepted valid sales."""
    star = build_fact_sales_star(stage_lines(accepted))
    return valid_sales(star).groupBy("sales_date").agg(
        F.count_distinct("invoice_no").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_amount").alias("revenue"),
    )


def invoice_totals(accepted: DataFrame) -> DataFrame:
    """Per cleaned invoice: lines, units, amount, first/last time, greatest customer."""
    return stage_lines(accepted).groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_amount").cast("decimal(38,8)").alias("amount"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.max("customer_id").alias("customer_id"),
    )


def merge_invoice_totals(parts: DataFrame) -> DataFrame:
    """Totals per invoice from partial ones."""
    return parts.groupBy("invoice_no").agg(
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("amount").cast("decimal(38,8)").alias("amount"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max("customer_id").alias("customer_id"),
    )


def hourly_country_revenue(accepted: DataFrame) -> DataFrame:
    """Lines and revenue per one-hour event-time window and cleaned country."""
    stg = stage_lines(accepted)
    sales = stg.where(
        F.col("invoice_ts").isNotNull()
        & (F.col("quantity") > 0)
        & ~F.coalesce(is_c_prefixed(F.col("invoice_no")), F.lit(False))
    )
    return sales.groupBy(F.date_trunc("hour", "invoice_ts").cast("timestamp_ntz").alias("window_start"), "country").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_amount").cast("decimal(38,8)").alias("revenue")
    )


def merge_hourly_revenue(parts: DataFrame) -> DataFrame:
    """Lines and revenue per window and country from partial ones."""
    return parts.groupBy("window_start", "country").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(38,8)").alias("revenue")
    )


def first_purchases(accepted: DataFrame) -> DataFrame:
    """Each customer once, at the first valid purchase in arrival (batch) order.

    The earliest batch wins; inside it the smallest invoice time, then the
    smallest cleaned invoice number -- one ``min`` over a struct in that order.
    """
    keep = ("loaded_at", "invoice_ts")
    star = build_fact_sales_star(stage_lines(accepted, keep=("loaded_at",)), keep=keep)
    first = valid_sales(star).groupBy("customer_id").agg(
        F.min(F.struct("loaded_at", "invoice_ts", "invoice_no")).alias("f")
    )
    return first.select(
        "customer_id",
        F.col("f.loaded_at").alias("first_loaded_at"),
        F.col("f.invoice_no").alias("first_invoice_no"),
        F.col("f.invoice_ts").alias("first_invoice_date"),
    )


def merge_first_purchases(parts: DataFrame) -> DataFrame:
    """Each customer's first purchase among those found per micro-batch."""
    order = ("first_loaded_at", "first_invoice_date", "first_invoice_no")
    first = parts.groupBy("customer_id").agg(F.min(F.struct(*order)).alias("f"))
    return first.select("customer_id", "f.first_loaded_at", "f.first_invoice_no", "f.first_invoice_date")


def replay(landed: DataFrame) -> DataFrame:
    """Classify a whole landed table as the stream would, batch by batch, from empty state."""
    return classify(landed)


# ------------------------------------------------------------------ the streaming job

LINES_SCHEMA = T.StructType(
    [
        *LANDED_SCHEMA,
        T.StructField("watermark", T.TimestampNTZType()),
        T.StructField("batch", T.LongType()),
        T.StructField("is_late", T.BooleanType()),
        T.StructField("month", T.StringType()),
    ]
)
#: Results that a stream can keep, beside its accepted and quarantined lines.
RESULTS = ("daily_kpis", "invoice_totals", "hourly_revenue", "first_purchases")


class LandedStream:
    """Structured Streaming job over a folder where loads land as Parquet files.

    Every table of the job lies in ``root`` and has one folder per
    micro-batch, named ``batch=<id>``.  A micro-batch reads only what earlier
    ones wrote and replaces its own folders, so after a crash at any point
    it is simply processed again.  Its entry in ``committed`` is written
    last, and readers see committed micro-batches only.

    ``lines`` holds every first occurrence, partitioned by late flag and
    month: it serves as the memory of row keys, and the daily table reads
    just the months that a micro-batch touched.  Invoice totals, hourly
    revenue and first purchases are kept as partial results per micro-batch.
    An invoice that the watermark has passed leaves the totals carried from
    one micro-batch to the next.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        root: str,
        results: Iterable[str] = RESULTS,
        lateness_days: int = ALLOWED_LATENESS_DAYS,
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.root = root.rstrip("/")
        self.results = set(results)
        self.lateness_days = lateness_days

    # -- tables ----------------------------------------------------------------

    def _store(self, df: DataFrame, table: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
        """Replace what a micro-batch wrote to a table."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by)
        writer.parquet(f"{self.root}/{table}/batch={batch_id}")

    def _read(self, table: str, path: str) -> DataFrame:
        """A stored table; the one that is written in partitions has no file to tell its columns while it is empty."""
        if table != "invoice_totals":
            return self.spark.read.parquet(path)
        totals = invoice_totals(accepted_lines(self.spark.createDataFrame([], LINES_SCHEMA)))
        fields = [*totals.schema.fields, T.StructField("is_final", T.BooleanType()), T.StructField("batch", T.LongType())]
        return self.spark.read.schema(T.StructType(fields if "batch=" not in path else fields[:-1])).parquet(path)

    def _part(self, table: str, batch_id: int) -> DataFrame:
        """What one micro-batch wrote to a table."""
        return self._read(table, f"{self.root}/{table}/batch={batch_id}")

    def _until(self, table: str, batch_id: int) -> DataFrame:
        """What all micro-batches up to this one wrote to a table."""
        return self._read(table, f"{self.root}/{table}").where(F.col("batch") <= batch_id)

    def _lines_until(self, batch_id: int) -> DataFrame:
        lines = self.spark.read.schema(LINES_SCHEMA).parquet(f"{self.root}/lines")
        return lines.where(F.col("batch") <= batch_id)

    def last_committed(self) -> int:
        """Id of the last committed micro-batch, -1 before the first."""
        try:
            log = self.spark.read.schema("rows long, batch long").parquet(f"{self.root}/committed")
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return -1
            raise
        last = log.agg(F.max("batch")).first()[0]
        return -1 if last is None else last

    # -- one micro-batch -------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        last = self.last_committed()
        if batch_id <= last:
            return
        rows = batch.select(*LANDED_COLUMNS)
        maxima = self._until("load_maxima", last) if last >= 0 else None
        seen = self._lines_until(last) if last >= 0 else None
        classified = classify(rows, maxima, seen, self.lateness_days)
        dated = classified.withColumn("month", F.date_format("invoice_date", "yyyy-MM"))
        self._store(dated.hint("rebalance", "is_late", "month"), "lines", batch_id, by=("is_late", "month"))
        self._store(load_maxima(rows), "load_maxima", batch_id)
        new = self._lines_until(batch_id).where(F.col("batch") == batch_id)
        self._store(late_lines(new), "quarantine", batch_id)
        accepted = accepted_lines(new)
        if "daily_kpis" in self.results:
            self._store(self._updated_days(new, last, batch_id), "daily_kpis", batch_id)
        if "invoice_totals" in self.results:
            self._store(self._updated_invoices(accepted, last, batch_id), "invoice_totals", batch_id, by=("is_final",))
        if "hourly_revenue" in self.results:
            self._store(hourly_country_revenue(accepted), "hourly_revenue", batch_id)
        if "first_purchases" in self.results:
            self._store(first_purchases(accepted), "first_purchases", batch_id)
        self._store(rows.agg(F.count(F.lit(1)).alias("rows")), "committed", batch_id)

    def _updated_days(self, new: DataFrame, last: int, batch_id: int) -> DataFrame:
        """The daily table with the dates that new lines touch computed again."""
        months = [r[0] for r in new.where(~F.col("is_late")).select("month").distinct().collect()]
        touched = (
            valid_sales(build_fact_sales_star(stage_lines(accepted_lines(new)))).select("sales_date").distinct()
        )
        lines = self._lines_until(batch_id).where(F.col("month").isin(months))
        days = daily_kpis(accepted_lines(lines)).join(touched, "sales_date", "left_semi")
        if last < 0:
            return days
        return self._part("daily_kpis", last).join(touched, "sales_date", "left_anti").unionByName(days)

    def _updated_invoices(self, accepted: DataFrame, last: int, batch_id: int) -> DataFrame:
        """Totals of the invoices still open and of new lines; final where no later line can be in time."""
        totals = invoice_totals(accepted)
        if last >= 0:
            still_open = self._part("invoice_totals", last).where(~F.col("is_final")).drop("is_final")
            totals = merge_invoice_totals(totals.unionByName(still_open))
        # The rest of the newest load may still come; the loads before it set its watermark.
        maxima = self._until("load_maxima", batch_id)
        newest = maxima.agg(F.max("loaded_at")).first()[0]
        passed = maxima.where(F.col("loaded_at") < (moment(newest) if newest else F.lit(None))).agg(F.max("max_event")).first()[0]
        watermark = (moment(passed) if passed else F.lit(None).cast("timestamp_ntz")) - F.make_dt_interval(F.lit(self.lateness_days))
        return totals.withColumn("is_final", F.coalesce(F.col("last_ts") < watermark, F.lit(False)))

    # -- running ---------------------------------------------------------------

    def start(self, available_now: bool = True, max_files_per_trigger: int | None = None):
        reader = self.spark.readStream.schema(LANDED_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(self.landing_dir)
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    # -- results of all committed micro-batches --------------------------------

    def accepted(self) -> DataFrame:
        """Lines that were in time, each once."""
        return accepted_lines(self._lines_until(self.last_committed()))

    def quarantined(self) -> DataFrame:
        """Late lines with their watermark."""
        return self._until("quarantine", self.last_committed()).drop("batch")

    def daily_table(self) -> DataFrame:
        """Daily KPIs."""
        return self._part("daily_kpis", self.last_committed())

    def invoice_table(self) -> DataFrame:
        """Totals of final and open invoices."""
        last = self.last_committed()
        parts = self._until("invoice_totals", last).where(F.col("is_final") | (F.col("batch") == last))
        return merge_invoice_totals(parts)

    def hourly_table(self) -> DataFrame:
        """Revenue per hour and country."""
        return merge_hourly_revenue(self._until("hourly_revenue", self.last_committed()))

    def first_purchase_table(self) -> DataFrame:
        """First purchase of each customer."""
        return merge_first_purchases(self._until("first_purchases", self.last_committed()))
