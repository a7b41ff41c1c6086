"""Restartable incremental jobs over the landed loads.

A *load* is all rows of one source_file with one loaded_at.  Applying a
load replaces every row of its file.  Each job keeps an append-only log of
the loads it applied in its own folder on shared storage; a run reads the
log, applies the loads not yet applied (newest per file, older ones being
superseded), writes its outputs, and appends to the log last.  A run that
stops before its log entry is simply redone by the next run: every write is
an idempotent replacement of what that run would produce.

* ``RawSalesMerge`` keeps the current raw table, partitioned by source_file,
  and replaces only the partitions of files with new loads (dynamic
  partition overwrite), never rewriting untouched files.
* ``IncrementalDailyKpis`` keeps the daily KPI table: it records the sales
  dates touched by a run (old rows of replaced files and new rows) before
  merging, then recomputes only those dates and writes a new version of the
  small daily table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import moment
from tillroll.plans.models import build_fact_sales_star, build_kpi_daily, stage_lines, valid_sales
from tillroll.sources.landed import LANDED_COLUMNS, ROW_KEY
from tillroll.streaming.landed_stream import LANDED_SCHEMA

LOAD_LOG_SCHEMA = "run_id string, source_file string, loaded_at timestamp_ntz, applied boolean"


def _read_optional(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def pending_loads(landed: DataFrame, log: DataFrame | None, until: dt.datetime | None = None) -> DataFrame:
    """Loads newer than the latest load already applied for their file.

    Returns (source_file, loaded_at, newest) where ``newest`` marks the load
    that will actually be applied for its file; older pending loads of the
    same file are superseded (their rows would be replaced anyway).
    """
    loads = landed.select("source_file", "loaded_at").distinct()
    if until is not None:
        loads = loads.where(F.col("loaded_at") <= moment(until))
    if log is not None:
        applied = log.groupBy("source_file").agg(F.max("loaded_at").alias("_applied"))
        loads = loads.join(applied, "source_file", "left").where(
            F.col("_applied").isNull() | (F.col("loaded_at") > F.col("_applied"))
        ).drop("_applied")
    newest = loads.groupBy("source_file").agg(F.max("loaded_at").alias("_newest"))
    return loads.join(newest, "source_file").select(
        "source_file", "loaded_at", (F.col("loaded_at") == F.col("_newest")).alias("newest")
    )


class RawSalesMerge:
    """The current raw table kept up to date load by load.

    ``root`` holds ``table/`` (Parquet partitioned by source_file) and
    ``applied_loads/`` (the log).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_path = f"{self.root}/table"
        self.log_path = f"{self.root}/applied_loads"

    def log(self) -> DataFrame | None:
        return _read_optional(self.spark, self.log_path, LOAD_LOG_SCHEMA)

    def current(self) -> DataFrame:
        """The current raw table with the landed column order."""
        try:
            stored = self.spark.read.schema(LANDED_SCHEMA).parquet(self.table_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], LANDED_SCHEMA)
            raise
        return stored.select(*LANDED_COLUMNS)

    def plan(
        self, landed: DataFrame, until: dt.datetime | None = None, log: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """(pending loads, rows to write) for the next run; ``log`` overrides the applied-load log."""
        pending = pending_loads(landed, self.log() if log is None else log, until)
        newest = pending.where("newest").select("source_file", "loaded_at")
        rows = landed.join(newest, ["source_file", "loaded_at"], "left_semi").dropDuplicates(ROW_KEY)
        return pending, rows.select(*LANDED_COLUMNS)

    def apply(self, pending: DataFrame, rows: DataFrame, run_id: str) -> None:
        """Replace the partitions of the files in ``rows``, then log every pending load."""
        (
            rows.hint("rebalance", "source_file")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_file")
            .parquet(self.table_path)
        )
        entry = pending.select(
            F.lit(run_id).alias("run_id"), "source_file", "loaded_at", F.lit(True).alias("applied")
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)

    def run(self, landed: DataFrame, until: dt.datetime | None = None) -> int:
        """Apply pending loads (up to ``until``); returns the number of loads logged."""
        pending, rows = self.plan(landed, until)
        count = pending.count()
        if count == 0:
            return 0
        self.apply(pending, rows, uuid.uuid4().hex)
        return count


class IncrementalDailyKpis:
    """The daily KPI table maintained from the landed loads, recomputing touched days only.

    ``root`` holds the raw merge state (``raw/``), the intents of runs
    (``touched/run=<id>``), the versions of the daily table
    (``daily/run=<id>``) and the commit log (``commits/``).
    """

    COMMIT_SCHEMA = "run_id string, daily_path string, committed_at timestamp"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = RawSalesMerge(spark, f"{self.root}/raw")
        self.commit_path = f"{self.root}/commits"

    def table(self) -> DataFrame | None:
        """The daily table of the last committed run (None before the first)."""
        commits = self._commits()
        if commits is None:
            return None
        latest = commits.orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).select("daily_path").first()
        return None if latest is None else self.spark.read.parquet(latest[0]).orderBy("sales_date")

    @staticmethod
    def _valid_days(raw_rows: DataFrame) -> DataFrame:
        return valid_sales(build_fact_sales_star(stage_lines(raw_rows))).select("sales_date").distinct()

    def before_commit(self, run_id: str) -> None:
        """Called after a run's outputs are written and before its commit; a no-op by default."""

    def _commits(self) -> DataFrame | None:
        return _read_optional(self.spark, self.commit_path, self.COMMIT_SCHEMA)

    def run(self, landed: DataFrame, until: dt.datetime | None = None) -> int:
        """Apply pending loads (up to ``until``) and bring the daily table up to date.

        Only loads of committed runs count as applied, so loads of a run that
        stopped before its commit are planned again; the dates such a run
        recorded as touched are recomputed as well, because its merge may
        already have replaced the old rows those dates came from.
        """
        commits = self._commits()
        raw_log = self.raw.log()
        if raw_log is not None:
            committed = commits.select("run_id") if commits is not None else None
            raw_log = raw_log.join(committed, "run_id", "left_semi") if committed is not None else raw_log.limit(0)
        pending, rows = self.raw.plan(landed, until, log=raw_log)
        if pending.count() == 0:
            return 0
        run_id = uuid.uuid4().hex
        files = pending.select("source_file").distinct()
        old_rows = self.raw.current().join(files, "source_file", "left_semi")
        # Intent first: the touched dates must be known before the old rows are replaced.
        touched_new = self._valid_days(old_rows).unionByName(self._valid_days(rows))
        earlier = _read_optional(self.spark, f"{self.root}/touched", "sales_date date, run string")
        if earlier is not None:
            unfinished = earlier.join(
                commits.select(F.col("run_id").alias("run")) if commits is not None else earlier.select("run").limit(0),
                "run",
                "left_anti",
            )
            touched_new = touched_new.unionByName(unfinished.select("sales_date"))
        touched_path = f"{self.root}/touched/run={run_id}"
        touched_new.distinct().write.mode("overwrite").parquet(touched_path)
        touched = self.spark.read.parquet(touched_path)
        self.raw.apply(pending, rows, run_id)

        current_raw = self.raw.current()
        recomputed = build_kpi_daily(
            build_fact_sales_star(stage_lines(current_raw)).join(touched, "sales_date", "left_semi")
        )
        previous = self.table()
        merged = (
            recomputed
            if previous is None
            else previous.join(touched, "sales_date", "left_anti").unionByName(recomputed)
        )
        daily_path = f"{self.root}/daily/run={run_id}"
        merged.write.mode("overwrite").parquet(daily_path)
        self.before_commit(run_id)
        commit = self.spark.range(1).select(
            F.lit(run_id).alias("run_id"), F.lit(daily_path).alias("daily_path"), F.current_timestamp().alias("committed_at")
        )
        commit.coalesce(1).write.mode("append").parquet(self.commit_path)
        return pending.count()


def write_month_partitions(star: DataFrame, path: str) -> DataFrame:
    """Write the star fact partitioned by sales month, replacing only the months present.

    Dynamic partition overwrite leaves every month absent from ``star``
    untouched.  Returns lines and exact amount per month written, read back
    from the stored partitions of those months.
    """
    spark = star.sparkSession
    with_month = star.withColumn("year_month", F.date_format("sales_date", "yyyy-MM"))
    (
        with_month.hint("rebalance", "year_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year_month")
        .parquet(path)
    )
    schema = with_month.schema
    written_months = with_month.select("year_month").distinct()
    stored = spark.read.schema(schema).parquet(path).join(written_months, "year_month", "left_semi")
    return stored.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_amount").cast("decimal(38,8)").alias("amount")
    )
