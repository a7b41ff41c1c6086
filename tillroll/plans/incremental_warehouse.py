"""Keep every warehouse table current from new loads only.

A run works with change sets.  It stages the lines of the new loads, looks up the lines that
reloaded files held before, and nets the two into lines gained and lost.  From these follow
the changed rows of the facts, and the keys (customers, products, invoices, days) whose
dimension and KPI rows are computed again.  All other rows stay as they are.

Line tables only grow: a run adds its lines to them, and the list of applied loads tells
which run's lines count for each file.  Dimension and KPI tables are stored anew by each
run, and so are totals per invoice and day, which stand in for the lines where they suffice.  A run becomes visible by its one commit, so a run that stops at any write is simply
done again, and each load is applied once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import moment
from tillroll.plans.models import (
    FACT_SALES_COLUMNS,
    STAR_COLUMNS,
    STG_COLUMNS,
    SalesModels,
    build_fact_sales_star,
    build_invoice_days,
    stage_lines,
    star_invoice_days,
    valid_sales,
)
from tillroll.sources.landed import current_raw_lines
from tillroll.storage import TableStore, read_if_present
from tillroll.streaming.landed_stream import LANDED_SCHEMA

#: The key that each dimension and KPI table has one row for.
KEYS = {
    "dim_customers": "customer_id",
    "dim_products": "stock_code",
    "dim_invoice": "invoice_no",
    "dim_date": "date_day",
    "kpi_daily": "sales_date",
    "kpi_product": "stock_code",
    "kpi_customer": "customer_id",
}
#: Tables of lines, which grow by one folder for each run.
LINE_TABLES = {"stg_sales": STG_COLUMNS, "fact_sales": FACT_SALES_COLUMNS, "fact_sales_star": STAR_COLUMNS}
#: Tables whose rows are computed again from the totals per invoice and day.  Days are looked
#: up in the lines instead, whose files hold few of them each.
BY_INVOICE_DAY = ("dim_customers", "dim_invoice", "kpi_customer")
TABLES = ["fact_sales", "fact_sales_star", *KEYS]
LOADS = "source_file string, loaded_at timestamp_ntz, run string"
REPORT = "model string, rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint"


def net_changes(gained: DataFrame, lost: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that two bags don't share, with ``n``: how many more (or, below 0, fewer) the first one has.

    Both may carry an ``n`` of their own.
    """

    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*columns, (sign * (F.col("n") if "n" in df.columns else F.lit(1))).cast("bigint").alias("n"))

    both = signed(gained, 1).unionByName(signed(lost, -1))
    return both.groupBy(*columns).agg(F.sum("n").alias("n")).where("n != 0")


def _counted(changes: DataFrame, model: str) -> DataFrame:
    """How many rows a model gains and loses."""
    added, removed = F.when(F.col("n") > 0, F.col("n")), F.when(F.col("n") < 0, -F.col("n"))
    return changes.agg(
        F.lit(model).alias("model"), F.coalesce(F.sum(added), F.lit(0)).alias("rows_added"), F.coalesce(F.sum(removed), F.lit(0)).alias("rows_removed")
    )


class IncrementalWarehouse:
    """The nine warehouse tables in a folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    @cached_property
    def _empty(self) -> SalesModels:
        """Models over no lines, for the columns of tables that aren't stored yet."""
        return SalesModels(self.spark.createDataFrame([], LANDED_SCHEMA))

    def _small(self, name: str, schema: str) -> DataFrame:
        path = self.store.path(name)
        return self.spark.read.schema(schema).parquet(path) if path else self.spark.createDataFrame([], schema)

    def applied_loads(self) -> DataFrame:
        """The load that each file's lines come from, and the run that applied it."""
        return self._small("loads", LOADS)

    def _lines(self, name: str, loads: DataFrame) -> DataFrame:
        """A line table as the given loads make it, with each line's ``source_file``."""
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self._empty.model(name).schema)
        schema = f"{fields}, source_file string, run string"
        found = read_if_present(self.spark, f"{self.store.root}/lines/{name}", schema)
        found = self.spark.createDataFrame([], schema) if found is None else found
        return found.join(loads, ["source_file", "run"], "left_semi")

    def table(self, name: str) -> DataFrame:
        """A model as of the last finished run."""
        if name in LINE_TABLES:
            return self._lines(name, self.applied_loads()).select(*LINE_TABLES[name])
        return self.store.read(name) if self.store.path(name) else self._empty.model(name).limit(0)

    def _write_lines(self, lines: DataFrame, name: str, run: str) -> DataFrame:
        """Add a run's rows to a line table, and read them back from the run's own folder."""
        folder = f"{self.store.root}/lines/{name}/run={run}"
        lines.write.parquet(folder)
        return self.spark.read.schema(lines.schema).parquet(folder)

    def report_without_changes(self) -> DataFrame:
        """The report of a run that finds no new load."""
        last = self._small("report", REPORT)
        names = self.spark.createDataFrame([(name,) for name in TABLES], "model string")
        rows = F.coalesce("rows_after", F.lit(0))
        zero = F.lit(0).cast("bigint")
        return names.join(last, "model", "left").select("model", rows.alias("rows_before"), rows.alias("rows_after"), zero.alias("rows_added"), zero.alias("rows_removed"))

    def run(self, landed: DataFrame, until: dt.datetime | None = None) -> DataFrame:
        """Apply the loads that aren't applied yet (up to ``until``), and report what changed.

        One row for each table: ``rows_before``, ``rows_after``, ``rows_added`` and
        ``rows_removed``.  A changed row counts as one removed and one added.
        """
        run = f"run-{uuid.uuid4().hex}"
        applied = self.applied_loads()
        landed = landed if until is None else landed.where(F.col("loaded_at") <= moment(until))
        before = applied.select("source_file", F.col("loaded_at").alias("applied_at"))
        newer = landed.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at")).join(before, "source_file", "left")
        newer = newer.where("applied_at IS NULL OR loaded_at > applied_at")
        written = {"loads": self.store.write(newer.select("source_file", "loaded_at", F.lit(run).alias("run")), "loads/new")}
        new = self.store.written(written["loads"])
        if new.isEmpty():
            self.store.remove_uncommitted()
            return self.report_without_changes()
        written["loads"] = self.store.write(applied.join(new, "source_file", "left_anti").unionByName(new), "loads")
        loads = self.store.written(written["loads"])

        # Lines: those of new loads come in, those that their files held before go out.
        rows = landed.join(new, ["source_file", "loaded_at"], "left_semi")
        current = current_raw_lines(rows, latest=new.select("source_file", "loaded_at"))
        staged = self._write_lines(stage_lines(current, keep=("source_file",)), "stg_sales", run)
        self._write_lines(staged.select(*FACT_SALES_COLUMNS, "source_file"), "fact_sales", run)
        self._write_lines(build_fact_sales_star(staged, keep=("source_file",)), "fact_sales_star", run)
        written["invoice_days"] = self.store.write(self._invoice_days(staged, new, loads), "invoice_days")
        replaced = applied.join(new, "source_file", "left_semi")
        if replaced.isEmpty():  # no line goes out, so each new one is a change
            lines = staged.select(*STG_COLUMNS, F.lit(1).cast("bigint").alias("n"))
            star = build_fact_sales_star(lines, keep=("n",))
            changes = {"fact_sales": lines, "fact_sales_star": star}
        else:
            lines = net_changes(staged, self._lines("stg_sales", replaced), STG_COLUMNS)
            lines = self.store.written(self.store.write(lines, "changes/lines"))
            star = build_fact_sales_star(lines, keep=("n",))
            fact = net_changes(lines, lines.limit(0), FACT_SALES_COLUMNS)
            changes = {"fact_sales": fact, "fact_sales_star": net_changes(star, star.limit(0), STAR_COLUMNS)}

        # Keys: only their rows are computed again, from all lines that hold them.
        sales = valid_sales(star)
        touched = {
            "dim_customers": lines.select("customer_id"),
            "dim_products": lines.select(F.nullif(F.trim("stock_code"), F.lit("")).alias("stock_code")),
            "dim_invoice": lines.select("invoice_no"),
            "kpi_daily": sales.select("sales_date"),
            "kpi_product": sales.select("stock_code"),
            "kpi_customer": sales.select("customer_id"),
        }
        for name, keys in touched.items():
            if name == "kpi_product":  # also where only the description changed
                keys = keys.unionByName(changes["dim_products"].select("stock_code"))
            written[name], changes[name] = self._rebuild(name, keys, loads, written)
        written["days"], written["dim_date"], changes["dim_date"] = self._calendar(star)

        last = self._small("report", REPORT).select("model", F.col("rows_after").alias("rows_before"))
        counts = reduce(DataFrame.unionByName, [_counted(changes[name], name) for name in TABLES]).join(last, "model", "left")
        was = F.coalesce("rows_before", F.lit(0))
        report = counts.select("model", was.alias("rows_before"), (was + F.col("rows_added") - F.col("rows_removed")).alias("rows_after"), "rows_added", "rows_removed")
        written["report"] = self.store.write(report, "report")
        self.store.commit(written)
        self.store.remove_uncommitted()
        return self.store.written(written["report"])

    def _invoice_days(self, staged: DataFrame, new: DataFrame, loads: DataFrame) -> DataFrame:
        """Totals per invoice and day of each file, with those of new loads in place of their files' earlier ones."""
        if self.store.path("invoice_days") is None:  # also where earlier runs stored none
            return build_invoice_days(self._lines("stg_sales", loads), keep=("source_file",))
        kept = self.store.read("invoice_days").join(new, "source_file", "left_anti")
        return kept.unionByName(build_invoice_days(staged, keep=("source_file",)))

    def _rebuild(self, name: str, keys: DataFrame, loads: DataFrame, written: dict[str, str]) -> tuple[str, DataFrame]:
        """Store a table with the rows of some keys computed again; returns it and its changed rows."""
        key = KEYS[name]
        keys = self.store.written(self.store.write(keys.dropna().distinct(), f"changes/{name}"))
        # Line files hold short ranges of invoices and days, so the outermost keys rule most of them out.
        low, high = keys.agg(F.min(key), F.max(key)).first()
        models = SalesModels(self._empty.raw_current)
        source = "fact_sales_star" if name.startswith("kpi") else "stg_sales"
        lines = self.store.written(written["invoice_days"]) if name in BY_INVOICE_DAY else self._lines(source, loads)
        if name == "kpi_customer":
            lines = star_invoice_days(lines)
        value = F.nullif(F.trim(key), F.lit("")) if name == "dim_products" else F.col(key)
        if low is None:
            lines = lines.limit(0)
        elif name != "dim_products":
            kind = keys.schema[key].dataType
            lines = lines.where(value.between(F.lit(str(low)).cast(kind), F.lit(str(high)).cast(kind)))
        lines = lines.join(keys.withColumnRenamed(key, "_key"), value == F.col("_key"), "left_semi")
        models.replace(source, lines)
        if name == "kpi_product":
            models.replace("dim_products", self.store.written(written["dim_products"]))
        rebuilt = self.store.written(self.store.write(models.model(name), f"changes/{name}_rows"))
        old = self.table(name)
        table = self.store.write(old.join(keys, key, "left_anti").select(*old.columns).unionByName(rebuilt), name)
        return table, net_changes(rebuilt, old.join(keys, key, "left_semi"), old.columns)

    def _calendar(self, star: DataFrame) -> tuple[str, str, DataFrame]:
        """Lines for each sales date, and the calendar that spans the dates with lines."""
        new = star.groupBy("sales_date").agg(F.sum("n").alias("n"))
        counts = self._small("days", "sales_date date, n bigint").unionByName(new).groupBy("sales_date").agg(F.sum("n").alias("n"))
        days = self.store.write(counts.where("n > 0"), "days")
        models = SalesModels(self._empty.raw_current)
        models.replace("fact_sales_star", self.store.written(days))
        old, table = self.table("dim_date"), self.store.write(models.dim_date, "dim_date")
        return days, table, net_changes(self.store.written(table), old, old.columns)
