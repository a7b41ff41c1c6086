"""Materialise the warehouse: layers, tables, views and a dependency-ordered refresh.

Tables are Parquet folders under a root (see ``tillroll.storage``), registered in the
session catalog under ``<layer>.<name>`` (after ``database_prefix``, where one is given); a
table of that name that lies elsewhere is left alone.  A refresh writes new folders and
swaps them in together at its end, so a refresh that stops half-way changes nothing.
Models built later in the order read the new tables of the models before them instead of
recomputing them.  Views are kept by the catalog as SQL over the stored tables.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import quality
from tillroll.plans.models import SalesModels, build_invoice_days, build_sales_star, stage_lines, star_invoice_days
from tillroll.plans.views import CURRENT_LINES, SALES_STAR, STG_SALES
from tillroll.sources.landed import current_raw_lines
from tillroll.storage import TableStore


@dataclass(frozen=True)
class ModelSpec:
    name: str
    layer: str
    kind: str  # "table" or "view"
    reads: tuple[str, ...]


# Models in dependency order: each model appears after every model it reads.
MODELS = [
    ModelSpec("stg_sales", "staging", "view", ()),
    ModelSpec("fact_sales", "marts", "table", ("stg_sales",)),
    ModelSpec("fact_sales_star", "marts", "table", ("stg_sales",)),
    ModelSpec("dim_customers", "marts", "table", ("stg_sales",)),
    ModelSpec("dim_products", "marts", "table", ("stg_sales",)),
    ModelSpec("dim_invoice", "marts", "table", ("stg_sales",)),
    ModelSpec("dim_date", "marts", "table", ("fact_sales_star",)),
    ModelSpec("kpi_daily", "reporting", "table", ("fact_sales_star",)),
    ModelSpec("kpi_product", "reporting", "table", ("fact_sales_star", "dim_products")),
    ModelSpec("kpi_customer", "reporting", "table", ("fact_sales_star",)),
    ModelSpec("sales_star", "reporting", "view", ("fact_sales_star", "dim_products", "dim_invoice", "dim_date")),
]
SPECS = {m.name: m for m in MODELS}
# Tables that need no single lines, only their totals per invoice and day.
BY_INVOICE_DAY = ("dim_customers", "dim_invoice", "dim_date", "kpi_daily", "kpi_customer")
# Tables re-sorted after reading back, because a Parquet scan does not keep row order.
SORTED_TABLES = {"dim_date": "date_day", "kpi_daily": "sales_date"}
RAW_LAYER = "raw"
#: The current raw lines, which a refresh stores, and a table of all landed rows.
CURRENT_RAW, LANDED_RAW = "sales_current", "sales_landed"
#: Property of a published view that names its warehouse.
OWNER = "tillroll.warehouse"


def all_inputs(name: str) -> set[str]:
    """Every model that a model reads, directly or through others."""
    return {found for read in SPECS[name].reads for found in {read, *all_inputs(read)}}


class Warehouse:
    """A warehouse rooted at a shared folder."""

    def __init__(self, spark: SparkSession, root: str, register_catalog: bool = True, database_prefix: str = ""):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.register_catalog = register_catalog
        self.database_prefix = database_prefix

    # -- catalog ---------------------------------------------------------------

    def catalog_name(self, layer: str, name: str) -> str:
        return f"{self.database_prefix}{layer}.{name}"

    def create_layers(self, layers: Iterable[str]) -> None:
        """Create the catalog namespaces that do not exist yet."""
        for layer in sorted(set(layers)):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database_prefix}{layer}")

    def _root_of(self, table: str) -> str | None:
        """Where a catalog table lies, or the warehouse that published a view; None if the name is free."""
        if not self.spark.catalog.tableExists(table):
            return None
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
        if details:
            return details["data_type"]
        return {row["key"]: row["value"] for row in self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get(OWNER, "elsewhere")

    def _check_free(self, layer: str, name: str) -> None:
        """Refuse a name under which the catalog has a table or view of someone else's."""
        table = self.catalog_name(layer, name)
        root = self._root_of(table) if self.register_catalog else None
        if root is not None and not f"{urlparse(root).path}/".startswith(f"{urlparse(self.store.root).path}/"):
            raise ValueError(f"{table} exists at {root!r}; choose another database_prefix")

    def register(self, layer: str, name: str) -> None:
        """Point the catalog at a table's committed rows.

        A table with unchanged columns only moves, so views over it stay valid throughout.
        """
        table, path = self.catalog_name(layer, name), self.store.path(f"{layer}/{name}")
        self.create_layers([layer])
        self._check_free(layer, name)
        if self.spark.catalog.tableExists(table):
            if self.spark.table(table).schema == self.spark.read.parquet(path).schema:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(table)
                return
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.catalog.createTable(table, path=path, source="parquet")

    def publish_views(self, names: Iterable[str] = ("stg_sales", "sales_star"), raw: str = CURRENT_RAW) -> None:
        """Define the views in the catalog, over the tables that it knows.

        ``raw`` names the raw table beneath the staging view: the current lines, or all
        landed rows, of which the view then takes each file's latest load.
        """
        table = self.catalog_name(RAW_LAYER, raw)
        tables = {spec.name: self.catalog_name(spec.layer, spec.name) for spec in MODELS if spec.kind == "table"}
        texts = {
            "stg_sales": STG_SALES.format(lines=CURRENT_LINES.format(raw=table) if raw == LANDED_RAW else table),
            "sales_star": SALES_STAR.format(**tables),
        }
        self.create_layers(SPECS[name].layer for name in names)
        for name in names:
            self._check_free(SPECS[name].layer, name)
            view = self.catalog_name(SPECS[name].layer, name)
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{OWNER}' = '{self.store.root}') AS {texts[name]}")

    def attach(self) -> None:
        """Register all stored tables and the views in this session's catalog.

        For sessions whose catalog does not outlive them, or another cluster's.
        """
        stored = self.store.names()
        for name in sorted(stored):
            self.register(*name.split("/"))
        raw = CURRENT_RAW if f"{RAW_LAYER}/{CURRENT_RAW}" in stored else LANDED_RAW
        needed = {"stg_sales": {f"{RAW_LAYER}/{raw}"}, "sales_star": {f"{SPECS[n].layer}/{n}" for n in ("dim_date", *SPECS["sales_star"].reads)}}
        self.publish_views([name for name, tables in needed.items() if tables <= stored], raw)

    # -- tables ----------------------------------------------------------------

    def materialize_table(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Fully replace a table and return a DataFrame reading the stored copy."""
        self._check_free(layer, name)
        stored = self.store.replace(df, f"{layer}/{name}")
        if self.register_catalog:
            self.register(layer, name)
        return _sorted(name, stored)

    def stored(self, name: str) -> DataFrame:
        """A model as last refreshed, in this session or an earlier one."""
        if name == "stg_sales":
            landed = self.store.path(f"{RAW_LAYER}/{LANDED_RAW}")
            raw = current_raw_lines(self.spark.read.parquet(landed)) if landed else self.store.read(f"{RAW_LAYER}/{CURRENT_RAW}")
            return stage_lines(raw)
        if name == "sales_star":
            return build_sales_star(*[self.stored(n) for n in ("fact_sales_star", "dim_products", "dim_invoice")])
        return _sorted(name, self.store.read(f"{SPECS[name].layer}/{name}"))

    # -- refresh ---------------------------------------------------------------

    def refresh(self, models: SalesModels, only: Iterable[str] | None = None) -> list[tuple[str, str, str, int]]:
        """Rebuild all models (or the named ones) in dependency order.

        Models that these read and that aren't rebuilt come from stored tables.  Returns
        (model, layer, kind, row_count) per refreshed model.
        """
        built = self._build(models, only)
        return [(spec.name, spec.layer, spec.kind, built[spec.name][0]) for spec in MODELS if spec.name in built]

    def tested_build(self, models: SalesModels) -> list[tuple[str, str, int | None, int | None, int | None]]:
        """Rebuild all models, each after the data tests of the models that it reads.

        A model is skipped when it depends on a skipped model, or on every table that some
        failed test names; it keeps its stored version.  Returns (model, status, row_count,
        tests, failed_tests) per model.
        """
        built = self._build(models, None, tested=True)
        return [
            (spec.name, "built", *built[spec.name]) if spec.name in built else (spec.name, "skipped", None, None, None) for spec in MODELS
        ]

    def _build(self, models: SalesModels, only: Iterable[str] | None, tested: bool = False) -> dict[str, tuple[int, int, int]]:
        """Row count, tests and failed tests of every model built."""
        wanted = set(only) if only is not None else set(SPECS)
        unknown = wanted - set(SPECS)
        if unknown:
            raise ValueError(f"unknown models: {sorted(unknown)}")
        for name in wanted:
            self._check_free(SPECS[name].layer, name)
        for name in {read for n in wanted for read in SPECS[n].reads} - wanted:
            stored = self.stored(name)
            if name == "stg_sales":  # a view, and up to five models read it
                stored = self.store.written(self.store.write(stored, "staging/lines"))
            models.replace(name, stored)
        written: dict[str, str] = {}
        if "stg_sales" in wanted:
            # Store the current raw lines once: the staging view and the five models that read
            # it then scan this table instead of each repeating the latest-load de-duplication.
            raw = f"{RAW_LAYER}/{CURRENT_RAW}"
            written[raw] = self.store.write(models.raw_current, raw)
            models.raw_current = self.store.written(written[raw])
            models.replace("stg_sales", stage_lines(models.raw_current))
        if {"fact_sales_star", *BY_INVOICE_DAY} <= wanted:
            self._read_invoice_days(models)
        counts: dict[str, int] = {}
        tests, failed, waiting = Counter(), Counter(), list(quality.TESTS) if tested else []
        broken: list[set[str]] = []
        for spec in MODELS:
            inputs = all_inputs(spec.name)
            if spec.name not in wanted:
                continue
            if tested and (inputs - set(counts) or any(tables <= inputs for tables in broken)):
                continue
            df = models.model(spec.name)
            if spec.kind == "table":
                name = f"{spec.layer}/{spec.name}"
                written[name] = self.store.write(df, name)
                df = _sorted(spec.name, self.store.written(written[name]))
                models.replace(spec.name, df)
            counts[spec.name] = df.count()
            ready = [test for test in waiting if test.tables <= set(counts)]
            if ready:
                waiting = [test for test in waiting if test not in ready]
                for row in quality.run_tests(ready, models.model).collect():
                    tests[row["table_name"]] += 1
                    failed[row["table_name"]] += row["status"] != "pass"
                    if row["status"] != "pass":
                        broken += [t.tables for t in ready if (t.table, t.column, t.check) == (row["table_name"], row["column_name"], row["check"])]
        self.store.commit(written)
        if self.register_catalog:
            for name in written:
                self.register(*name.split("/"))
            self.publish_views([spec.name for spec in MODELS if spec.kind == "view" and spec.name in counts])
        return {name: (count, tests[name], failed[name]) for name, count in counts.items()}

    def _read_invoice_days(self, models: SalesModels) -> None:
        """Add up the staged lines once for all models that need only their totals per invoice and day."""
        days = self.store.written(self.store.write(build_invoice_days(models.stg_sales), "staging/invoice_days"))
        totals = SalesModels(models.raw_current)
        totals.replace("stg_sales", days)
        totals.replace("fact_sales_star", star_invoice_days(days))
        for name in BY_INVOICE_DAY:
            models.replace(name, totals.model(name))


def _sorted(name: str, stored: DataFrame) -> DataFrame:
    return stored.orderBy(SORTED_TABLES[name]) if name in SORTED_TABLES else stored


def refresh_report(spark: SparkSession, rows: list[tuple[str, str, str, int]]) -> DataFrame:
    """The refresh's row counts as a DataFrame (model, layer, kind, row_count)."""
    return spark.createDataFrame(rows, "model string, layer string, kind string, row_count bigint").select(
        "model", "layer", "kind", F.col("row_count").cast("bigint")
    )
