"""Entry points: each job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``
(``retail_lines``, ``sheet_headers``, ``sheet_rows``, ``export_text``,
``country_names``, ``product_costs``, ``country_history``).  Jobs that write tables put them under the session's
shared checkpoint folder (see ``tillroll.session``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import moment
from tillroll.plans import analytics, audit, baskets, exports, follow_on, margins, measures, predictive, quality, restatements, retention
from tillroll.operators.heavy_hitters import heavy_hitters
from tillroll.plans.models import build_fact_sales_star, build_kpi_daily, build_kpi_weekly, stage_lines
from tillroll.sources.csv_export import parse_export_lines, read_export_files, write_export_file
from tillroll.sources.workbook import parse_workbooks
from tillroll.plans.incremental_warehouse import IncrementalWarehouse
from tillroll.plans.warehouse import LANDED_RAW, MODELS, RAW_LAYER, Warehouse, refresh_report
from tillroll.session import job_folder
from tillroll.storage import TableStore
from tillroll.streaming import incremental, landed_stream
from tillroll.streaming.country_history import StoredCountryHistory
from tillroll.plans.models import SalesModels
from tillroll.sources.landed import LANDED_COLUMNS, ROW_KEY, current_raw_lines, read_table, tasks_for

logger = logging.getLogger(__name__)

#: Columns that the country history reads.
HISTORY_COLUMNS = ("invoice_no", "stock_code", "customer_id", "invoice_date", "country")


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def sales_models(spark: SparkSession, data_dir: str) -> SalesModels:
    """Warehouse models wired over the current raw lines of ``data_dir``."""
    return SalesModels.from_landed(landed_lines(spark, data_dir))


def staged_models(spark: SparkSession, data_dir: str, descriptions: bool = False) -> SalesModels:
    """Models for a job that reads several of them: the staged lines are computed once.

    The current-raw de-duplication shuffles the whole landed table; a job
    reading the fact and two dimensions would otherwise repeat it per model.
    The staged lines are written to the shared folder as Parquet, and every
    model reads its columns from there.  Only jobs that use the product
    dimension ask for ``descriptions``.
    """
    models = sales_models(spark, data_dir)
    path = job_folder(spark, "staged_lines", fresh=True)
    (models.stg_sales if descriptions else models.fact_lines).write.parquet(path)
    models.replace("stg_sales", spark.read.parquet(path))
    return models


# ------------------------------------------------------------------ raw layer


def raw_sales_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load of every workbook file, repeated writes removed."""
    return current_raw_lines(landed_lines(spark, data_dir))


# ------------------------------------------------------------------ models


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of the current invoice lines."""
    return sales_models(spark, data_dir).stg_sales


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-grain sales fact without descriptions."""
    return sales_models(spark, data_dir).fact_sales


def fact_sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-schema fact with a line cancellation flag."""
    return sales_models(spark, data_dir).fact_sales_star


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension."""
    return sales_models(spark, data_dir).dim_customers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension with product/non-product class."""
    return sales_models(spark, data_dir).dim_products


def dim_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice dimension."""
    return sales_models(spark, data_dir).dim_invoice


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free calendar over the star fact's dates."""
    return sales_models(spark, data_dir).dim_date


def kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, units, revenue and AOV over valid sales."""
    return sales_models(spark, data_dir).kpi_daily


def kpi_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, revenue and AOV per ISO week over valid sales."""
    return build_kpi_weekly(sales_models(spark, data_dir).fact_sales_star)


def kpi_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product KPIs over valid sales."""
    return staged_models(spark, data_dir, descriptions=True).kpi_product


def kpi_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer KPIs over valid sales."""
    return sales_models(spark, data_dir).kpi_customer


def sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat exploration view over the star fact."""
    return staged_models(spark, data_dir, descriptions=True).sales_star


# ------------------------------------------------------------------ measures


def measures_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of the ten base dashboard measures."""
    return measures.measures_total(staged_models(spark, data_dir).fact_sales_star)


def measures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twelve measures per calendar month."""
    m = staged_models(spark, data_dir)
    return measures.measures_by_month(m.fact_sales_star, m.dim_date)


def measures_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per invoice country and month with month-over-month change."""
    m = staged_models(spark, data_dir)
    return measures.measures_by_country_month(m.fact_sales_star, m.dim_invoice, m.dim_date)


def measures_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base measures for products sold in 2022 (the default slice)."""
    m = staged_models(spark, data_dir, descriptions=True)
    return measures.measures_sliced(m.fact_sales_star, m.dim_products, m.dim_invoice, m.dim_customers)


def revenue_mom_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per customer against the previous calendar month."""
    m = staged_models(spark, data_dir)
    return measures.revenue_mom_by_customer(m.fact_sales_star, m.dim_date)


def cancellation_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of invoices with a cancelled line, per invoice country."""
    m = staged_models(spark, data_dir)
    return measures.cancellation_rate_by_country(m.fact_sales_star, m.dim_invoice)


# ------------------------------------------------------------------ warehouse and checks


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all warehouse layers in dependency order and report each model's row count."""
    models = sales_models(spark, data_dir)
    rows = Warehouse(spark, job_folder(spark, "warehouse")).refresh(models)
    return refresh_report(spark, rows)


def warehouse_tested_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse with its data tests on the way; models behind a failed test keep their stored version."""
    warehouse = Warehouse(spark, job_folder(spark, "tested_warehouse"), register_catalog=False)
    rows = warehouse.tested_build(sales_models(spark, data_dir))
    return spark.createDataFrame(rows, "model string, status string, row_count bigint, tests bigint, failed_tests bigint")


def warehouse_incremental_refresh(spark: SparkSession, data_dir: str, stored_until: dt.datetime = dt.datetime(2023, 7, 1)) -> DataFrame:
    """Store the warehouse as of a time, apply all later loads, and report the rows each table gained and lost."""
    warehouse = IncrementalWarehouse(spark, job_folder(spark, "incremental_warehouse", fresh=True))
    warehouse.run(landed_lines(spark, data_dir), until=stored_until)
    return warehouse.run(landed_lines(spark, data_dir))


def warehouse_views(spark: SparkSession, data_dir: str, stored_until: dt.datetime = dt.datetime(2023, 7, 1)) -> DataFrame:
    """Publish both views over a stored warehouse, then count their rows as new lines arrive and after a refresh.

    Every count is read in a session of its own, which knows the views from the catalog only.
    """
    landed = landed_lines(spark, data_dir).select(*LANDED_COLUMNS)
    warehouse = Warehouse(spark, job_folder(spark, "published_warehouse"), database_prefix="published_")
    raw = f"{RAW_LAYER}/{LANDED_RAW}"
    tables = [spec.name for spec in MODELS if spec.kind == "table"]
    views = [spec for spec in MODELS if spec.kind == "view"]

    def counts() -> list[int]:
        session = spark.newSession()
        return [session.table(warehouse.catalog_name(view.layer, view.name)).count() for view in views]

    warehouse.materialize_table(landed.where(F.col("loaded_at") <= moment(stored_until)), RAW_LAYER, LANDED_RAW)
    warehouse.refresh(sales_models(spark, data_dir), only=tables)
    warehouse.publish_views(raw=LANDED_RAW)
    published = counts()
    warehouse.store.append(landed.where(F.col("loaded_at") > moment(stored_until)), raw)
    loaded = counts()
    warehouse.refresh(sales_models(spark, data_dir), only=tables)
    rows = zip([view.name for view in views], published, loaded, counts())
    return spark.createDataFrame(list(rows), "view_name string, rows_published bigint, rows_after_load bigint, rows_after_refresh bigint")


def _tested_models(spark: SparkSession, data_dir: str) -> SalesModels:
    """Staged models with the two dimensions that several tests read stored once."""
    models = staged_models(spark, data_dir, descriptions=True)
    folder = job_folder(spark, "tested_models", fresh=True)
    for name in ("dim_products", "dim_invoice"):
        models.model(name).write.parquet(f"{folder}/{name}")
        models.replace(name, spark.read.parquet(f"{folder}/{name}"))
    return models


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's 23 declared data tests, on models of the current lines."""
    return quality.quality_report(_tested_models(spark, data_dir).model)


def check_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact key value without a dimension row, with its line count."""
    return quality.orphan_key_detail(_tested_models(spark, data_dir).model)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repeated key value in the dimension and KPI tables."""
    return quality.duplicate_key_detail(staged_models(spark, data_dir, descriptions=True).model)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw row count and total star-fact amount in one row."""
    m = sales_models(spark, data_dir)
    return quality.control_totals(m.raw_current, m.fact_sales_star)


# ------------------------------------------------------------------ load audits


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each business column over every landed row."""
    return audit.raw_column_profile(landed_lines(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current raw lines repeated with identical content."""
    return audit.duplicate_line_report(sales_models(spark, data_dir).raw_current)


def invoice_line_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose lines, from workbooks and branches, span several days or customers."""
    used = ("invoice_no", "stock_code", "invoice_date", "customer_id")
    landed = [read_table(spark, data_dir, name) for name in ("retail_lines", "branch_lines")]
    workbooks, branches = (stage_lines(current_raw_lines(t, used), keep=("source_file",)) for t in landed)
    tasks = tasks_for(spark, sum(t.count() for t in landed))
    return audit.invoice_line_gaps(workbooks.unionByName(branches), tasks)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook file: loads, latest-load rows, repeated writes and late lines."""
    return audit.load_audit(landed_lines(spark, data_dir))


# ------------------------------------------------------------------ analytics


def product_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every description variant per stock code, normalised and classified."""
    return analytics.product_description_variants(sales_models(spark, data_dir).stg_sales)


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice-level lines, products, units and net amount."""
    return analytics.invoice_summary(sales_models(spark, data_dir).stg_sales)


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-selling products per invoice country."""
    m = staged_models(spark, data_dir)
    return analytics.top_products_by_country(m.fact_sales_star, m.dim_invoice)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto class of each product by revenue share."""
    return analytics.product_abc_classes(staged_models(spark, data_dir).fact_sales_star)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    m = staged_models(spark, data_dir)
    return analytics.customer_rfm_scores(m.fact_sales_star, m.kpi_customer)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohort retention."""
    return analytics.customer_cohort_retention(sales_models(spark, data_dir).fact_sales_star)


def new_vs_returning_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning customers per month."""
    return analytics.new_vs_returning_monthly(sales_models(spark, data_dir).fact_sales_star)


def revenue_rolling_28d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with trailing 28-day revenue and orders."""
    m = staged_models(spark, data_dir)
    return analytics.revenue_rolling_28d(m.fact_sales_star, m.dim_date)


def revenue_yoy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    m = staged_models(spark, data_dir)
    return analytics.revenue_yoy_by_month(m.fact_sales_star, m.dim_date)


def sales_heatmap_dow_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue by weekday and hour."""
    return analytics.sales_heatmap_dow_hour(sales_models(spark, data_dir).stg_sales)


def kpi_country_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-sales KPIs per invoice country and month."""
    m = staged_models(spark, data_dir)
    return analytics.kpi_country_monthly(m.fact_sales_star, m.dim_invoice)


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying customers per day."""
    return analytics.approx_distinct_customers_daily(sales_models(spark, data_dir).fact_sales_star)


def approx_invoice_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate invoice amount quantiles per invoice country."""
    m = staged_models(spark, data_dir)
    return analytics.approx_invoice_amount_quantiles(m.fact_sales_star, m.dim_invoice)


def stratified_line_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-percent sample of star lines, the same fraction in every invoice country."""
    m = sales_models(spark, data_dir)
    lineage = ("source_file", "sheet_name", "row_no")
    star = build_fact_sales_star(stage_lines(m.raw_current, keep=lineage), keep=lineage)
    return analytics.stratified_line_sample(star, m.dim_invoice)


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each return line matched to the latest earlier purchase."""
    return analytics.return_matching(sales_models(spark, data_dir).stg_sales)


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold, returned and return rate per product."""
    return analytics.product_return_rates(sales_models(spark, data_dir).fact_sales_star)


def product_description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly changing history of product descriptions."""
    return analytics.product_description_history(sales_models(spark, data_dir).stg_sales)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price range and average price per product."""
    return analytics.product_price_history(sales_models(spark, data_dir).fact_sales_star)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines priced far from the product's median price."""
    return analytics.price_outliers(sales_models(spark, data_dir).fact_sales_star)


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers recorded under more than one country."""
    return analytics.customer_country_conflicts(sales_models(spark, data_dir).stg_sales)


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly changing history of customer countries, stored and brought up to date by each wave of loads.

    A wave's lines, and those that its reloaded files held before, name the customers whose
    versions are computed again; all others stay as stored.
    """
    landed = landed_lines(spark, data_dir)
    store = TableStore(spark, job_folder(spark, "customer_country_history", fresh=True))
    before, after = None, None
    for until in [*load_cutoffs(landed, (0.5,)), None]:
        known = landed if until is None else landed.where(F.col("loaded_at") <= moment(until))
        lines = stage_lines(current_raw_lines(known, HISTORY_COLUMNS), keep=("source_file",))
        if before is None:
            history = analytics.customer_country_history(lines)
        else:
            files = known.where(F.col("loaded_at") > moment(after)).select("source_file").distinct()
            changed = lines.unionByName(before).join(F.broadcast(files), "source_file", "left_semi")
            history = analytics.merge_country_history(store.read("history"), lines, changed)
        store.replace(history, "history")
        before, after = lines, until
    return store.read("history")


def customer_interpurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical days between a customer's purchase days."""
    return analytics.customer_interpurchase_gaps(sales_models(spark, data_dir).fact_sales_star)


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days far from the trailing four-week revenue baseline."""
    return analytics.daily_revenue_anomalies(sales_models(spark, data_dir).kpi_daily)


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by customer decile."""
    return analytics.customer_revenue_concentration(sales_models(spark, data_dir).kpi_customer)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distribution of order sizes."""
    return analytics.basket_size_distribution(sales_models(spark, data_dir).fact_sales_star)


def country_kpis_fr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-sales KPIs per country with French name, ISO code and EU flag."""
    return analytics.country_kpis_fr(
        sales_models(spark, data_dir).fact_sales_star, read_table(spark, data_dir, "country_names")
    )


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly buyers, customers with any line and anonymous orders."""
    m = staged_models(spark, data_dir)
    return analytics.monthly_active_customers(m.fact_sales_star, m.fact_sales)


def product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale, months on sale and status per product."""
    return analytics.product_lifecycle(staged_models(spark, data_dir).fact_sales_star)


# ------------------------------------------------------------------ ingestion


def load_workbooks(spark: SparkSession, data_dir: str, store: TableStore) -> int:
    """Parse incoming workbooks, replace the raw table ``sales`` and report the rows loaded.

    Rejected workbooks and their reasons replace the table ``sales_rejected`` with it.
    """
    lines, rejected = parse_workbooks(read_table(spark, data_dir, "sheet_headers"), read_table(spark, data_dir, "sheet_rows"))
    store.commit({"sales": store.write(lines, "sales"), "sales_rejected": store.write(rejected, "sales_rejected")})
    return store.read("sales").count()


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming workbooks into the raw sales table, and return its rows."""
    store = TableStore(spark, job_folder(spark, "workbook_ingest"))
    rows = load_workbooks(spark, data_dir, store)
    logger.info("%d rows loaded from workbooks", rows)
    return store.read("sales")


def workbook_to_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: incoming workbooks -> raw table -> star fact -> daily KPI table.

    Each stage is written to a fresh folder under the shared root and the
    next stage reads the stored table.
    """
    wh = Warehouse(spark, job_folder(spark, "workbook_pipeline", fresh=True), register_catalog=False)
    load_workbooks(spark, data_dir, wh.store)
    raw = wh.store.read("sales")
    star = wh.materialize_table(build_fact_sales_star(stage_lines(raw)), "marts", "fact_sales_star")
    return wh.materialize_table(build_kpi_daily(star), "reporting", "kpi_daily")


def export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = parse_export_lines(read_table(spark, data_dir, "export_text"))
    return rows


def load_exports(export_text: DataFrame, store: TableStore) -> DataFrame:
    """Strictly load lines of CSV exports into the table ``staging_sales``, replacing it.

    Rejected files and their first bad line replace ``staging_sales_rejected`` with it.
    """
    rows, rejected = parse_export_lines(export_text)
    store.commit({"staging_sales": store.write(rows, "staging_sales"), "staging_sales_rejected": store.write(rejected, "staging_sales_rejected")})
    return store.read("staging_sales")


def export_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into the staging table, and return its rows: those of accepted files."""
    return load_exports(read_table(spark, data_dir, "export_text"), TableStore(spark, job_folder(spark, "export_csv_load")))


def sales_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sales lines as one CSV file, load it strictly into the staging table and return its rows.

    Lines whose price doesn't fit the format are left out, and stored as ``left_out``.
    """
    folder = job_folder(spark, "sales_csv_export", fresh=True)
    lines = stage_lines(current_raw_lines(landed_lines(spark, data_dir)), keep=ROW_KEY)
    directory = exports.export_customer_directory(export_rows(spark, data_dir))
    store = TableStore(spark, job_folder(spark, "sales_csv_staging"))
    found = exports.sales_export(lines, directory, read_table(spark, data_dir, "country_names"))
    written = store.write(found, "exported")
    found = store.written(written)
    fits = F.coalesce(F.abs("unit_price") < 100_000_000, F.lit(True))
    left_out = {"left_out": store.write(found.where(~fits), "left_out")}
    path = write_export_file(found.where(fits), [F.asc(c) for c in ROW_KEY], f"{folder}/file")
    rows = load_exports(read_export_files(spark, path, f"{folder}/lines"), store)
    store.commit(left_out)
    return rows.drop("file_name")


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice totals of the workbook lines against the CSV exports."""
    return exports.reconcile_sources(sales_models(spark, data_dir).stg_sales, export_rows(spark, data_dir))


def export_customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest name, city and countries per customer from the exports."""
    return exports.export_customer_directory(export_rows(spark, data_dir))


def export_flag_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export flags checked against invoice prefix and quantity sign."""
    return exports.export_flag_consistency(export_rows(spark, data_dir))


# ------------------------------------------------------------------ the landed-line stream


def run_landed_stream(spark: SparkSession, data_dir: str, results: tuple[str, ...] = ()) -> landed_stream.LandedStream:
    """Land all loads in two waves, in load order, and let the stream take up each wave from its checkpoint."""
    landed = landed_lines(spark, data_dir).select(*LANDED_COLUMNS)
    folder = job_folder(spark, "landed_stream", fresh=True)
    stream = landed_stream.LandedStream(spark, f"{folder}/landing", f"{folder}/stream", results)
    after = None
    for until in [*load_cutoffs(landed, (0.5,)), None]:
        wave = landed if after is None else landed.where(F.col("loaded_at") > moment(after))
        wave = wave if until is None else wave.where(F.col("loaded_at") <= moment(until))
        wave.write.mode("append").parquet(stream.landing_dir)
        stream.start().awaitTermination()
        after = until
    return stream


def late_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that arrive after the stream watermark passed their invoice time."""
    return run_landed_stream(spark, data_dir).quarantined()


def streaming_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, units and revenue, updated with every micro-batch."""
    return run_landed_stream(spark, data_dir, ("daily_kpis",)).daily_table()


def streaming_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-invoice totals; invoices that the watermark has passed leave the stream's state."""
    return run_landed_stream(spark, data_dir, ("invoice_totals",)).invoice_table()


def streaming_hourly_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue per country of the landed-line stream."""
    return run_landed_stream(spark, data_dir, ("hourly_revenue",)).hourly_table()


def streaming_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first valid purchase in stream arrival order."""
    return run_landed_stream(spark, data_dir, ("first_purchases",)).first_purchase_table()


# ------------------------------------------------------------------ incremental, restartable jobs


def load_cutoffs(landed: DataFrame, fractions=(0.33, 0.66)) -> list:
    """Load times splitting the loads into successive runs (approximate quantiles of loaded_at)."""
    loads = landed.select("loaded_at").distinct()
    row = loads.agg(F.percentile_approx("loaded_at", list(fractions), 1000).alias("q")).first()
    return list(row["q"] or [])


def raw_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed loads into the current raw table run by run, then rerun once (a no-op)."""
    landed = landed_lines(spark, data_dir)
    merge = incremental.RawSalesMerge(spark, job_folder(spark, "raw_sales_merge", fresh=True))
    for cutoff in [*load_cutoffs(landed), None, None]:
        merge.run(landed, until=cutoff)
    return merge.current()


def kpi_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily KPI table current over successive runs, recomputing touched days only."""
    landed = landed_lines(spark, data_dir)
    job = incremental.IncrementalDailyKpis(spark, job_folder(spark, "kpi_daily_incremental", fresh=True))
    for cutoff in [*load_cutoffs(landed), None, None]:
        job.run(landed, until=cutoff)
    table = job.table()
    # Without any load there is no stored table yet.
    return build_kpi_daily(build_fact_sales_star(stage_lines(job.raw.current()))) if table is None else table


def customer_country_history_merge(
    spark: SparkSession, data_dir: str, loaded_after: dt.datetime = dt.datetime(2023, 7, 1)
) -> DataFrame:
    """Merge the lines loaded after a time into the stored customer country history."""
    stored = StoredCountryHistory(spark, job_folder(spark, "country_history", fresh=True))
    stored.replace(read_table(spark, data_dir, "country_history"))
    landed = landed_lines(spark, data_dir).where(F.col("loaded_at") > moment(loaded_after))
    stored.merge(stage_lines(current_raw_lines(landed, HISTORY_COLUMNS)))
    return stored.current().withColumn("is_current", F.col("valid_to").isNull())


def fact_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star fact partitioned by sales month; report lines and amount per month written."""
    path = job_folder(spark, "fact_month_partitions", fresh=True)
    return incremental.write_month_partitions(sales_models(spark, data_dir).fact_sales_star, path)


# ------------------------------------------------------------------ margins


def category_margin_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost and gross margin per product category and month."""
    star = sales_models(spark, data_dir).fact_sales_star
    return margins.category_margin_monthly(star, read_table(spark, data_dir, "product_costs"))


# ------------------------------------------------------------------ customer data


def customer_data_retention(spark: SparkSession, data_dir: str, before: dt.datetime = dt.datetime(2022, 1, 1)) -> DataFrame:
    """Anonymise customers whose last sale lies before a time in all stored tables, and rebuild the warehouse."""
    folder = job_folder(spark, "retention", fresh=True)
    store = TableStore(spark, f"{folder}/tables")
    store.commit({name: store.write(read_table(spark, data_dir, name), name) for name in retention.TABLES if name != "staging_sales"})
    load_exports(read_table(spark, data_dir, "export_text"), store)
    report = retention.apply_retention(store, before)
    Warehouse(spark, f"{folder}/warehouse", register_catalog=False).refresh(SalesModels.from_landed(store.read("retail_lines")))
    return report


# ------------------------------------------------------------------ restatements


def month_close_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's orders, units and revenue changed from one month-end closing to the next."""
    return restatements.month_close_restatements(landed_lines(spark, data_dir))


# ------------------------------------------------------------------ baskets and heavy hitters


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets, stored once: mining counts them and then passes over them several times."""
    m = staged_models(spark, data_dir, descriptions=True)
    folder = job_folder(spark, "baskets", fresh=True)
    baskets.baskets(m.fact_sales_star, m.dim_products).write.parquet(folder)
    return spark.read.parquet(folder)


def basket_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought together in at least 0.1% of baskets (and at least two)."""
    return baskets.basket_pair_counts(_baskets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets in at least 1% of baskets."""
    return baskets.frequent_itemsets(_baskets(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules between frequent product sets with confidence >= 0.3."""
    return baskets.association_rules(_baskets(spark, data_dir))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of products linked by frequent co-purchase."""
    return baskets.product_affinity_groups(basket_pair_counts(spark, data_dir))


def follow_on_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that at least 1% of customers buy on a day after their first purchase of another."""
    m = staged_models(spark, data_dir, descriptions=True)
    return follow_on.follow_on_purchases(m.fact_sales_star, m.dim_products, job_folder(spark, "follow_on", fresh=True))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least 0.5% of valid sales lines, counted in bounded memory."""
    lines = sales_models(spark, data_dir).valid_sales.select("stock_code")
    found = heavy_hitters(lines, "stock_code", report_share=0.005, exclude_below=0.004, accuracy=0.001)
    return found.select(
        F.col("item").alias("stock_code"), F.col("est").alias("est_lines"), (F.col("est") / F.col("total")).alias("share")
    )


# ------------------------------------------------------------------ predictive analytics


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of no valid purchase in the 90 days after the cutoff, per customer."""
    return predictive.churn_scores(staged_models(spark, data_dir).fact_sales_star)


def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segments from k-means on recency, frequency and monetary value."""
    m = staged_models(spark, data_dir)
    return predictive.customer_segments(m.kpi_customer, m.fact_sales_star)


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product for each of the next four weeks."""
    return predictive.weekly_demand_forecast(staged_models(spark, data_dir).fact_sales_star)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted revenue per customer over the next twelve months."""
    return predictive.lifetime_value(staged_models(spark, data_dir).fact_sales_star)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommended products per customer from purchase history."""
    m = staged_models(spark, data_dir, descriptions=True)
    return predictive.product_recommendations(m.fact_sales_star, m.dim_products)
