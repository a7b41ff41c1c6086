"""Physical-plan properties the jobs rely on for scale, and warehouse refresh behaviour."""

from __future__ import annotations

import re
from contextlib import contextmanager

import pytest

from support import data_dir
from tillroll import jobs
from tillroll.plans.analytics import merge_country_history
from tillroll.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@contextmanager
def _large_tables(spark):
    """Plan joins as for tables too large to be broadcast by their size."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_core_models_run_without_python(spark, folder):
    for name in ["stg_sales", "fact_sales_star", "dim_products", "dim_invoice", "kpi_daily", "sales_star", "measures_total"]:
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_daily_kpis_never_use_descriptions(spark, folder):
    optimized = _optimized(jobs.kpi_daily(spark, folder))
    used = [line for line in optimized.splitlines() if "Project" in line or "Aggregate" in line]
    assert used and not any("product_description" in line for line in used)


def test_latest_description_is_an_aggregate_not_a_window(spark, folder):
    optimized = _optimized(jobs.dim_products(spark, folder))
    assert "Window" not in optimized
    assert "Aggregate" in optimized


def test_star_view_needs_no_calendar_join(spark, folder):
    joins = [line for line in _optimized(jobs.sales_star(spark, folder)).splitlines() if "Join" in line]
    assert joins
    assert not any("sales_date" in line or "date_day" in line for line in joins)


def test_refresh_is_repeatable_and_partial(spark, folder, scratch):
    warehouse = Warehouse(spark, scratch, database_prefix="partial_")
    first = warehouse.refresh(jobs.sales_models(spark, folder))
    second = warehouse.refresh(jobs.sales_models(spark, folder))
    assert first == second
    assert [m for m, *_ in first][0] == "stg_sales"
    partial = warehouse.refresh(jobs.sales_models(spark, folder), only=["kpi_daily", "kpi_product"])
    assert [r[0] for r in partial] == ["kpi_daily", "kpi_product"]
    assert dict((r[0], r[3]) for r in partial) == {r[0]: r[3] for r in first if r[0] in ("kpi_daily", "kpi_product")}
    assert spark.table("partial_reporting.kpi_daily").count() == dict((r[0], r[3]) for r in first)["kpi_daily"]
    with pytest.raises(ValueError):
        warehouse.refresh(jobs.sales_models(spark, folder), only=["no_such_model"])


def test_named_models_refresh_in_a_new_session(spark, folder, scratch):
    counts = {r[0]: r[3] for r in Warehouse(spark, scratch, register_catalog=False).refresh(jobs.sales_models(spark, folder))}
    other = spark.newSession()
    again = Warehouse(other, scratch, register_catalog=False)
    for name in ("kpi_daily", "dim_products", "sales_star"):
        assert again.refresh(jobs.sales_models(other, folder), only=[name])[0][3] == counts[name]


def test_a_table_outside_the_warehouse_is_never_replaced(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS own_marts")
    spark.range(3).write.mode("overwrite").option("path", f"{scratch}/own").saveAsTable("own_marts.fact_sales")
    with pytest.raises(ValueError):
        Warehouse(spark, f"{scratch}/warehouse", database_prefix="own_").materialize_table(
            spark.range(1), "marts", "fact_sales"
        )
    assert spark.table("own_marts.fact_sales").count() == 3


def test_current_raw_deduplication_is_hash_based(spark, folder):
    plan = _plan(jobs.raw_sales_current(spark, folder))
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan


def test_multi_model_jobs_scan_the_landed_table_once(spark, folder):
    df = jobs.measures_by_country_month(spark, folder)
    landed_scans = [line for line in _plan(df).splitlines() if "Scan" in line and "retail_lines" in line]
    assert not landed_scans


def test_country_history_merge_joins_collapsed_lines(spark):
    lines = spark.createDataFrame(
        [(1, "2021-01-01", "France")] * 3 + [(1, "2021-01-02", "Spain"), (2, "2021-01-01", "Italy")],
        "customer_id bigint, invoice_ts string, country string",
    ).selectExpr("customer_id", "cast(invoice_ts as timestamp_ntz) invoice_ts", "country")
    stored = spark.createDataFrame(
        [], "customer_id bigint, version int, country string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, lines bigint"
    )
    with _large_tables(spark):
        merged = merge_country_history(stored, lines, lines.where("country = 'Spain'"))
        assert re.search(r"Join LeftSemi.*\n[ :|]*[:+]- Aggregate", _optimized(merged))
        assert sorted((r["customer_id"], r["version"], r["country"], r["lines"]) for r in merged.collect()) == [(1, 1, "France", 3), (1, 2, "Spain", 1)]
