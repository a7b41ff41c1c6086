"""Stored tables, published views, tested builds and refreshes from new loads only."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from support import data_dir
from tillroll import jobs
from tillroll.functions import moment
from tillroll.plans.incremental_warehouse import TABLES
from tillroll.plans.models import SalesModels
from tillroll.plans.warehouse import MODELS, Warehouse
from tillroll.streaming.landed_stream import LANDED_SCHEMA


def bag(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_views_are_read_from_the_catalog_and_follow_their_tables(spark, scratch):
    folder = data_dir("sf0.001")
    warehouse = Warehouse(spark, scratch, database_prefix="viewed_")
    counts = {row[0]: row[3] for row in warehouse.refresh(jobs.sales_models(spark, folder))}
    for spec in MODELS:
        if spec.kind == "view":
            view = spark.newSession().table(f"viewed_{spec.layer}.{spec.name}")
            assert bag(view) == bag(getattr(jobs, spec.name)(spark, folder)) and view.count() == counts[spec.name]
            assert view.dtypes == getattr(jobs, spec.name)(spark, folder).dtypes
    models = jobs.sales_models(spark, folder)
    warehouse.refresh(SalesModels(models.raw_current.where("customer_id IS NULL")))
    assert spark.newSession().table("viewed_reporting.sales_star").count() == 0
    # A catalog that knows nothing of the warehouse learns it from the folder.
    other = Warehouse(spark.newSession(), scratch, database_prefix="attached_")
    other.attach()
    assert other.spark.table("attached_staging.stg_sales").count() == spark.newSession().table("viewed_staging.stg_sales").count() > 0


def test_published_views_over_all_landed_rows(spark):
    folder = data_dir("sf0.001")
    found = {row.view_name: tuple(row)[1:] for row in jobs.warehouse_views(spark, folder).collect()}
    landed = jobs.landed_lines(spark, folder)
    early = SalesModels.from_landed(landed.where(F.col("loaded_at") <= moment(dt.datetime(2023, 7, 1))))
    full = SalesModels.from_landed(landed)
    lines, star = ((early.model(name).count(), full.model(name).count()) for name in ("stg_sales", "sales_star"))
    assert found == {"stg_sales": (*lines, lines[1]), "sales_star": (star[0], *star)}


def test_models_behind_a_failed_test_keep_their_stored_version(spark, scratch):
    models = jobs.sales_models(spark, data_dir("sf0.001"))
    keyed = models.raw_current.where("trim(stock_code) != ''")
    warehouse = Warehouse(spark, scratch, register_catalog=False)
    first = {row[0]: row[1:] for row in warehouse.tested_build(SalesModels(keyed.limit(500)))}
    assert {row[0] for row in first.values()} == {"built"}
    assert first["dim_invoice"][2:] == (4, 1)  # its customer_id doesn't exist; nothing reads both tables of that test
    before = {name: bag(warehouse.stored(name)) for name in ("kpi_product", "sales_star")}
    # A blank code has no product, so facts and products disagree.
    second = {row[0]: row[1:] for row in warehouse.tested_build(SalesModels(keyed.limit(900).withColumn("stock_code", F.expr("IF(row_no % 2 = 0, ' ', stock_code)"))))}
    assert {name for name, row in second.items() if row[0] == "skipped"} == {"kpi_product", "sales_star"}
    assert second["kpi_product"] == ("skipped", None, None, None)
    assert bag(warehouse.stored("kpi_product")) == before["kpi_product"] and warehouse.stored("fact_sales").count() == 900


@pytest.fixture()
def few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _landed(spark):
    """Made-up loads: a reload that changes, drops and keeps lines, repeated writes, missing keys and a new file."""
    rows = []

    def load(file, day, *lines):
        for k, (invoice, code, text, quantity, date, customer, country) in enumerate(lines, 2):
            when = date and dt.datetime.fromisoformat(date)
            rows.append((file, "Lines", k, dt.datetime(2023, 1, day), invoice, code, text, quantity, when, Decimal("1.5"), customer, country))

    mug, cup = ("1", "a ", "Mug", 2, "2022-05-01", 7, "UK"), ("1", "B", "Cup", 1, "2022-05-01", 7, "UK")
    load("one", 1, mug, mug, cup, (None, "B", "x", 1, "2022-05-01", 7, "UK"), ("2", "", "?", 5, "2022-05-09", 8, " "))
    load("two", 1, ("C3", "A", "Mug", -1, "2022-05-04", 7, "Zambia"), ("4", "C", "Jar", 1, None, None, None), ("5", "D", "Pot", 4, "2022-06-01", 9, "UK"))
    load("two", 2, ("C3", "A", "damaged", -1, "2022-05-05", 7, "France"), ("4", "C", "Jar", 1, None, None, None))
    load("three", 2, mug, ("6", "A", None, None, "2022-05-02", 10, "UK"))
    rows.append(rows[0])
    return spark.createDataFrame(rows, LANDED_SCHEMA)
