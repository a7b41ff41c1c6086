"""Jobs over tables without rows return tables without rows, or zero counts."""

from __future__ import annotations

import os

import pytest

from support import TABLES, data_dir
from tillroll import jobs

JOBS = [
    "streaming_invoice_totals", "kpi_daily_incremental", "churn_prediction", "customer_segments_kmeans", "customer_lifetime_value",
    "product_recommendations", "weekly_demand_forecast", "follow_on_purchases", "month_close_restatements", "customer_country_history",
    "workbook_ingest", "sales_csv_export",
]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in TABLES:
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet")).limit(0).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_nothing_in_nothing_out(spark, empty_folder, name):
    found = getattr(jobs, name)(spark, empty_folder)
    assert found.columns and found.count() == 0


def test_reports_without_lines(spark, empty_folder):
    assert jobs.measures_total(spark, empty_folder).first()["orders"] == 0
    assert {row["rows"] for row in jobs.raw_column_profile(spark, empty_folder).collect()} == {0}
    assert {row.failures for row in jobs.quality_report(spark, empty_folder).collect()} == {0, None}
