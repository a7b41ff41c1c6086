"""Lapsed customers lose their number and name everywhere; sales figures and everyone else stay."""

from __future__ import annotations

import datetime as dt
import os
from tillroll.plans import retention
from tillroll.session import job_folder, remove_job_folders

BEFORE = dt.datetime(2022, 6, 1)


def test_one_pass_counts_the_rows_of_lapsed_customers(spark):
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2023, 1, 1)
    rows = {
        "retail_lines": [(1, old), (1, old), (2, old), (3, None), (None, old), (None, None), (-4, old)],
        "branch_lines": [(2, new), (1, old)],
        "staging_sales": [],
        "country_history": [(1, None), (5, None), (5, None), (None, None)],
    }
    tables = {name: spark.createDataFrame(found, "customer_id bigint, invoice_date timestamp_ntz") for name, found in rows.items()}
    activity = retention.customer_activity(tables, BEFORE)
    assert {row.customer_id: row.lapsed for row in activity.collect()} == {1: True, 2: False, 3: False, 5: True, -4: False, None: False}
    report = {tuple(row) for row in retention.retention_report(activity, tables).collect()}
    assert report == {("retail_lines", 7, 2, 1), ("branch_lines", 2, 1, 1), ("staging_sales", 0, 0, 0), ("country_history", 4, 3, 2)}


def test_folders_of_single_runs_can_be_removed(spark):
    lasting, single = job_folder(spark, "lasting-test"), job_folder(spark, "single-test", fresh=True)
    for folder in (lasting, single):
        spark.range(1).write.mode("overwrite").parquet(folder)
    remove_job_folders(spark)
    assert os.path.exists(lasting) and not os.path.exists(single)
