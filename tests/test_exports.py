"""CSV exports as files and tables, and the reports over them, against plain Python."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest

from support import assert_same_rows, data_dir, duckdb_rows
from tillroll import jobs
from tillroll.plans.sql import reference_sql
from tillroll.session import job_folder

FOLDER = "odd"


@pytest.fixture()
def tiny_blocks(spark):
    """Files are read in parts of a few hundred bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "300b", "spark.sql.files.openCostInBytes": "1b"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_sales_come_back_from_their_csv_file(spark):
    rows = jobs.sales_csv_export(spark, data_dir(FOLDER)).drop("customer_name", "customer_city")
    columns, expected = duckdb_rows(reference_sql("sales_csv_export_lines"), data_dir(FOLDER))
    assert rows.columns == columns
    assert_same_rows(rows.collect(), expected, columns)


def test_export_reports(spark):
    folder = data_dir(FOLDER)
    rows = jobs.export_rows(spark, folder).collect()
    trimmed = lambda row: row.invoice_no and row.invoice_no.strip(" ")

    latest, counts = {}, Counter(row.customer_id for row in rows if row.customer_id is not None)
    for row in rows:
        key = (row.invoice_date is not None, row.invoice_date, row.file_name, row.line_no)
        if row.customer_id is not None and (row.customer_id not in latest or key > latest[row.customer_id][0]):
            latest[row.customer_id] = key, (row.customer_name, row.customer_city, row.country_original, row.country_fr, row.invoice_date)
    directory = {row.customer_id: tuple(row)[1:] for row in jobs.export_customer_directory(spark, folder).collect()}
    assert directory == {k: (*values, counts[k]) for k, (_, values) in latest.items()}

    flags = Counter()
    for row in rows:
        invoice = trimmed(row)
        cancelled = None if invoice is None else invoice.startswith("C")
        returned = None if invoice is None or row.quantity is None else row.quantity < 0 and not cancelled
        flags["is_cancellation", row.is_cancellation, cancelled] += 1
        flags["is_return", row.is_return, returned] += 1
    found = {(r.check, r.flag, r.derived): (r.rows, r.agrees) for r in jobs.export_flag_consistency(spark, folder).collect()}
    assert found == {key: (n, key[1] is not None and key[1] == key[2]) for key, n in flags.items()}

    def totals(lines):
        out = {}
        for invoice, amount in lines:
            n, total = out.get(invoice, (0, None))
            out[invoice] = n + 1, total if amount is None else (total or Decimal(0)) + amount
        return out

    times = lambda row: None if row.quantity is None or row.unit_price is None else row.quantity * row.unit_price
    raw = totals((row.invoice_no, row.line_amount) for row in jobs.stg_sales(spark, folder).collect())
    export = totals((trimmed(row), times(row)) for row in rows if row.invoice_no is not None)
    for row in jobs.reconcile_sources(spark, folder).collect():
        left, right = raw.pop(row.invoice_no, None), export.pop(row.invoice_no, None)
        assert (row.lines_raw, row.amount_raw, row.lines_export, row.amount_export) == (*(left or (0, None)), *(right or (0, None)))
        assert row.status == ("raw_only" if not right else "export_only" if not left else "match" if left == right else "differ")
    assert not raw and not export
