"""Hand-worked expectations on a 14-line landed table.

The rows are made up for the test.  They cover upper-casing and trimming of
keys, duplicates, non-products, NULL prices and quantities, cancellations by
prefix and by sign, a lower-case 'c' prefix, blanks, anonymous lines, the
ISO week 53 around New Year, and lines dropped for a missing key.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll import jobs
from tillroll.sources.landed import LANDED_COLUMNS

LOADED = dt.datetime(2010, 1, 10, 9, 0)

# invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
GOLDEN = [
    ("1001", "a1", "Red Mug", 2, dt.datetime(2009, 12, 31, 10, 0), "2.50", 1, "France"),
    (" 1001 ", "B2", "Manual", 1, dt.datetime(2009, 12, 31, 10, 1), "10.00", 1, "France"),
    ("1002", " A1 ", "Red Mug XL", 4, dt.datetime(2010, 1, 3, 9, 0), "2.50", 2, "USA"),
    ("1002", " A1 ", "Red Mug XL", 4, dt.datetime(2010, 1, 3, 9, 0), "2.50", 2, "USA"),
    ("1002", "C3", "???", 3, dt.datetime(2010, 1, 3, 9, 0), None, 2, "United Kingdom"),
    ("C1003", "A1", None, -1, dt.datetime(2010, 1, 4, 8, 0), "2.50", 1, "Belgium"),
    ("1004", "D4", "wet/DAMAGED", -2, dt.datetime(2010, 1, 4, 9, 0), "1.00", 2, "USA"),
    ("C1005", "B2", " ", 1, dt.datetime(2010, 1, 4, 10, 0), "10.00", 3, " "),
    ("1006", "E5", "check mug", 5, dt.datetime(2010, 1, 5, 11, 0), "1.00", None, "Spain"),
    ("c1007", "E5", None, 1, dt.datetime(2010, 1, 4, 12, 0), "1.00", 1, "France"),
    ("1008", "A1", None, 0, dt.datetime(2010, 1, 4, 13, 0), "2.50", 1, "France"),
    ("1008", "A1", None, None, dt.datetime(2010, 1, 4, 13, 0), "2.50", 1, "France"),
    (None, "A1", "Dropped", 1, dt.datetime(2010, 1, 6, 8, 0), "1.00", 9, "Italy"),
    ("1009", None, "Dropped", 1, dt.datetime(2010, 1, 6, 8, 0), "1.00", 9, "Italy"),
]

SCHEMA = (
    "source_file string, sheet_name string, row_no bigint, loaded_at timestamp_ntz, invoice_no string, "
    "stock_code string, product_description string, quantity bigint, invoice_date timestamp_ntz, "
    "unit_price decimal(18,4), customer_id bigint, country string"
)


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    rows = [
        ("golden.xlsx", "Lines", i + 2, LOADED, inv, code, desc, qty, ts, Decimal(p) if p else None, cust, country)
        for i, (inv, code, desc, qty, ts, p, cust, country) in enumerate(GOLDEN)
    ]
    df = spark.createDataFrame(rows, SCHEMA).select(*LANDED_COLUMNS)
    df.write.mode("overwrite").parquet(str(folder / "retail_lines.parquet"))
    return str(folder)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_staging_keeps_twelve_lines(spark, golden_dir):
    assert jobs.stg_sales(spark, golden_dir).count() == 12
    assert jobs.fact_sales(spark, golden_dir).count() == 12


def test_star_flags(spark, golden_dir):
    star = jobs.fact_sales_star(spark, golden_dir).collect()
    assert len(star) == 11
    flags = sorted((r["invoice_no"], r["quantity"], r["is_cancelled"]) for r in star if r["is_cancelled"] is not False)
    assert flags == [("1004", -2, True), ("1008", None, None), ("C1003", -1, True), ("C1005", 1, True)]


def test_dimensions(spark, golden_dir):
    assert _rows(jobs.dim_customers(spark, golden_dir), "customer_id", "country") == [
        (1, "France"),
        (2, "United Kingdom"),
        (3, None),
    ]
    assert _rows(jobs.dim_products(spark, golden_dir), "stock_code", "product_description", "is_product") == [
        ("A1", "Red Mug XL", True),
        ("B2", "Non-product", False),
        ("C3", "Unknown", False),
        ("D4", "Non-product", False),
        ("E5", "check mug", True),
    ]
    invoices = {r["invoice_no"]: r for r in jobs.dim_invoice(spark, golden_dir).collect()}
    assert len(invoices) == 8
    assert sorted(k for k, r in invoices.items() if r["is_cancelled"]) == ["C1003", "C1005"]
    assert invoices["1001"]["invoice_ts"] == dt.datetime(2009, 12, 31, 10, 0)
    assert invoices["1002"]["country"] == "United Kingdom"


def test_calendar(spark, golden_dir):
    days = jobs.dim_date(spark, golden_dir).collect()
    assert [r["date_day"] for r in days] == [dt.date(2009, 12, 31) + dt.timedelta(days=i) for i in range(5)]
    assert [r["iso_week"] for r in days] == [53, 53, 53, 53, 1]
    assert [r["dow"] for r in days] == [4, 5, 6, 7, 1]
    assert [r["year"] for r in days] == [2009, 2010, 2010, 2010, 2010]


def test_kpis(spark, golden_dir):
    daily = _rows(jobs.kpi_daily(spark, golden_dir), "sales_date", "orders", "units", "revenue", "aov")
    assert daily == [
        (dt.date(2009, 12, 31), 1, 3, Decimal("15"), Decimal("15")),
        (dt.date(2010, 1, 3), 1, 11, Decimal("20"), Decimal("20")),
        (dt.date(2010, 1, 4), 1, 1, Decimal("1"), Decimal("1")),
    ]
    product = _rows(jobs.kpi_product(spark, golden_dir), "stock_code", "product_description", "orders", "units", "revenue", "aov")
    assert product == [
        ("A1", "Red Mug XL", 2, 10, Decimal("25"), Decimal("12.5")),
        ("B2", "Non-product", 1, 1, Decimal("10"), Decimal("10")),
        ("C3", "Unknown", 1, 3, None, None),
        ("E5", "check mug", 1, 1, Decimal("1"), Decimal("1")),
    ]
    customer = _rows(
        jobs.kpi_customer(spark, golden_dir),
        "customer_id", "first_purchase_date", "last_purchase_date", "orders", "units", "revenue", "aov",
    )
    assert customer == [
        (1, dt.date(2009, 12, 31), dt.date(2010, 1, 4), 2, 4, Decimal("16"), Decimal("8")),
        (2, dt.date(2010, 1, 3), dt.date(2010, 1, 3), 1, 11, Decimal("20"), Decimal("20")),
    ]


def test_star_view_takes_invoice_country(spark, golden_dir):
    view = jobs.sales_star(spark, golden_dir).collect()
    assert len(view) == 11
    assert {r["country"] for r in view if r["invoice_no"] == "1002"} == {"United Kingdom"}


def test_measures(spark, golden_dir):
    total = jobs.measures_total(spark, golden_dir).first()
    assert total["revenue"] == Decimal("41.5")
    assert (total["orders"], total["customers"], total["units"], total["products"]) == (7, 3, 13, 5)
    assert total["aov"] == pytest.approx(41.5 / 7)
    assert total["asp"] == pytest.approx(41.5 / 13)
    assert total["revenue_per_customer"] == pytest.approx(41.5 / 3)
    assert total["units_per_order"] == pytest.approx(13 / 7)
    assert total["cancellation_rate"] == pytest.approx(3 / 7)
    months = {r["year_month"]: r for r in jobs.measures_by_month(spark, golden_dir).collect()}
    assert months["2009-12"]["revenue"] == Decimal("15")
    assert months["2009-12"]["revenue_prev_month"] is None and months["2009-12"]["revenue_mom"] is None
    assert months["2010-01"]["revenue"] == Decimal("26.5")
    assert months["2010-01"]["revenue_prev_month"] == Decimal("15")
    assert months["2010-01"]["revenue_mom"] == pytest.approx(11.5 / 15)


def test_quality_and_control_totals(spark, golden_dir):
    report = jobs.quality_report(spark, golden_dir).collect()
    statuses = [r["status"] for r in report]
    assert len(report) == 23
    assert statuses.count("pass") == 22 and statuses.count("error") == 1
    error = [r for r in report if r["status"] == "error"][0]
    assert (error["table_name"], error["column_name"], error["failures"]) == ("dim_invoice", "customer_id", None)
    totals = jobs.control_totals(spark, golden_dir).first()
    assert (totals["raw_rows"], totals["star_amount"]) == (14, Decimal("41.5"))
