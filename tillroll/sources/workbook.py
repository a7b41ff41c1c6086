"""Incoming workbooks: pair cell text with sheet headers and type it into raw lines.

Workbooks arrive as two tables: one row of header cells per sheet, and one
row of cell text per sheet row.  Rows join their sheet's headers (a small,
per-sheet table), every output column picks its cell by the position of its
header, and cells are typed with JVM-side casts.  A workbook is rejected
whole when one of the eight required headers is absent from all of its
sheets or when any quantity is numeric but not integral.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Workbook header -> raw column name.
HEADER_MAP = {
    "Invoice": "invoice_no",
    "StockCode": "stock_code",
    "Description": "product_description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "unit_price",
    "Customer ID": "customer_id",
    "Country": "country",
}
RAW_COLUMNS = list(HEADER_MAP.values())
# Optional header that always has a column, also where no sheet carries it.
NOTE = "Note"
LINEAGE = ["source_file", "sheet_name", "row_no"]
# Cell text a spreadsheet reader treats as a missing value.
MISSING_TOKENS = ["NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A"]
# Day zero of spreadsheet serial dates.
SERIAL_DAY_ZERO = "1899-12-30 00:00:00"
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
NUMERIC_WORK_TYPE = "decimal(38,16)"


def _cell(header: str) -> Column:
    """The row's cell under ``header``, NULL when the sheet lacks it or it holds a missing token."""
    pos = F.array_position(F.col("headers"), F.lit(header))
    raw = F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))
    return F.when(raw.isNull() | (raw == "") | raw.isin(MISSING_TOKENS), F.lit(None)).otherwise(raw)


def _number(text: Column) -> Column:
    return text.try_cast(NUMERIC_WORK_TYPE)


def _integral(text: Column) -> Column:
    """Numeric text as bigint ('13085.0' -> 13085); non-numeric text gives NULL."""
    return _number(text).try_cast("bigint")


def _fractional(text: Column) -> Column:
    num = _number(text)
    return num.isNotNull() & (num != F.floor(num))


def _price(text: Column) -> Column:
    return F.round(_number(text), 4).try_cast("decimal(18,4)")


def _timestamp(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', or a serial day number since 1899-12-30 rounded to the second."""
    as_text = F.when(text.rlike(DATETIME_PATTERN), text.try_cast("timestamp_ntz"))
    day = _number(text)
    # Beyond these days (years 1 to 9999) a number is no date.
    seconds = F.when((day >= -693593) & (day < 2958466), F.round(day * F.lit(86400), 0).try_cast("bigint"))
    as_serial = F.timestamp_add("SECOND", seconds, F.lit(SERIAL_DAY_ZERO).cast("timestamp_ntz"))
    return F.when(text.rlike(DATETIME_PATTERN), as_text).otherwise(as_serial)


def other_headers(sheet_headers: DataFrame) -> list[str]:
    """Headers without a raw column of their own, ``Note`` first and the others by name.

    One name for each kind of column that any sheet has, so the list is short.  Blank
    header cells name nothing.
    """
    named = sheet_headers.select(F.explode("headers").alias("header")).where(F.trim("header") != "").distinct()
    return [NOTE, *sorted({row[0] for row in named.collect()} - {NOTE, *HEADER_MAP})]


def column_names(headers: Sequence[str]) -> dict[str, str]:
    """A column for each of these headers: its own name, numbered where another column differs in case only."""
    taken, names = {c.lower() for c in (*LINEAGE, *RAW_COLUMNS)}, {}
    for header in headers:
        name, k = header, 2
        while name.lower() in taken:
            name, k = f"{header} ({k})", k + 1
        taken.add(name.lower())
        names[header] = name
    return names


def parse_workbooks(sheet_headers: DataFrame, sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed raw lines of accepted workbooks, and the rejected workbooks with a reason.

    Returns ``(lines, rejected)``.  ``lines`` has source_file, sheet_name,
    row_no, the eight raw columns and one text column for every other header
    that a sheet carries; ``rejected`` has source_file and reason.
    """
    headers = sheet_headers.select("source_file", "sheet_name", "headers").dropDuplicates(
        ["source_file", "sheet_name"]
    )
    rows = sheet_rows.select("source_file", "sheet_name", "row_no", "cells")
    paired = rows.join(headers, ["source_file", "sheet_name"])
    cells = {name: _cell(header) for header, name in HEADER_MAP.items()}
    typed = paired.select(
        "source_file",
        "sheet_name",
        "row_no",
        cells["invoice_no"].alias("invoice_no"),
        cells["stock_code"].alias("stock_code"),
        cells["product_description"].alias("product_description"),
        _integral(cells["quantity"]).alias("quantity"),
        _timestamp(cells["invoice_date"]).alias("invoice_date"),
        _price(cells["unit_price"]).alias("unit_price"),
        _integral(cells["customer_id"]).alias("customer_id"),
        cells["country"].alias("country"),
        *[_cell(header).alias(name) for header, name in column_names(other_headers(sheet_headers)).items()],
        _fractional(cells["quantity"]).alias("_fractional"),
    )

    required = F.array(*[F.lit(h) for h in HEADER_MAP])
    present = headers.select("source_file", F.explode("headers").alias("header")).groupBy("source_file").agg(
        F.collect_set("header").alias("present")
    )
    names = F.create_map(*[x for h, n in HEADER_MAP.items() for x in (F.lit(h), F.lit(n))])
    missing = present.select(
        "source_file",
        F.array_sort(F.transform(F.array_except(required, F.col("present")), lambda h: names[h])).alias("missing"),
    )
    fractional = typed.groupBy("source_file").agg(F.bool_or("_fractional").alias("fractional"))
    reasons = missing.join(fractional, "source_file", "left").select(
        "source_file",
        F.concat_ws(
            "; ",
            F.when(F.size("missing") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing", ", "))),
            F.when(F.coalesce(F.col("fractional"), F.lit(False)), F.lit("fractional quantity")),
        ).alias("reason"),
    )
    rejected = reasons.where(F.col("reason") != "")
    lines = typed.join(rejected.select("source_file"), "source_file", "left_anti").drop("_fractional")
    return lines, rejected
