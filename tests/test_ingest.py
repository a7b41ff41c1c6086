"""Workbook and CSV export ingestion: edge cases on made-up inputs, and a reference tokenizer."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal
from pyspark.sql import functions as F
from tillroll.sources.jdbc import pinned_column_types
from tillroll.sources.workbook import _timestamp, parse_workbooks
from tillroll.sources.xlsx import decode_files, decode_workbook
FULL_HEADERS = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


def _reference_fields(line):
    """Plain-Python CSV tokenizer keeping quoted empty apart from unquoted empty."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j < n and line[j] != ",":
                return None
            i = j
        else:
            j = line.find(",", i)
            token = line[i:] if j < 0 else line[i:j]
            if '"' in token:
                return None
            fields.append(token if token else None)
            i = n if j < 0 else j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(None)
            return fields


def _workbooks(spark, sheets):
    headers = [(f, s, h) for (f, s), (h, _) in sheets.items()]
    rows = [(f, s, i + 2, cells) for (f, s), (_, body) in sheets.items() for i, cells in enumerate(body)]
    return (
        spark.createDataFrame(headers, "source_file string, sheet_name string, headers array<string>"),
        spark.createDataFrame(rows, "source_file string, sheet_name string, row_no bigint, cells array<string>"),
    )


def test_workbook_alignment_typing_and_rejection(spark):
    # Invented workbook cells.
    reordered = ["InvoiceDate", "Invoice", "Customer ID", "Country", "StockCode", "Description", "Price", "Quantity"]
    sheets = {
        ("a.xlsx", "Year sheet"): (
            FULL_HEADERS,
            [
                ["1", "X", "Mug", "6.0", "2021-01-02 03:04:05", "2.123456", "13085.0", "UK"],
                ["2", "Y", "NA", "abc", "44229.5", "N/A", "abc", ""],
            ],
        ),
        ("a.xlsx", "Year sheet (2)"): (reordered[:3] + reordered[4:] + ["Note"], [["44230", "3", "77", "Z", "Cup", "1", "2", "gift"]]),
        ("b.xlsx", "Year sheet"): (FULL_HEADERS[:-1], [["9", "X", "Mug", "1", "2021-01-02 03:04:05", "1", "1"]]),
        ("c.xlsx", "Year sheet"): (FULL_HEADERS, [["9", "X", "Mug", "1.5", "2021-01-02 03:04:05", "1", "1", "UK"]]),
        ("d.xlsx", "Year sheet"): (FULL_HEADERS[:-1], [["9", "X", "Mug", "1", "2021-01-02 03:04:05", "1", "1"]]),
        ("d.xlsx", "Year sheet (2)"): (FULL_HEADERS, [["8", "X", "Mug", "1", "2021-01-02 03:04:05", "1", "1", "FR"]]),
    }
    headers, rows = _workbooks(spark, sheets)
    lines, rejected = parse_workbooks(headers, rows)
    reasons = {r["source_file"]: r["reason"] for r in rejected.collect()}
    assert reasons == {"b.xlsx": "missing columns: country", "c.xlsx": "fractional quantity"}
    got = {(r["source_file"], r["sheet_name"], r["row_no"]): r for r in lines.collect()}
    assert set(f for f, _, _ in got) == {"a.xlsx", "d.xlsx"}
    first = got[("a.xlsx", "Year sheet", 2)]
    assert first["quantity"] == 6 and first["customer_id"] == 13085
    assert first["unit_price"] == Decimal("2.1235")
    assert first["invoice_date"] == dt.datetime(2021, 1, 2, 3, 4, 5)
    second = got[("a.xlsx", "Year sheet", 3)]
    assert second["product_description"] is None and second["quantity"] is None
    assert second["unit_price"] is None and second["customer_id"] is None and second["country"] is None
    assert second["invoice_date"] == dt.datetime(2021, 2, 2, 12, 0, 0)
    third = got[("a.xlsx", "Year sheet (2)", 2)]
    assert (third["invoice_no"], third["stock_code"], third["quantity"]) == ("3", "Z", 2)
    assert third["country"] is None and third["Note"] == "gift"
    assert third["invoice_date"] == dt.datetime(2021, 2, 3, 0, 0, 0)
    assert got[("d.xlsx", "Year sheet", 2)]["country"] is None


def _write_xlsx(path, sheets):
    """A minimal workbook file: shared strings for text, numbers stored as numbers."""
    import zipfile

    shared, index = [], {}

    def cell(ref, value):
        if value is None:
            return ""
        if isinstance(value, (int, float)):
            return f'<c r="{ref}"><v>{value}</v></c>'
        if value not in index:
            index[value] = len(shared)
            shared.append(value)
        return f'<c r="{ref}" t="s"><v>{index[value]}</v></c>'

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as book:
        sheet_tags, rels = [], []
        for i, (name, rows) in enumerate(sheets.items(), start=1):
            body = "".join(
                f'<row r="{r}">' + "".join(cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(values)) + "</row>"
                for r, values in enumerate(rows, start=1)
            )
            book.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
            sheet_tags.append(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="worksheet"/>')
        book.writestr("xl/workbook.xml", f"<workbook {ns} {rel_ns}><sheets>{''.join(sheet_tags)}</sheets></workbook>")
        book.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(rels)
            + "</Relationships>",
        )
        strings = "".join(f"<si><t>{s}</t></si>" for s in shared)
        book.writestr("xl/sharedStrings.xml", f"<sst {ns}>{strings}</sst>")


def test_xlsx_files_decode_into_typed_lines(spark, scratch):
    import os

    from tillroll.sources.xlsx import read_workbook_files

    # Invented workbook contents.
    _write_xlsx(
        os.path.join(scratch, "week1.xlsx"),
        {
            "Year sheet": [
                FULL_HEADERS,
                ["1001", "A1", "Mug", 6, 44229.5, 2.5, 13085, "UK"],
                ["C1002", "B2", None, -1, "2021-02-03 10:00:00", 1, None, "France"],
            ],
            "Year sheet (2)": [FULL_HEADERS[:2] + ["Quantity"], ["1003", "A1", 1.5]],
        },
    )
    _write_xlsx(os.path.join(scratch, "week2.xlsx"), {"Year sheet": [FULL_HEADERS, ["2001", "Z9", "Cup", 2, 44230, 1, 1, "UK"]]})
    headers, rows = read_workbook_files(spark, scratch)
    assert headers.count() == 3
    lines, rejected = parse_workbooks(headers, rows)
    assert {r["source_file"]: r["reason"] for r in rejected.collect()} == {"week1.xlsx": "fractional quantity"}
    got = lines.collect()
    assert len(got) == 1
    only = got[0]
    assert (only["source_file"], only["row_no"], only["invoice_no"], only["quantity"]) == ("week2.xlsx", 2, "2001", 2)
    assert only["invoice_date"] == dt.datetime(2021, 2, 3, 0, 0, 0)
    decoded = {(r["source_file"], r["sheet_name"], r["row_no"]): list(r["cells"]) for r in rows.collect()}
    assert decoded[("week1.xlsx", "Year sheet", 3)] == ["C1002", "B2", None, "-1", "2021-02-03 10:00:00", "1", None, "France"]


def test_sheets_of_one_workbook_are_decoded_by_different_tasks(spark, scratch):
    # Invented workbook contents.
    sheets = {f"Year sheet ({k})": [FULL_HEADERS, [str(k), "A1", "Mug", 1, 44230, 1, 1, "UK"]] for k in range(4)}
    _write_xlsx(f"{scratch}/week.xlsx", sheets)
    rows = decode_files(spark.read.format("binaryFile").load(scratch).select("path", "content"))
    tasks = rows.select("sheet_name", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == len({r["task"] for r in tasks}) == 4


def test_published_column_types_are_types_that_spark_parses(spark):
    table = spark.createDataFrame([], "day date, name string, amount decimal(38,8), n bigint")
    types = pinned_column_types(table)
    assert [f.name for f in spark.createDataFrame([], types).schema] == ["day", "amount", "n"]


def test_number_beyond_the_calendar_is_no_date(spark):
    cells = spark.createDataFrame([("20210102030405",), ("-1e12",), ("44198.5",)], "t string")
    found = [r[0] for r in cells.select(_timestamp(F.col("t"))).collect()]
    assert found == [None, None, dt.datetime(2021, 1, 2, 12)]


def test_sheet_rows_without_references_are_counted():
    content = io.BytesIO()
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(content, "w") as book:
        book.writestr(
            "xl/workbook.xml",
            f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="r1"/></sheets></workbook>',
        )
        book.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="r1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        rows = "".join(f"<row><c><v>{i}</v></c></row>" for i in (7, 8))
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {main}><sheetData>{rows}</sheetData></worksheet>")
    assert list(decode_workbook(content.getvalue())) == [("S", 1, ["7"]), ("S", 2, ["8"])]


def test_lines_of_one_large_file_are_spread_over_tasks(spark, monkeypatch):
    """Made-up lines: one workbook of 20,000 rows, each written twice."""
    from tillroll.sources import landed
    from tillroll.sources.landed import BUSINESS_COLUMNS, current_raw_lines

    monkeypatch.setattr(landed, "LINES_PER_TASK", 5_000)
    rows = spark.range(20_000).selectExpr("'one.xlsx' source_file", "'Lines' sheet_name", "id row_no", "timestamp'2023-01-02' loaded_at", *[f"1 {c}" for c in BUSINESS_COLUMNS])
    current = current_raw_lines(rows.unionByName(rows))
    held = [r["count"] for r in current.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(held) == 20_000
    assert max(held) < 15_000


def test_number_of_tasks_stays_where_lines_are_not_sorted_in_memory(spark):
    from tillroll.sources.landed import LINES_PER_TASK, MOST_TASKS, tasks_for

    assert tasks_for(spark, 50 * LINES_PER_TASK) == 51
    assert tasks_for(spark, 540 * LINES_PER_TASK) == MOST_TASKS
    assert tasks_for(spark, 8000 * LINES_PER_TASK) == 2000


def test_invoice_gaps_are_counted_in_many_tasks(spark, scratch, monkeypatch):
    """Made-up lines: 4,000 invoices of two days and one customer, one invoice of 2,000 customers without days."""
    from tillroll import jobs
    from tillroll.sources import landed

    monkeypatch.setattr(landed, "LINES_PER_TASK", 500)
    columns = ["'Lines' sheet_name", "id row_no", "timestamp'2023-02-01' loaded_at", "'A' stock_code", "'x' product_description", "1L quantity", "1.5BD unit_price", "'Spain' country"]
    two_days = spark.range(8_000).selectExpr("concat(id % 2, '.xlsx') source_file", *columns, "string(id div 2) invoice_no", "timestamp'2023-01-02' + make_dt_interval(int(id % 2)) invoice_date", "if(id % 2 = 0, 7L, null) customer_id")
    merged = spark.range(2_000).selectExpr("'branch.xlsx' source_file", *columns, "' M ' invoice_no", "timestamp(null) invoice_date", "id customer_id")
    two_days.unionByName(two_days).write.parquet(f"{scratch}/retail_lines.parquet")
    merged.write.parquet(f"{scratch}/branch_lines.parquet")
    gaps = jobs.invoice_line_gaps(spark, scratch)
    held = [r["count"] for r in gaps.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(held) == 4_001
    assert max(held) < 1_000
    figures = {tuple(r) for r in gaps.drop("invoice_no", "first_day", "last_day").distinct().collect()}
    assert figures == {(2, 1, 2, 2), (0, 2_000, 2_000, 1)}
