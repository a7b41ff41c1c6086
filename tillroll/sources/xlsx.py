"""Workbook files (.xlsx) decoded on the executors into sheet headers and cell rows.

Spark has no spreadsheet reader, so files come in through the ``binaryFile``
source.  One task opens the zip container and takes the worksheets apart; they are
then dealt to other tasks, each of which streams a sheet's XML with ``iterparse``.
The sheets of one large workbook are therefore decoded side by side.
Only what invoice workbooks need is decoded: shared and inline strings,
numbers (kept as the text the file stores, so serial dates stay serial
numbers), booleans and cached formula results; missing cells are NULL.
The output has the shape of ``sheet_headers`` and ``sheet_rows``, which
``tillroll.sources.workbook.parse_workbooks`` then types and validates.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
CELL_REF = re.compile(r"([A-Z]+)(\d+)")
STRINGS = "xl/sharedStrings.xml"
ROWS_AT_A_TIME = 10_000
SHEETS_SCHEMA = "source_file string, sheet_name string, xml binary, strings binary"
DECODED_SCHEMA = "source_file string, sheet_name string, row_no bigint, is_header boolean, cells array<string>"


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text_of(element) -> str:
    """Concatenated text of an <si> or <is> element (plain or rich text runs)."""
    return "".join(t.text or "" for t in element.iter(f"{MAIN_NS}t"))


def _shared_strings(xml: bytes) -> list[str]:
    return [_text_of(si) for si in ET.fromstring(xml).iter(f"{MAIN_NS}si")] if xml else []


def _sheets(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, member path) in workbook order."""
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship")}
    out = []
    for sheet in workbook.iter(f"{MAIN_NS}sheet"):
        target = targets[sheet.get(f"{REL_NS}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), path))
    return out


def _cell_value(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        inline = cell.find(f"{MAIN_NS}is")
        return None if inline is None else _text_of(inline)
    value = cell.find(f"{MAIN_NS}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return value.text


def split_workbook(content: bytes):
    """Yield (sheet_name, sheet XML, shared strings XML) for every sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = book.read(STRINGS) if STRINGS in book.namelist() else b""
        for sheet_name, path in _sheets(book):
            yield sheet_name, book.read(path), strings


def decode_sheet(xml: bytes, strings: bytes):
    """Yield (row_no, cells) for every non-empty row of a sheet."""
    shared, row_no = _shared_strings(strings), 0
    for _, row in ET.iterparse(io.BytesIO(xml)):
        if row.tag != f"{MAIN_NS}row":
            continue
        values: dict[int, str | None] = {}
        for cell in row.iter(f"{MAIN_NS}c"):
            ref = CELL_REF.match(cell.get("r", ""))
            index = _column_index(ref.group(1)) if ref else len(values)
            values[index] = _cell_value(cell, shared)
        row_no = int(row.get("r") or row_no + 1)
        row.clear()
        if values:
            yield row_no, [values.get(i) for i in range(max(values) + 1)]


def decode_workbook(content: bytes):
    """Yield (sheet_name, row_no, cells) for every non-empty row of every sheet."""
    for sheet_name, xml, strings in split_workbook(content):
        for row_no, cells in decode_sheet(xml, strings):
            yield sheet_name, row_no, cells


def _split_batches(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            for sheet_name, xml, strings in split_workbook(content):
                sheet = posixpath.basename(path), sheet_name, zlib.compress(xml, 1), zlib.compress(strings, 1)
                yield pd.DataFrame([sheet], columns=["source_file", "sheet_name", "xml", "strings"])


def _decode_batches(batches):
    for pdf in batches:
        for name, sheet_name, xml, strings in pdf.itertuples(index=False):
            rows = decode_sheet(zlib.decompress(xml), zlib.decompress(strings))
            while some := list(itertools.islice(rows, ROWS_AT_A_TIME)):
                yield pd.DataFrame(
                    [(name, sheet_name, row_no, row_no == 1, cells) for row_no, cells in some],
                    columns=["source_file", "sheet_name", "row_no", "is_header", "cells"],
                )


def decode_files(files: DataFrame) -> DataFrame:
    """Cell rows of workbook files (``path``, ``content``), one sheet at a time in each task.

    Rows without a key are dealt in turn, so the sheets of one file go to different tasks.
    """
    n_tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.mapInPandas(_split_batches, SHEETS_SCHEMA).repartition(n_tasks).mapInPandas(_decode_batches, DECODED_SCHEMA)


def read_workbook_files(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """(sheet_headers, sheet_rows) of the .xlsx files at ``paths``.

    A missing path fails the read with Spark's error naming it.  Row 1 of
    each sheet is its header row; the other rows keep their sheet row number.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    # Both outputs come from one decode: it is checkpointed to the shared folder first.
    ensure_checkpoint_dir(spark)
    decoded = decode_files(files).checkpoint(eager=True)
    headers = decoded.where(F.col("is_header")).select(
        "source_file", "sheet_name", F.col("cells").alias("headers")
    )
    rows = decoded.where(~F.col("is_header")).select("source_file", "sheet_name", "row_no", "cells")
    return headers, rows
