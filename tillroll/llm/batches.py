"""Run a function over the texts of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def schema_of(ddl: str) -> StructType:
    """The schema that a DDL string describes."""
    return _parse_datatype_string(ddl)


def map_texts(docs: DataFrame, row_of: Callable[[], Callable[[str], tuple]], columns: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One output row for each input row: its id and what the function makes of its text.

    ``row_of`` is called once for each task and returns the function, so what that
    needs (a vocabulary, an automaton) is loaded on the executor.  NULL texts count as
    empty.  Only the two named columns are read.
    """
    schema = StructType([docs.schema[id_col]]).jsonValue()
    schema = StructType.fromJson(schema)
    schema.fields[0].name = "doc_id"
    schema = StructType([*schema.fields, *schema_of(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = row_of()
        for batch in batches:
            made = [make(text or "") for text in _texts(batch.column(1))]
            values = zip(*made) if made else [[] for _ in schema.fields[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v, f.type) for v, f in zip(values, list(arrow)[1:]))], schema=arrow)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col)).mapInArrow(run, schema)


def _texts(column: pa.Array) -> Iterator[str | None]:
    """Texts one at a time, so that a batch is not held twice."""
    return (value.as_py() for value in column)


def map_rows(rows: DataFrame, row_of: Callable[..., tuple], columns: str) -> DataFrame:
    """One output row for each input row, made from all its values."""
    schema = schema_of(columns)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [row_of(*(value.as_py() for value in row)) for row in zip(*batch.columns)]
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*made), arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def parts(batch: pa.RecordBatch, text_at: int, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``size`` bytes of text each; a longer text is one slice."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)
