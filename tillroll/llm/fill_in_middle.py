"""Fill-in-the-middle training texts: move a span to the end of its text, and back.

Two cuts divide a text into prefix, middle and suffix.  A mark goes in front of each part,
and the parts trade places inside one byte buffer: a block rotation is three reversals, so no
second copy of the text is built.  The inverse rotation gives back the exact text.

Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and ``plain``
(the text as it was).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.llm.batches import parts, schema_of

#: Bytes swapped at a time while a span is reversed.
_BLOCK = 1 << 16
COLUMNS = "n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class Marks:
    """What stands in front of each part.  A text that holds any of them stays plain."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        inside = any(a in b for a, b in permutations(self.all, 2))
        joined = any(a[-k:] == b[:k] for a, b in product(self.all, repeat=2) for k in range(1, min(len(a), len(b))))
        if inside or joined or not all(self.all):
            raise ValueError(f"marks must not be empty or overlap: {self.all}")

    @property
    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


@dataclass(frozen=True)
class Arranging:
    """How many texts change and in which form; the seed and the document's id decide which."""

    seed: int = 1
    changed_percent: int = 90
    #: Of the changed texts, those whose suffix comes first.
    suffix_first_percent: int = 20
    marks: Marks = Marks()


def reverse(data: np.ndarray, start: int, end: int) -> None:
    """Reverse a span in place."""
    while end - start > 1:
        n = min((end - start) // 2, _BLOCK)
        left = data[start : start + n][::-1].copy()
        data[start : start + n] = data[end - n : end][::-1]
        data[end - n : end] = left
        start, end = start + n, end - n


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring spans ``start:cut`` and ``cut:end`` in place."""
    data = np.frombuffer(buffer, np.uint8)
    reverse(data, start, cut)
    reverse(data, cut, end)
    reverse(data, start, end)


def rearrange(text: str, low: int, high: int, form: str, marks: Marks = Marks()) -> str:
    """The text with its middle, the code points ``low:high``, at the end."""
    prefix, suffix, middle = (mark.encode() for mark in marks.all)
    buffer = bytearray(text.encode())
    first = len(text[:low].encode())
    second = first + len(text[low:high].encode())
    # From the back, so that the places still to come stay where they are.
    for at, mark in ((second, suffix), (first, middle), (0, prefix)):
        buffer[at:at] = mark
    first += len(prefix)
    second += len(prefix) + len(middle)
    rotate(buffer, 0 if form == "spm" else first, second, len(buffer))
    return buffer.decode()


def restore(output: str, form: str, marks: Marks = Marks()) -> str:
    """The text that ``rearrange`` was given."""
    if form == "plain":
        return output
    prefix, suffix, middle = (mark.encode() for mark in marks.all)
    buffer = bytearray(output.encode())
    start = 0 if form == "spm" else buffer.find(suffix)
    cut = buffer.find(prefix if form == "spm" else middle, start)
    rotate(buffer, start, cut, len(buffer))
    # Each mark is where it was inserted; the suffix's now leads the last ``cut - start`` bytes.
    second = len(buffer) - (cut - start)
    first = buffer.find(middle)
    for at, mark in ((second, suffix), (first, middle), (0, prefix)):
        del buffer[at : at + len(mark)]
    return buffer.decode()


def arrange(doc_id: object, text: str, settings: Arranging = Arranging()) -> tuple:
    """The values of ``COLUMNS`` for one document."""
    n = len(text)
    digest = hashlib.sha256(f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, change, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or change % 100 >= settings.changed_percent or any(mark in text for mark in settings.marks.all):
        return n, "plain", None, None, text
    low, high = sorted((one % (n + 1), two % (n + 1)))
    form = "spm" if order % 100 < settings.suffix_first_percent else "psm"
    return n, form, low, high - low, rearrange(text, low, high, form, settings.marks)


def fill_in_middle(docs: DataFrame, settings: Arranging = Arranging(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's text in its training form.

    Columns: ``doc_id``, ``n`` (code points of the text), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points; NULL where the form is plain) and ``output``.  NULL texts
    count as empty, and empty texts stay plain.  Repeated rows come out alike, a NULL id
    draws as an empty one, and an empty table gives no rows.
    """
    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType), *schema_of(COLUMNS).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, 1):
                made = [arrange(doc_id.as_py(), text.as_py() or "", settings) for doc_id, text in zip(*part.columns)]
                values = [pa.array(v, f.type) for v, f in zip(zip(*made), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), *values], schema=arrow)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def restored(output: Column | str, form: Column | str, marks: Marks = Marks()) -> Column:
    """The original text, from a training text and its form alone."""

    @F.arrow_udf(StringType())
    def undo(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([restore(o.as_py(), f.as_py(), marks) for o, f in zip(outputs, forms)], pa.string())

    return undo(output, form)
