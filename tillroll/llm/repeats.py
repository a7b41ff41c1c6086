"""Exact repeats of fixed-length windows across a corpus.

A window is ``length`` consecutive symbols (bytes or words) of one text.  The window is a
repeat when the same symbols also start earlier: in a text with a smaller id, or earlier
in the same text.  Comparing every window of a corpus would move many times its size, so
the search looks at anchors:

1. Of the runs of ``gram`` symbols in a window, the one with the least hash is its anchor.
   Equal windows have equal anchors, and neighbouring windows mostly share theirs.  The
   windows of one anchor form a span of text.
2. Anchors are sorted so that equal ones meet.  Where the whole span is equal too, all
   but the first are repeats.  Anchors met once are done.
3. What remains are first spans whose anchor also stands in other surroundings: edges of
   copied passages.  They go through the same steps with longer anchors, which fewer
   windows share, and at last with anchors as long as a window.

Within an Arrow batch, copies are resolved before they are sent, so a passage that stands in
a large part of all texts arrives at most once for each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import schema_of
from tillroll.llm.words import BYTE_CODES, mix, powers, repeated

#: Windows of a long text that are looked at together.
PART = 1 << 20
_PLACE = np.uint64((1 << 28) - 1)

OCCURRENCES = "part int, lead int, key long, span long, doc_id long, start int, size int, known boolean"
_OCCURRENCE_TYPES = pa.schema(
    [("part", pa.int32()), ("lead", pa.int32()), ("key", pa.int64()), ("span", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("size", pa.int32()), ("known", pa.bool_())]
)
REPEATS = "doc_id long, start int, size int, later boolean"
_REPEAT_TYPES = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("size", pa.int32()), ("later", pa.bool_())])
_SORT = "key", "span", "doc_id", "start"


class Symbols:
    """A part of a text as numbers, with hashes of any of its runs."""

    def __init__(self, values: np.ndarray):
        if values.dtype == np.uint8:
            values = BYTE_CODES[values]
        up, self._down = powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        with np.errstate(over="ignore"):
            np.cumsum(values * up[:-1], out=self._sums[1:])

    def runs(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self._sums[stops] - self._sums[starts]) * self._down[starts] + (stops - starts).astype(np.uint64))


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def anchors(symbols: Symbols, starts: np.ndarray, sizes: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchors of the windows that lie in some stretches of a text.

    Returns place and hash of each anchor, and start and size of the span of its windows.
    """
    n = sizes - gram + 1
    begin = np.cumsum(n) - n
    at = np.repeat(starts - begin, n) + np.arange(n.sum())
    grams = symbols.runs(at, at + gram)
    least = least_of((grams & ~_PLACE) | np.arange(len(at), dtype=np.uint64), length - gram + 1) & _PLACE
    # Runs of two stretches side by side aren't windows.
    inside = np.ones(len(least), bool)
    if len(n) > 1 and length > gram:
        inside[(begin[1:, None] - np.arange(1, length - gram + 1)).ravel()] = False
    window = np.flatnonzero(inside)
    anchor = least[window].astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    last = np.concatenate((first[1:], [len(anchor)])) - 1
    begins = at[window[first]]
    return at[anchor[first]], grams[anchor[first]], begins, at[window[last]] - begins + length


def parts(values: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches of a text that together hold each of its windows once."""
    for start in range(0, len(values) - length + 1, PART):
        yield start, values[start : start + PART + length - 1]


class _Occurrences:
    """Collects the anchors of one batch of texts."""

    def __init__(self, length: int, gram: int, n_parts: int = 1, splitters: np.ndarray | None = None):
        self.length, self.gram, self.n_parts, self.splitters = length, gram, n_parts, splitters
        self.rows: list[tuple] = []

    def add(self, doc_id: int, offset: int, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        symbols = Symbols(values)
        place, key, start, size = anchors(symbols, starts, sizes, self.length, self.gram)
        with np.errstate(over="ignore"):
            span = mix(symbols.runs(start, start + size) + (place - start).astype(np.uint64))
        lead = leading_bytes(values, place) if self.splitters is not None else np.zeros(len(place), np.int32)
        self.rows.append((lead, key.view(np.int64), span.view(np.int64), np.full(len(place), doc_id, np.int64), start + offset, size))

    def batch(self) -> pa.RecordBatch:
        """All rows; those with an equal one before them in the batch are known repeats."""
        if not self.rows:
            return pa.RecordBatch.from_pylist([], schema=_OCCURRENCE_TYPES)
        lead, key, span, doc, start, size = (np.concatenate(c) for c in zip(*self.rows))
        known = np.zeros(len(key), bool)
        with np.errstate(over="ignore"):
            twice = np.flatnonzero(repeated(key + span * 3))
        twice = twice[np.lexsort((start[twice], doc[twice], span[twice], key[twice]))]
        here, before = twice[1:], twice[:-1]
        here = here[(key[here] == key[before]) & (span[here] == span[before]) & ((doc[here] != doc[before]) | (start[here] != start[before]))]
        known[here] = True
        part = np.zeros(len(key), np.int32) if self.splitters is None else np.searchsorted(self.splitters, place_in_order(lead, key), "right")
        # Known repeats have nothing left to meet: they travel by a key of their own.
        own = mix(doc[here].astype(np.uint64) ^ mix(start[here].astype(np.uint64)))
        key[here] = own.view(np.int64)
        part[here] = own % np.uint64(self.n_parts)
        columns = part, lead, key, span, doc, start, size, known
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(columns, _OCCURRENCE_TYPES)], schema=_OCCURRENCE_TYPES)


def leading_bytes(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The first four bytes at some places, as numbers in byte order."""
    four = values[places[:, None] + np.arange(4)].astype(np.int64) << np.array([24, 16, 8, 0])
    return (four.sum(axis=1) - (1 << 31)).astype(np.int32)


def place_in_order(lead: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where suffixes stand among all: by leading bytes, and by hash among those that share them."""
    return (lead.astype(np.int64) << 32) | (key.view(np.uint64) >> np.uint64(32)).astype(np.int64)


def find_anchors(docs: DataFrame, symbols_of: Callable[[bytes], np.ndarray], length: int, gram: int, n_parts: int = 1, splitters: np.ndarray | None = None) -> DataFrame:
    """Occurrences of all anchors of ``docs`` (``doc_id``, ``text``).

    With ``splitters``, texts are bytes, and ``part`` tells between which of these they stand
    in the order of ``place_in_order``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _Occurrences(length, gram, n_parts, splitters)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for offset, values in parts(symbols_of((text.as_py() or "").encode()), length):
                    found.add(doc_id, offset, values, np.zeros(1, np.int64), np.array([len(values)]))
            yield found.batch()

    return docs.where("doc_id IS NOT NULL").mapInArrow(run, OCCURRENCES)


def mark_repeats(ordered: DataFrame) -> DataFrame:
    """Occurrences that are repeats (``later``), and first ones whose anchor stands elsewhere too.

    ``ordered`` has equal keys in one partition, sorted by key, span, id and start.  Rows are
    read as a stream; only the last one and the first of its kind are carried along.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the first row of the last span: doc, start, size, and whether its key came before
        previous = None  # the last row: key, span, doc, start
        for batch in batches:
            if not len(batch):
                continue
            key, span, doc, start, size, known = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(2, 8))
            before = previous or (~key[0], 0, 0, 0)
            last_key, last_span, last_doc, last_start = (np.concatenate(([b], c[:-1])) for b, c in zip(before, (key, span, doc, start)))
            same_key = key == last_key
            same_span = same_key & (span == last_span)
            same_place = same_span & (doc == last_doc) & (start == last_start)
            opens = np.flatnonzero(~same_span)
            later = (same_span & ~same_place) | known
            rows = [(doc[later], start[later], size[later], np.ones(int(later.sum()), bool))]
            if len(opens):
                # A first row is an edge when its key stands before it or after the rows of its span.
                if held is not None and (held[3] or same_key[opens[0]]):
                    rows.append(([held[0]], [held[1]], [held[2]], [False]))
                followed = np.concatenate((same_key[opens[1:]], [False]))
                edge = opens[:-1][(same_key[opens] | followed)[:-1] & ~known[opens[:-1]]]
                rows.append((doc[edge], start[edge], size[edge], np.zeros(len(edge), bool)))
                k = opens[-1]
                held = None if known[k] else (doc[k], start[k], size[k], same_key[k])
            previous = key[-1], span[-1], doc[-1], start[-1]
            yield _marks(rows)
        if held is not None and held[3]:
            yield _marks([([held[0]], [held[1]], [held[2]], [False])])

    return ordered.mapInArrow(run, REPEATS)


def _marks(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*rows), _REPEAT_TYPES)], schema=_REPEAT_TYPES)


def _with_marks(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Each text with start and size of its marks; NULL where it has none.

    All uses join the same rows of ``docs``, so Spark moves the texts once.
    """
    grouped = marks.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    return docs.join(grouped.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "starts", "sizes")


def _look_again(docs: DataFrame, edges: DataFrame, symbols_of: Callable[[bytes], np.ndarray], length: int, gram: int) -> DataFrame:
    """Occurrences of longer anchors in the marked spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _Occurrences(length, gram)
            for doc_id, text, starts, sizes in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                if not starts.is_valid:
                    continue
                starts, at = np.unique(starts.values.to_numpy(), return_index=True)
                starts, sizes = starts.astype(np.int64), sizes.values.to_numpy()[at].astype(np.int64)
                for offset, values in parts(symbols_of(text.as_py().encode()), length):
                    here = (starts >= offset) & (starts < offset + PART)
                    if here.any():
                        found.add(doc_id, offset, values, starts[here] - offset, sizes[here])
            yield found.batch()

    return _with_marks(docs, edges).mapInArrow(run, OCCURRENCES)


def by_key(occurrences: DataFrame) -> DataFrame:
    """Occurrences with equal keys brought together and sorted."""
    return occurrences.repartition("key").sortWithinPartitions(*_SORT)


def texts_with_repeats(docs: DataFrame, ordered_anchors: DataFrame, symbols_of: Callable[[bytes], np.ndarray], length: int, grams: tuple[int, ...], folder: str) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``starts`` and ``sizes`` of all repeats in each text.

    ``grams`` are the longer anchors for what ``ordered_anchors`` leaves open.  The marks of
    the first anchors are stored in ``folder``, which must be new and shared.
    """
    mark_repeats(ordered_anchors).write.parquet(folder)
    marks = docs.sparkSession.read.parquet(folder)
    repeats = marks.where("later")
    for gram in (*grams, length):
        marks = mark_repeats(by_key(_look_again(docs, marks.where("NOT later"), symbols_of, length, gram)))
        repeats = repeats.unionAll(marks.where("later"))
    return _with_marks(docs, repeats)


def removed_mask(starts: list[int] | None, sizes: list[int] | None, size: int) -> np.ndarray:
    """Mask of the ``size`` symbols that any repeat covers."""
    steps = np.zeros(size + 1, np.int64)
    if starts:
        np.add.at(steps, np.array(starts), 1)
        np.add.at(steps, np.array(starts) + np.array(sizes), -1)
    return np.cumsum(steps[:-1]) > 0
