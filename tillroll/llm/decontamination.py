"""Benchmark decontamination by pigeonhole edit matching.

A benchmark item counts as leaked into a document when some passage of the document is at
most ``budget`` edits away from it; short items must stand there exactly, as whole words.  Cut the item into ``budget + 1`` pieces: however the
edits fall, one piece stays whole.  An Aho-Corasick automaton over the pieces of all items
finds exact piece hits in one pass over a document, and Myers' bit-parallel distance checks
the passage around each hit.  Case and the kind of white space don't matter.

The benchmark is the query set.  It is handled in blocks of bounded size, each of which
is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import schema_of


@dataclass(frozen=True)
class Matching:
    """What counts as a leak."""

    #: Edits allowed for each hundred characters of an item.
    edits_per_100: int = 8
    #: Shorter items count only where they stand as whole words and without any edit.
    least_chars: int = 30
    #: Benchmark characters in one block.
    block_chars: int = 8_000_000


def fold(text: str) -> str:
    """Lower case and plain spaces, with every character at its place."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for space in "\t\n\r\x0b\x0c\xa0":
        low = low.replace(space, " ")
    return low


def best_end(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """Least edit distance of the pattern to any passage, if within budget, and where the first such passage ends.

    Bit j of ``up`` (``down``) tells that the distance rises (falls) by one from pattern
    row j - 1 to row j, so one character of the text updates a whole column at once.
    """
    n = len(pattern)
    full, top = (1 << n) - 1, 1 << (n - 1)
    where: dict[str, int] = {}
    for k, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << k
    up, down, distance, best = full, 0, n, None
    for at, c in enumerate(text, 1):
        match = where.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up = down | (full & ~(diagonal | up))
        right_down = up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up = right_up << 1 & full
        right_down = right_down << 1 & full
        up = right_down | (full & ~(diagonal | right_up))
        down = right_up & diagonal
        if distance <= budget and (best is None or distance < best[0]):
            best = distance, at
    return best


class PassageFinder:
    """Finds near matches of a set of items in texts."""

    def __init__(self, items: Iterable[tuple[int, str]], matching: Matching = Matching()):
        self.items: list[tuple[int, str, int]] = []
        self._short: set[int] = set()
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            folded = fold(text)
            if not folded.strip():
                continue
            if len(folded.strip()) < matching.least_chars:
                folded = folded.strip()
                self._short.add(len(self.items))
            n = len(folded)
            budget = 0 if len(self.items) in self._short else n * matching.edits_per_100 // 100
            edges = [n * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(edges, edges[1:]):
                pieces.setdefault(folded[a:b], []).append((len(self.items), b))
            self.items.append((item_id, folded, budget))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, places)
        self._pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Item id, edits, start and end of the best passage for each item that the text holds."""
        if not self.items or not text:
            return []
        folded = fold(text)
        hits: dict[int, set[int]] = {}
        for end, places in self._pieces.iter(folded):
            for item, offset in places:
                hits.setdefault(item, set()).add(end + 1 - offset)
        out = []
        for item, starts in hits.items():
            item_id, pattern, budget = self.items[item]
            if item in self._short:
                end_of = ((at, at + len(pattern)) for at in sorted(starts))
                found = next(((a, b) for a, b in end_of if not any(map(str.isalnum, folded[a - 1 : a] + folded[b : b + 1]))), None)
                if found:
                    out.append((item_id, 0, *found))
                continue
            best = None
            for low, high in self._windows(sorted(starts), len(pattern), budget):
                low = max(0, low)
                found = best_end(pattern, folded[low:high], budget)
                if found and (best is None or found[0] < best[0]):
                    best = found[0], low + found[1]
                    if not found[0]:
                        break
            if best:
                edits, end = best
                back = best_end(pattern[::-1], folded[max(0, end - len(pattern) - budget) : end][::-1], edits)
                out.append((item_id, edits, end - back[1], end))
        return out

    @staticmethod
    def _windows(starts: list[int], length: int, budget: int) -> Iterator[tuple[int, int]]:
        """Stretches of text that hold every passage with a piece hit; those that overlap become one."""
        low, high = starts[0] - budget, starts[0] + length + budget
        for start in starts[1:]:
            if start - budget > high:
                yield low, high
                low = start - budget
            high = start + length + budget
        yield low, high


def _blocks(benchmark: DataFrame, matching: Matching, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks that fit a task."""
    items = benchmark.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")).dropna().distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-chars // matching.block_chars)
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k) if n > 1 else items
        yield [tuple(row) for row in block.orderBy("item_id", "text").collect()]


def leaked_passages(docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching(), id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Columns: ``doc_id``, ``item_id``, ``edits``, and ``start`` and ``end`` of the best passage
    in code points.  Documents without a leak have no row, NULL and empty texts hold none,
    repeated rows each give theirs, and an empty benchmark or table gives no rows.
    """
    schema = schema_of("doc_id long, item_id long, edits int, start long, end long")
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))

    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder(shared.value, matching)
            for batch in batches:
                rows = [(doc_id.as_py(), *hit) for doc_id, text in zip(batch.column(0), batch.column(1)) for hit in finder.find(text.as_py() or "")]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=arrow)

        return texts.mapInArrow(find, schema)

    arrow = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
    found = [search(block) for block in _blocks(benchmark, matching, item_col, text_col)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching(), text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item.

    NULL and empty texts hold none and stay, repeated rows share one fate, and an empty
    benchmark drops nothing.  Benchmark items without text are not looked for.
    """

    def without(docs: DataFrame, block: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder(shared.value, matching)
            for batch in batches:
                yield batch.filter(pa.array([not finder.find(text.as_py() or "") for text in batch.column(text_col)], pa.bool_()))

        return docs.mapInArrow(keep, docs.schema)

    return reduce(without, _blocks(benchmark, matching, item_col, "text"), docs)
