"""Frequent itemsets from one projected database per item, held as bitmaps.

Items are ranked by how many baskets hold them, the most frequent first.  An item's projected
database is the baskets that hold it, cut to the items ranked before it: one bit for each
basket and item.  Each frequent set is found once, in the database of its last-ranked item, by
joining bitmaps and counting bits.  A database takes about a byte for each basket at most,
as an item ranked r-th is in no more than one r-th of all item entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _supersets(found: list[int], held: np.ndarray, others: np.ndarray, least: int) -> Iterator[tuple[list[int], int]]:
    """Sets of ``found`` and some of ``others`` in ``least`` baskets or more; row i of ``held`` has a bit for each basket with others[i]."""
    counts = np.bitwise_count(held).sum(axis=1, dtype=np.int64)
    often = np.flatnonzero(counts >= least)
    held, others, counts = held[often], others[often], counts[often].tolist()
    for i, item in enumerate(others.tolist()):
        yield [*found, item], counts[i]
        if i:
            yield from _supersets([*found, item], held[:i] & held[i], others[:i], least)


def grow_itemsets(baskets: DataFrame, items: str, least: int) -> DataFrame:
    """(items, freq): every non-empty set of items that ``least`` baskets or more hold.

    ``items`` is an array column of distinct strings.  The items that are frequent by themselves
    go to every task; there are at most (average basket size / share of baskets asked for).
    """
    counts = baskets.select(F.explode(items).alias("item")).groupBy("item").count().where(F.col("count") >= least)
    ranked = [r["item"] for r in counts.orderBy(F.desc("count"), "item").collect()]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(ranked, pa.string())
        for batch in batches:
            lists = batch.column(0)
            ranks = pc.index_in(pc.list_flatten(lists), value_set=names)
            known = ranks.is_valid()
            holds = np.zeros((len(ranked), batch.num_rows), bool)
            holds[ranks.filter(known).to_numpy(), pc.list_parent_indices(lists).filter(known).to_numpy()] = True
            # Whole 8-byte words, so that bits can be counted a word at a time.
            for rank in np.flatnonzero(holds.any(axis=1)).tolist():
                held = holds[: rank + 1, holds[rank]]
                held = np.pad(held, ((0, 0), (0, -held.shape[1] % 64)))
                yield pa.RecordBatch.from_pydict({"last": pa.array([rank], pa.int32()), "held": [np.packbits(held, axis=1).tobytes()]})

    def grow(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = key[0].as_py()
        blocks = [np.frombuffer(held.as_buffer(), np.uint64).reshape(last + 1, -1) for batch in batches for held in batch.column("held")]
        held = np.hstack(blocks)
        alone = [([last], int(np.bitwise_count(held[last]).sum(dtype=np.int64)))]
        for sets in (iter(alone), _supersets([last], held[:last], np.arange(last), least)):
            while some := list(islice(sets, 10_000)):
                yield pa.RecordBatch.from_pydict({"items": [[ranked[i] for i in found] for found, _ in some], "freq": [n for _, n in some]})

    # A partition for each item: small databases can hold many sets, so their bytes don't tell the work.
    projected = baskets.select(items).mapInArrow(project, "last int, held binary").repartition(max(len(ranked), 1), "last")
    return projected.groupBy("last").applyInArrow(grow, "items array<string>, freq bigint")
