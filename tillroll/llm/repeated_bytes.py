"""Removal of byte strings that stand earlier in the corpus, by sorted suffixes.

Sorting a suffix for every byte would move each byte a hundred times.  One suffix in about
forty is enough: those that start at an anchor, of which every 100-byte string holds one.
Spark samples splitters and range-partitions the suffixes, so each partition holds one stretch
of the suffix array.  Splitters cut by leading bytes and then by a hash of what follows, so the
many suffixes that begin with one common word spread over several partitions.  Suffixes sort
there in the same way, and each is compared with its neighbours.  Equal suffixes always share
a partition.  ``tillroll.llm.repeats`` has the search.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows
from tillroll.llm.repeats import find_anchors, removed_mask, texts_with_repeats

#: Bytes by which two suffixes must agree to be compared, at first and where that leaves doubt.
LEADING, LONGER = 32, 84
#: Share of the texts from which splitters are taken; it only affects how even the partitions are.
SAMPLED = 0.01


def _bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8)


def splitters(texts: DataFrame, length: int, n: int, share: float = SAMPLED) -> np.ndarray:
    """Places in the suffixes' order that cut a sample of them into ``n`` equal parts."""
    cuts = [k / n for k in range(1, n)]
    sample = find_anchors(texts.sample(share, 7), _bytes, length, LEADING, 1, np.empty(0, np.int64)).where("NOT known")
    place = sample.select((F.col("lead") * F.lit(2.0**32) + F.shiftrightunsigned("key", 32)).alias("place"))
    return np.unique(np.array(place.approxQuantile("place", cuts, 0.2 / n) if cuts else []).astype(np.int64))


def remove_repeated_bytes(docs: DataFrame, folder: str, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each text without bytes that a repeated string of ``length`` bytes covers.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` of
    the remaining bytes.  The first occurrence of a string stays (smallest id, then earliest
    place).  NULL and empty texts have no bytes.  Rows that share an id must be copies; each
    gets a row.  Rows without an id are compared with nothing.  ``folder`` is a new shared folder.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    suffixes = find_anchors(texts, _bytes, length, LEADING, n, splitters(texts, length, n))
    ordered = suffixes.repartitionById(n, F.col("part")).sortWithinPartitions("lead", "key", "span", "doc_id", "start")
    found = texts_with_repeats(texts, ordered, _bytes, length, (LONGER,), folder)

    def row(doc_id, text, starts, sizes) -> tuple:
        data = (text or "").encode()
        if not starts:
            return doc_id, len(data), 0, 0, hashlib.sha256(data).hexdigest()
        gone = removed_mask(starts, sizes, len(data))
        n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        return doc_id, len(data), len(data) - len(kept), n_spans, hashlib.sha256(kept).hexdigest()

    return map_rows(found, row, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
