"""Removal of passages that stand earlier in the corpus: windows of consecutive words.

Blocks of ten words index the corpus, and every rolling window is held against them; hits
grow to the longest exact repeats.  Blocks at fixed places would make each of a text's
rolling ten-word runs travel to the index.  Instead a block stands where its hash is least
among its neighbours.  Equal windows then hold equal blocks, and a run that can't be a block
is dropped where it is read.  ``tillroll.llm.repeats`` has the search.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows
from tillroll.llm.repeats import by_key, find_anchors, removed_mask, texts_with_repeats
from tillroll.llm.words import word_hashes

#: Words in a block.
BLOCK = 10


def remove_repeated_passages(docs: DataFrame, folder: str, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each text without words that a repeated window of ``length`` words covers.

    Columns: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` of the kept words joined by
    single spaces.  The first occurrence of a window stays (smallest id, then earliest place).
    NULL and empty texts have no words.  Rows that share an id must be copies; each gets a
    row.  Rows without an id are compared with nothing.  ``folder`` is a new shared folder.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = texts_with_repeats(texts, by_key(find_anchors(texts, word_hashes, length, BLOCK)), word_hashes, length, (), folder)

    def row(doc_id, text, starts, sizes) -> tuple:
        words = (text or "").encode().split()
        gone = removed_mask(starts, sizes, len(words))
        kept = [word for word, out in zip(words, gone.tolist()) if not out] if starts else words
        return doc_id, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()

    return map_rows(found, row, "doc_id long, n_words long, n_removed long, kept_sha256 string")
