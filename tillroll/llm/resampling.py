"""Draw documents that look like a target corpus, by importance resampling.

Each text is a bag of hashed word n-grams.  A bucket's gain is the log ratio of its share
in the target to its share in the corpus, and a document's weight is its mean gain.  Random
noise with a Gumbel distribution turns "take the greatest scores" into sampling without
replacement in proportion to the exponentiated weights.

Texts are taken apart by Arrow kernels, a column at a time: lower case, split, flatten,
dictionary.  An n-gram is a pair of dictionary indices (the n-gram one word shorter and the
word after it), so only distinct n-grams are ever hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tillroll.llm.batches import parts, schema_of
from tillroll.operators.ranking import running_total

#: What separates words after lower-casing: ASCII characters other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Resampling:
    """Features, and how many documents to draw."""

    #: Longest run of words that is a feature.
    max_words: int = 1
    buckets: int = 10_000
    #: Texts with fewer words are never drawn.
    least_words: int = 20
    #: Share of the other texts to draw.
    percent: int = 10
    seed: int = 2024


def grams(texts: pa.Array, settings: Resampling) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length: the text that each n-gram stands in (ascending), and its bucket."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), pattern=SEPARATORS)
    encoded = pc.list_flatten(lists).dictionary_encode()
    text_of = pc.list_parent_indices(lists).to_numpy()
    word = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
    if b"" in vocabulary:  # what a split leaves before the first separator and after the last
        found = word != vocabulary.index(b"")
        text_of, word = text_of[found], word[found]
    sums = np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))
    gram, gram_sums = word.astype(np.int64), sums
    yield text_of, gram_sums[gram] % settings.buckets
    for n in range(2, settings.max_words + 1):
        whole = text_of[n - 1 :] == text_of[: len(text_of) - n + 1]
        # ``gram`` has one entry for each place where a run of n - 1 words starts.
        pairs = gram[: len(whole)] * len(vocabulary) + word[n - 1 :]
        encoded = pa.array(pairs).dictionary_encode()
        before, last = np.divmod(encoded.dictionary.to_numpy(), max(1, len(vocabulary)))
        gram = encoded.indices.to_numpy().astype(np.int64)
        gram_sums = np.fromiter((zlib.crc32(b" " + vocabulary[w], int(gram_sums[b])) for b, w in zip(before, last)), np.int64, len(before))
        yield text_of[: len(whole)][whole], gram_sums[gram[whole]] % settings.buckets


def bucket_counts(texts: DataFrame, settings: Resampling, text_col: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall in each bucket.

    Each task sends one row for each bucket at most, and the result has ``settings.buckets`` numbers.
    """
    schema = schema_of("bucket int, n long")
    arrow = to_arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(settings.buckets, np.int64)
        for batch in batches:
            for part in parts(batch, 0):
                for _, bucket in grams(part.column(0), settings):
                    n += np.bincount(bucket, minlength=settings.buckets)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(n[at])], schema=arrow)

    counted = texts.select(F.col(text_col).alias("text")).mapInArrow(count, schema).groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(settings.buckets, np.int64)
    for bucket, n in counted.collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of target to corpus share for each bucket, in thousandths, with one added to every count."""
    size = len(corpus)
    in_corpus, in_target = int(corpus.sum()) + size, int(target.sum()) + size
    ratios = ((int(t) + 1) * in_corpus / ((int(s) + 1) * in_target) for s, t in zip(corpus, target))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, settings: Resampling = Resampling(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain, of every row.

    A text without words, NULL ones included, has weight 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gain)
    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType), *schema_of("n_words long, n_features long, weight long").fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, 1):
                n_words = None
                total, n_features = np.zeros((2, part.num_rows), np.int64)
                for text_of, bucket in grams(part.column(1), settings):
                    counts = np.bincount(text_of, minlength=part.num_rows)
                    n_words = counts if n_words is None else n_words
                    n_features += counts
                    if len(text_of):
                        first = np.flatnonzero(np.diff(text_of, prepend=-1))
                        total[text_of[first]] += np.add.reduceat(shared.value.take(bucket), first)
                weight = total // np.maximum(n_features, 1)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, (n_words, n_features, weight))], schema=arrow)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def resample(docs: DataFrame, target: DataFrame, folder: str, settings: Resampling = Resampling(), id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Score every document against the target texts, and rank the drawn ones.

    Columns: those of ``weigh``, ``score`` (weight plus noise that the seed and the id
    decide) and ``rank`` (1, 2, 3... by falling score, ties to the smaller id; NULL where not
    drawn).  Every row has its own noise and rank, repeated ones the same noise.  A NULL id
    draws as an empty one.  An empty table gives no rows; an empty target is one where all
    buckets are alike.  The weights are stored in ``folder``, on shared storage.
    """
    gain = gains(bucket_counts(docs, settings, text_col), bucket_counts(target, settings, target_col))
    weigh(docs, gain, settings, id_col, text_col).write.parquet(f"{folder}/weights")
    weights = docs.sparkSession.read.parquet(f"{folder}/weights")
    digest = F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    long_enough = F.col("n_words") >= settings.least_words
    scored = weights.select("*", (F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).alias("score"), long_enough.cast("long").alias("_open"))
    drawn = scored.agg(F.coalesce(F.sum("_open"), F.lit(0))).first()[0] * settings.percent // 100
    placed = running_total(scored, [F.desc("_open"), F.desc("score"), F.asc("doc_id")], "_open", "_place")
    rank = F.when((F.col("_open") == 1) & (F.col("_place") <= drawn), F.col("_place"))
    return placed.select(*weights.columns, "score", rank.alias("rank"))
