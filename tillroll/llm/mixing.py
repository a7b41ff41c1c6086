"""Mix sources to target weights without repeating any text too often.

Every source asks for its weight's share of the words.  One that would need more than the
allowed number of epochs is held at that number, and what it can't take goes to the others
by their weights, until no source is above.  A source then gives whole repetitions of all
its documents and one more copy of some of them, drawn in a seeded order; the last of these
copies may be cut, so that a source meets its target to the word.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.operators.ranking import running_total

#: Sources whose table may be sent to all tasks; with more of them, both sides are shuffled.
BROADCAST_SOURCES = 100_000
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_count(text: Column) -> Column:
    """Number of words.  Only the first character of each word is kept and counted, so no list of words is built."""
    firsts = F.regexp_replace(text, r"[\x20\x09-\x0D]*+([^\x20\x09-\x0D]?+)[^\x20\x09-\x0D]*+", "$1")
    return F.coalesce(F.length(firsts), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sources`` with a ``weight``: the given ones in turn, by code point order of the name, NULL last."""
    placed = running_total(sources.withColumn("_one", F.lit(1)), [F.asc_nulls_last("source")], "_one", "_place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return placed.withColumn("weight", F.element_at(turn, (F.pmod(F.col("_place") - 1, F.lit(len(weights))) + 1).cast("int"))).drop("_one", "_place")


def water_fill(sources: DataFrame, words: float, max_epochs: float) -> DataFrame:
    """``sources`` (``weight`` and ``source_size``) with a ``target``; the targets add up to ``words`` where the caps allow.

    Each round asks the sources for two sums only, so their number is free.
    """
    cap = max_epochs * F.col("source_size")
    level, held = 0.0, -1
    while True:
        above = cap <= F.lit(level) * F.col("weight")
        row = sources.agg(
            F.count_if(above).alias("held"),
            F.coalesce(F.sum(F.when(above, cap)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if row["held"] == held or not row["open"]:
            break
        held, level = row["held"], (words - row["taken"]) / row["open"]
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")).cast("double"))


def mix_sources(docs: DataFrame, weights: Sequence[float], folder: str, share: float = 1.0, max_epochs: float = 3.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of every document a mix takes.

    The mix holds ``share`` of the corpus's words.  Columns: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (words that the source should give), ``taken`` (words
    that the mix takes of this document, repeats counted).  NULL texts have no words, NULL is
    a source of its own, repeated rows count and are drawn one by one, and an empty table
    gives no rows.  Sizes are stored in ``folder``, on shared storage.
    """
    spark = docs.sparkSession
    docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    order = [F.asc_nulls_last("source"), F.xxhash64(F.lit(seed), "doc_id"), F.asc("doc_id"), F.asc("size")]
    running_total(sizes, order, "size", "upto").write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered")
    sources = ordered.groupBy("source").agg(F.sum("size").alias("source_size"), F.min(F.col("upto") - F.col("size")).alias("start"))
    cycled_weights(sources, weights).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    n_sources, words = sources.agg(F.count("*"), F.coalesce(F.sum("source_size"), F.lit(0))).first()
    table = water_fill(sources, share * words, max_epochs).withColumnRenamed("source", "_source")
    joined = ordered.join(F.broadcast(table) if n_sources <= BROADCAST_SOURCES else table, F.col("source").eqNullSafe(F.col("_source")), "left")
    whole = F.coalesce(F.floor(F.try_divide("target", F.col("source_size").cast("double"))), F.lit(0))
    extra = F.round("target").cast("long") - whole * F.col("source_size")
    before = F.col("upto") - F.col("size") - F.col("start")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), extra - before))
    return joined.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


@F.arrow_udf(StringType())
def _first_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    def cut(text: str, n: int) -> str:
        return text[: max((word.end() for word in islice(_WORD.finditer(text), n)), default=0)]

    return pa.array([cut(text.as_py(), n.as_py()) for text, n in zip(texts, counts)], pa.string())


def mixed_texts(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mix itself: ``doc_id``, ``epoch`` (1, 2, 3...) and ``text``, one row for each copy.

    A document's last copy may end early (see above).  Documents that the mix takes no word
    of have no row.  Ids must be unique and not NULL.
    """
    plan = mix.where("taken > 0").select("doc_id", "size", "taken")
    copies = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(plan, "doc_id")
    copies = copies.select("*", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("epoch"))
    words = F.least(F.col("size"), F.col("taken") - (F.col("epoch") - 1) * F.col("size"))
    copies = copies.withColumn("words", words)
    cut = copies.where("words < size").withColumn("text", _first_words("text", "words"))
    return copies.where("words = size").unionByName(cut).select("doc_id", "epoch", "text")
