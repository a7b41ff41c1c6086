"""Entry points ``(spark, data_dir) -> DataFrame`` for the text operators.

``data_dir`` holds ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``,
``quality``) and ``benchmark`` (``item_id``, ``text``) as Parquet.  Vocabulary files are
read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontamination, fill_in_middle, mixing, personal_data, quality_model, repeated_bytes, repeated_passages, repetition, resampling, similar_documents, token_counts, token_files
from tillroll.session import job_folder

#: The id that closes each document in token files.
END_ID = 2
#: Texts that score at least this count as good.
GOOD = 0.7


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One of the input tables."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures and the quality rules' verdict for every document."""
    return repetition.repetition_report(read(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    return byte_bpe.round_trips(read(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, exactly or with a few edits."""
    return decontamination.leaked_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    return personal_data.personal_data_report(read(spark, data_dir, "documents"))


def held_out(doc_id) -> F.Column:
    """Whether a label is kept from training: a quarter of all ids, by their checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def quality_weights(spark: SparkSession, data_dir: str):
    """Weights of the quality model, learned from labels that aren't held out."""
    labels = read(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality_model.train(read(spark, data_dir, "documents"), labels, label_col="quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    scores = quality_model.score(read(spark, data_dir, "documents"), quality_weights(spark, data_dir))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-id files of all documents, written to shared storage and read back."""
    folder = job_folder(spark, "token-files", fresh=True)
    shards = token_files.write_token_files(read(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"), folder, END_ID)
    return token_files.read_token_files(shards, folder)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, by the best segmentation into scored pieces."""
    return token_counts.token_counts(read(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return similar_documents.near_duplicates(read(spark, data_dir, "documents"), job_folder(spark, "near-duplicates", fresh=True))


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without 100-byte strings that stand earlier in the corpus."""
    return repeated_bytes.remove_repeated_bytes(read(spark, data_dir, "documents"), job_folder(spark, "repeated-bytes", fresh=True))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without 20-word passages that stand earlier in the corpus."""
    return repeated_passages.remove_repeated_passages(read(spark, data_dir, "documents"), job_folder(spark, "repeated-passages", fresh=True))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text and restored from it, as digests."""
    arranged = fill_in_middle.fill_in_middle(read(spark, data_dir, "documents"))
    restored = fill_in_middle.restored("output", "form")
    return arranged.select(
        *[c for c in arranged.columns if c != "output"], F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts, with every document's score."""
    docs, benchmark = read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    return resampling.resample(docs, benchmark, job_folder(spark, "resampling", fresh=True)).select("doc_id", "n_features", "weight", "score", "rank")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document gives to a mix of sources weighted 5, 2 and 1 in turn."""
    mix = mixing.mix_sources(read(spark, data_dir, "documents"), (5, 2, 1), job_folder(spark, "mixing", fresh=True))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
