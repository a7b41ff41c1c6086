"""Token-id files: flat unsigned integers with 64-bit document offsets.

A data set is a folder of shards.  For each shard there is

* ``<name>.ids``: the token ids of its documents, one after the other, as little-endian
  unsigned integers of 16 bits, or of 32 where the vocabulary needs them;
* ``<name>.offsets``: for each document its id (signed 64-bit), then for each document and
  once for the end its place in the ids file (unsigned 64-bit).

Shards hold ascending ranges of document ids.  Each is written by one task under a name of
its own, so a repeated task never touches a file that others may read.  Where a shard
starts in the whole data set follows from the prefix sums of the shards' lengths.
"""

from __future__ import annotations

import itertools
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import schema_of
from tillroll.llm.byte_bpe import ship_file

#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 1_200_000
SHARDS = "first_id long, path string, n_docs long, n_ids long, bytes_per_id int"


#: A word with closing punctuation, which the tokenizer always takes apart there.
_CLOSED = re.compile(rb"(.*[A-Za-z0-9])([.,;:!?|*$%&#)]+)", re.DOTALL)


def _byte_letters() -> dict[int, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the others from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 0x100 + k for k, b in enumerate(hidden)}


class WordEncoder:
    """Ids of texts by a lower-casing tokenizer whose tokens never cross white space.

    Each distinct word is encoded once and remembered.  A word of lower-case Latin letters
    is one piece, so it goes straight to the tokenizer's merge model; others take all its
    steps.  Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._merge = self.tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._known: dict[bytes, bytes] = {}

    def _word(self, word: bytes) -> bytes:
        """The ids of a word as bytes; what is found is remembered."""
        ids = self._known.get(word)
        if ids is not None:
            return ids
        if closed := _CLOSED.fullmatch(word):
            ids = self._word(closed[1]) + self._word(closed[2])
        elif (low := word.lower()) != word:
            ids = self._word(low)
        else:
            text = word.decode()
            if text.isalpha() and max(text) < "\u0180" and text.lower() == text and is_normalized("NFC", text):
                found = [token.id for token in self._merge(text if text.isascii() else word.decode("latin-1").translate(self._letters))]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = np.array(found, self.dtype).tobytes()
        if len(word) <= 64:
            self._known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as bytes of the encoder's integer type."""
        known, words = self._known, text.encode().split()
        if len(known) > REMEMBERED:
            known.clear()
        try:
            return b"".join([known[word] for word in words])
        except KeyError:
            return b"".join(map(self._word, words))


@lru_cache(maxsize=1)
def _shared(name: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(name))


def shared_uri(spark: SparkSession, folder: str) -> str:
    """The URI of a folder; one without a scheme lies on Spark's default file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path).toString()


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that a URI names, and the path there."""
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return fs.LocalFileSystem(), parts.path
    # Hadoop's clients for S3 have schemes of their own.
    return fs.FileSystem.from_uri(uri.replace(parts.scheme, "s3", 1) if parts.scheme in ("s3a", "s3n") else uri)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts, close each with ``end_id``, and write shards in ascending id order.

    Returns one row for each shard (``SHARDS`` and ``start``, the ids before it).  NULL and
    empty texts hold only the end id.  Rows without an id can't be addressed and are left
    out; repeated rows each get an entry.  ``folder`` must be new, on storage that all
    executors share.
    """
    spark = docs.sparkSession
    name, folder = ship_file(docs, tokenizer_file), shared_uri(spark, folder)
    schema = schema_of(SHARDS)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _shared(name)
        end = np.array([end_id], encoder.dtype).tobytes()
        store, root = _open(folder)
        path = f"{root}/{uuid.uuid4().hex}"
        doc_ids, sizes, out = [], [], None
        for batch in batches:
            if out is None and len(batch):
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{path}.ids")
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "") + end
                out.write(ids)
                sizes.append(len(ids) // encoder.dtype.itemsize)
            doc_ids.append(batch.column(0).to_numpy(zero_copy_only=False).astype("<i8"))
        if out is None:
            return
        out.close()
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype("<u8")
        with store.open_output_stream(f"{path}.offsets") as places:
            places.write(np.concatenate(doc_ids).tobytes() + offsets.tobytes())
        row = [int(doc_ids[0][0]), path.removeprefix(root + "/"), len(sizes), int(offsets[-1]), encoder.dtype.itemsize]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32()))], names=schema.names)

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    shards = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, schema)
    rows = sorted(shards.collect())  # a few numbers for each file
    starts = itertools.accumulate((row.n_ids for row in rows), initial=0)
    return spark.createDataFrame([(*row, start) for row, start in zip(rows, starts)], f"{SHARDS}, start long")


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Per document, what the files hold: start in the data set, length and CRC-32 of its 32-bit ids.

    Every entry of the files gives a row, repeated ids included; without shards there are none.
    """
    folder = shared_uri(shards.sparkSession, folder)
    schema = schema_of("doc_id long, start long, n_tokens long, ids_crc32 long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            path, n = f"{root}/{row['path']}", row["n_docs"]
            with store.open_input_file(f"{path}.offsets") as places:
                doc_ids = np.frombuffer(places.read(8 * n), "<i8")
                offsets = np.frombuffer(places.read(), "<u8").astype(np.int64)
            ids = _mapped(store, f"{path}.ids", row["bytes_per_id"])
            crcs = [zlib.crc32(ids(a, b).astype("<u4").tobytes()) for a, b in itertools.pairwise(offsets.tolist())]
            columns = doc_ids, row["start"] + offsets[:-1], np.diff(offsets), np.array(crcs, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=schema.names)

    return shards.repartition(max(1, shards.count())).mapInArrow(read, schema)


def _mapped(store: fs.FileSystem, path: str, width: int):
    """A function that returns a range of ids: from mapped memory, or by ranged reads of a remote store."""
    dtype = np.dtype(f"<u{width}")
    if isinstance(store, fs.LocalFileSystem):
        ids = np.memmap(path, dtype, "r")
        return lambda a, b: ids[a:b]
    file = store.open_input_file(path)
    return lambda a, b: np.frombuffer(file.read_at((b - a) * width, a * width), dtype)

