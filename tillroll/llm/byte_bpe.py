"""Byte-level BPE encoding and decoding by prefix dynamic programming.

The BPE encoding of a byte string has a property that makes it a table: every prefix
has exactly one valid last token, and a token sequence is an encoding exactly when each
neighbouring pair in it is one.  ``PrefixTable`` stores that last token for each prefix.
Appending bytes only adds entries, and an edit keeps all entries before it, so neither
re-encodes what came earlier.  Time is linear in the text, also for very long runs.
"""

from __future__ import annotations

import base64
import hashlib
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tillroll.llm.batches import map_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs that the split pattern never crosses: white space, or other text with one space before it.
_RUNS = re.compile(rf" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]")
#: Encoded runs that a task remembers before it starts afresh.
REMEMBERED = 600_000
_NEVER = 1 << 62
#: Entries of a prefix table before any token, and where no token is found yet.
_START, _NONE = -1, -2


class ByteBpe:
    """A vocabulary of byte strings with merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._split = regex.compile(pattern).findall
        self._runs = _RUNS.findall if pattern == SPLIT_PATTERN else None
        self._tokens = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._tokens.add_word(token.decode("latin-1"), (len(token), rank))
        self._tokens.make_automaton()
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._pairs: dict[int, bool] = {}
        self._edges: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self._known: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)

    def halves(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        if rank not in self._halves:
            token = self.bytes_of[rank]
            parts = [self.ranks[bytes([b])] for b in token]
            while len(parts) > 2:
                merged = [self.ranks.get(self.bytes_of[a] + self.bytes_of[b], _NEVER) for a, b in zip(parts, parts[1:])]
                k = merged.index(min(merged))
                parts[k : k + 2] = [merged[k]]
            self._halves[rank] = tuple(parts) if len(token) > 1 else None
        return self._halves[rank]

    def _edge(self, rank: int, side: int) -> list[tuple[bytes, int]]:
        """Tokens that stand at one end of this one while it is built, each with the rank that absorbs it."""
        if (rank, side) not in self._edges:
            out, inner, above = [], rank, _NEVER
            while True:
                out.append((self.bytes_of[inner], above))
                if not (halves := self.halves(inner)):
                    break
                inner, above = halves[side], inner
            self._edges[rank, side] = out
        return self._edges[rank, side]

    def valid_pair(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined bytes are encoded.

        They don't if some token at the left one's end and some token at the right one's
        start would merge before either is absorbed.  Equal merges go left to right.
        """
        starts = self._edge(right, 0)
        for a, until_a in self._edge(left, 1):
            for b, until_b in starts:
                rank = self.ranks.get(a + b)
                if rank is not None and rank < until_a and rank <= until_b:
                    return False
        return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of bytes that the split pattern keeps together."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else PrefixTable(self).append(piece).ids()

    def _remembered(self, piece: str) -> bytes:
        """Ids of one piece as bytes, from memory where the piece was met before."""
        ids = self._known.get(piece)
        if ids is None:
            ids = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
            if len(piece) <= 64:
                self._known[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if self._runs is None:
            return np.array([i for piece in self._split(text) for i in self.encode_piece(piece.encode())], "<u4")
        known, runs = self._known, self._runs(text)
        try:
            return np.frombuffer(b"".join([known[run] for run in runs]), "<u4")
        except KeyError:
            pass
        if len(known) > REMEMBERED:
            known.clear()
        out = []
        for run in runs:
            ids = known.get(run)
            if ids is None:
                ids = b"".join(map(self._remembered, self._split(run)))
                if len(run) <= 64:
                    known[run] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


class PrefixTable:
    """The encoding of growing and changing bytes within one piece."""

    def __init__(self, bpe: ByteBpe):
        self.bpe, self.data, self.last, self.lengths = bpe, b"", [_START], [0]

    def append(self, more: bytes) -> PrefixTable:
        """Encode further bytes behind those there are."""
        bpe, last, lengths, size = self.bpe, self.last, self.lengths, len(self.data)
        pairs = bpe._pairs
        if len(pairs) > 2 * REMEMBERED:
            pairs.clear()
        # A token that ends in the new bytes starts at most the longest token's length before them.
        back = max(0, size - bpe.longest)
        self.data += more
        last += [_NONE] * len(more)
        lengths += [0] * len(more)
        for end, (length, rank) in bpe._tokens.iter((self.data[back:] if back else self.data).decode("latin-1")):
            at = back + end + 1
            if last[at] != _NONE:
                continue
            before = last[at - length]
            if before != _START:
                pair = before << 32 | rank
                valid = pairs.get(pair)
                if valid is None:
                    valid = pairs[pair] = bpe.valid_pair(before, rank)
                if not valid:
                    continue
            last[at], lengths[at] = rank, length
        return self

    def truncate(self, size: int) -> PrefixTable:
        """Keep only the first ``size`` bytes; their entries stay as they are."""
        self.data = self.data[:size]
        del self.last[size + 1 :], self.lengths[size + 1 :]
        return self

    def replace(self, start: int, end: int, new: bytes) -> PrefixTable:
        """Edit bytes; entries before ``start`` are kept, the rest is encoded again."""
        tail = self.data[end:]
        return self.truncate(start).append(new + tail)

    def ids(self) -> list[int]:
        """Token ids, read from the end: each entry tells where the one before it ends."""
        out, at = [], len(self.data)
        while at:
            out.append(self.last[at])
            at -= self.lengths[at]
        return out[::-1]


@lru_cache(maxsize=1)
def _shared(name: str) -> ByteBpe:
    """The vocabulary that this process uses for all its tasks."""
    return ByteBpe.from_file(SparkFiles.get(name))


COLUMNS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def round_trips(docs: DataFrame, ranks_file: str, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return the length and both digests.

    ``with_ids`` adds the ids themselves as little-endian unsigned 32-bit integers.  NULL and
    empty texts have no tokens and the digests of no bytes.  Repeated rows each get a row, a
    NULL id stays NULL, and an empty table gives no rows.
    """
    name = ship_file(docs, ranks_file)

    def prepare():
        bpe = _shared(name)

        def row(text: str) -> tuple:
            ids = bpe.encode(text)
            digests = len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()
            return (*digests, ids.tobytes()) if with_ids else digests

        return row

    return map_texts(docs, prepare, COLUMNS + ", ids binary" * with_ids, id_col, text_col)


def ship_file(docs: DataFrame, path: str) -> str:
    """Send a vocabulary file to every executor, and return the name it has there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]
