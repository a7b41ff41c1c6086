"""Token counts by a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton names every vocabulary piece that ends at each character.
Dynamic programming carries only the best score and its number of pieces, so a text is
counted without a lattice or back-pointers.  Ties follow the ``tokenizers`` library: of
equal scores the piece that starts first wins.  A character that no piece covers costs ten
below the lowest score (scores are at most zero); it counts once for each of its bytes where the vocabulary has
byte pieces, else a run of such characters counts once.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tillroll.llm.batches import map_texts
from tillroll.llm.byte_bpe import ship_file

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000


class UnigramCounter:
    """Counts pieces of the best segmentation under piece scores."""

    def __init__(self, scores: dict[str, float], byte_pieces: bool = False):
        self.byte_pieces = byte_pieces
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            if piece:
                self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._known: dict[str, int] = {}

    @classmethod
    def from_file(cls, path: str) -> UnigramCounter:
        """Pieces and scores of a SentencePiece model file."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        return cls({model.id_to_piece(i): model.get_score(i) for i in ids}, any(model.is_byte(i) for i in ids))

    def count_word(self, word: str) -> int:
        """Pieces of a word that starts with the space mark."""
        n = len(word)
        score, count, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        done = 0  # ends up to here have their best piece
        for end, (length, own) in self._pieces.iter(word):
            at = end + 1
            while done < at - 1:
                done += 1
                if not count[done]:
                    self._add_unknown(word, done, score, count, unknown)
            start = at - length
            if not count[at] or score[start] + own > score[at]:
                score[at], count[at], unknown[at] = score[start] + own, count[start] + 1, False
        while done < n:
            done += 1
            if not count[done]:
                self._add_unknown(word, done, score, count, unknown)
        return count[n]

    def _add_unknown(self, word, at, score, count, unknown) -> None:
        score[at], unknown[at] = score[at - 1] + self.unknown, True
        if self.byte_pieces:
            count[at] = count[at - 1] + len(word[at - 1].encode())
        else:
            count[at] = count[at - 1] + (not unknown[at - 1])

    def count(self, text: str) -> int:
        """Pieces of a text; each space starts a new word."""
        if not text:
            return 0
        marked = text.replace(" ", SPACE)
        words = marked.removeprefix(SPACE).split(SPACE)
        known, total = self._known, 0
        if len(known) > REMEMBERED:
            known.clear()
        for word in words:
            n = known.get(word)
            if n is None:
                n = self.count_word(SPACE + word)
                if len(word) <= 64:
                    known[word] = n
            total += n
        return total


@lru_cache(maxsize=1)
def _shared(name: str) -> UnigramCounter:
    return UnigramCounter.from_file(SparkFiles.get(name))


def token_counts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of tokens of every row's text.

    NULL and empty texts have none.  Repeated rows each get a row, a NULL id stays NULL,
    and an empty table gives no rows.
    """
    name = ship_file(docs, model_file)

    def prepare():
        counter = _shared(name)
        return lambda text: (counter.count(text),)

    return map_texts(docs, prepare, "n_tokens long", id_col, text_col)
