"""Quality rules on repetition: characters inside duplicated n-grams and lines.

The rules read one text at a time.  Rolling hashes of its words find every n-gram
that occurs more than once for several lengths n.  A longer n-gram can only repeat
where a shorter one does, so each length looks only where the one before it found
something.  Characters count once, however many duplicated n-grams cover them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillroll.llm.batches import map_texts
from tillroll.llm.words import covered, ngram_hashes, repeated, word_hashes

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class RepetitionRules:
    """Largest share of a text's word characters that each kind of repetition may hold."""

    min_words: int = 50
    repeat_words: float = 0.5
    line_chars: float = 0.3
    symbol_chars: float = 0.1
    #: For each n-gram length, the share of characters inside duplicated n-grams.
    ngram_chars: tuple[tuple[int, float], ...] = ((5, 0.40), (6, 0.38), (7, 0.36), (8, 0.34), (9, 0.32), (10, 0.30))


COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, dup_line_chars long, dup_ngram_chars array<long>"
)


def measure(text: str, rules: RepetitionRules = RepetitionRules()) -> tuple:
    """The values of ``COLUMNS`` for one text."""
    hashes = word_hashes(text.encode())
    n = len(hashes)
    word_chars = len(text) - sum(map(text.count, SPACES))
    n_symbols = sum(map(text.count, SYMBOLS))

    seen: set[str] = set()
    n_dup_lines = dup_line_chars = 0
    for line in text.split("\n"):
        if line in seen:
            n_dup_lines += 1
            dup_line_chars += len(line) - sum(map(line.count, SPACES))
        elif line.strip(SPACES):
            seen.add(line)

    starts = np.flatnonzero(repeated(ngram_hashes(hashes, 3)))
    n_repeat_words = int(covered(starts, 3, n).sum()) if len(starts) else 0
    ngram_chars, lengths = [], None
    for size, _ in rules.ngram_chars:
        starts = starts[starts <= n - size]
        if len(starts):
            starts = starts[repeated(ngram_hashes(hashes, size)[starts])]
        if not len(starts):
            ngram_chars.append(0)
            continue
        if lengths is None:
            lengths = np.fromiter((len(w.decode()) for w in text.encode().split()), np.int64, n)
        ngram_chars.append(int(lengths[covered(starts, size, n)].sum()))

    base_failed = n < rules.min_words or n_repeat_words > rules.repeat_words * n
    kept = not (
        base_failed
        or dup_line_chars > rules.line_chars * word_chars
        or n_symbols > rules.symbol_chars * word_chars
        or any(chars > share * word_chars for chars, (_, share) in zip(ngram_chars, rules.ngram_chars))
    )
    return n, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, dup_line_chars, ngram_chars


def repetition_report(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Repetition figures and a verdict for every row of ``docs``.

    NULL and empty texts have no words, so they fail the least word count.  Repeated
    rows each get a row, a NULL id stays NULL, and an empty table gives no rows.
    """
    return map_texts(docs, lambda: lambda text: measure(text, rules), COLUMNS, id_col, text_col)
