"""Words of a text, their hashes and rolling n-gram hashes, as numpy arrays.

A word is a run of characters other than U+0020 and U+0009 to U+000D.  All of these
separators are single bytes in UTF-8, so words can be found in the encoded text.
Hashes depend on the word alone, never on the process, so tasks on different
machines agree on them.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes hashed at a time; a longer text is cut between words.
CHUNK = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        v = values + _STEP
        v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return v ^ (v >> np.uint64(31))


#: What each byte counts in a hash.
BYTE_CODES = mix(np.arange(256, dtype=np.uint64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class _Powers:
    """Powers of the hash base and of its inverse, grown as longer chunks appear."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK + 1)
            with np.errstate(over="ignore"):
                for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                    steps = np.full(size, base, np.uint64)
                    steps[0] = 1
                    setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


powers = _Powers().upto


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of bytes; ``span_hashes`` turns two of them into a hash."""
    up, _ = powers(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(BYTE_CODES[data] * up, out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span, equal for equal bytes wherever they lie."""
    _, down = powers(len(sums))
    with np.errstate(over="ignore"):
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in UTF-8 bytes."""
    edge = np.empty(len(data) + 2, bool)
    edge[0] = edge[-1] = True
    edge[1:-1] = _IS_SPACE[data]
    change = np.flatnonzero(edge[1:] != edge[:-1])
    return change[::2], change[1::2]


def _cuts(data: bytes) -> list[tuple[int, int]]:
    """Pieces of about ``CHUNK`` bytes that end between words."""
    out, start = [], 0
    while len(data) - start > CHUNK:
        tail = data[start + CHUNK :].split(maxsplit=1)
        inside = not (data[start + CHUNK - 1 : start + CHUNK].isspace() or data[start + CHUNK : start + CHUNK + 1].isspace())
        stop = start + CHUNK + (len(tail[0]) if inside and tail else 0)
        out.append((start, stop))
        start = stop
    return [*out, (start, len(data))]


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash for each word, in order."""
    found = []
    for start, stop in _cuts(data) if len(data) > CHUNK else [(0, len(data))]:
        part = np.frombuffer(data, np.uint8, stop - start, start) if stop > start else np.empty(0, np.uint8)
        found.append(span_hashes(prefix_sums(part), *word_spans(part)))
    return found[0] if len(found) == 1 else np.concatenate(found)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive entries; empty when there are fewer."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        out = hashes[:size].copy()
        for k in range(1, n):
            out *= np.uint64(_BASE)
            out += hashes[k : k + size]
    return mix(out)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Mask of the ``size`` positions that lie in a span of ``length`` from any start."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps[:-1]) > 0


def repeated(values: np.ndarray) -> np.ndarray:
    """Mask of the values that occur more than once."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out
