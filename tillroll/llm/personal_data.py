"""Personal data by anchor expansion.

An Aho-Corasick automaton finds the characters and words that personal data can't do
without: at-signs, plus signs, digits, URL schemes and cues such as ``token``.  A small
parser expands each anchor to its boundaries and validates what it found.  Kinds:

* ``email``, ``ip`` (parts up to 255), ``card`` (16 to 19 digits that pass the Luhn
  check), ``phone`` (international, 8 to 15 digits);
* ``login``: the user and password part of a URL;
* ``secret``: a quoted or bare key after a cue and ``=`` or ``:``, or a key with a known prefix;
* ``iban``: an account number that passes the mod-97 check, after the cue ``IBAN``.

Matches of one kind don't overlap; the leftmost stands.  Spans count code points.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "secret", "iban")

_DIGITS = "0123456789"
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:?#\"'<>]+:[^\s/@\"'<>]+(?=@)")
_VALUE = re.compile(r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?([A-Za-z0-9+/_=.-]{16,})")
_PREFIXED = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")
_IBAN = re.compile(r"[\s:]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
#: Words that announce a secret, in the forms lower, Capitalised and UPPER.
SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "private_key")
#: Prefixes of cloud access keys, which 16 capitals or digits follow.
KEY_PREFIXES = ("AKIA", "ASIA")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in _DIGITS:
        found.add_word(digit, "digit")
    found.add_word("@", "at")
    found.add_word("+", "plus")
    found.add_word("://", "scheme")
    for cue in SECRET_CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, "secret")
    for prefix in KEY_PREFIXES:
        found.add_word(prefix, "key")
    for form in ("IBAN", "iban", "Iban"):
        found.add_word(form, "iban")
    found.make_automaton()
    return found


def _runs(at: list[int]) -> list[tuple[int, int]]:
    """Neighbouring positions joined to spans."""
    out: list[tuple[int, int]] = []
    start = last = at[0]
    for i in at[1:]:
        if i != last + 1:
            out.append((start, last + 1))
            start = i
        last = i
    return [*out, (start, last + 1)]


def _chains(text: str, runs: list[tuple[int, int]], joints: str) -> list[list[tuple[int, int]]]:
    """Digit runs that one of the joint characters links to the next."""
    out = [[runs[0]]]
    for run in runs[1:]:
        before = out[-1][-1][1]
        if run[0] == before + 1 and text[before] in joints:
            out[-1].append(run)
        else:
            out.append([run])
    return out


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str, at: list[int]) -> list[tuple[int, int]]:
    out, floor = [], 0
    for sign in at:
        start = sign
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        if start < sign and (domain := _DOMAIN.match(text, sign + 1)):
            out.append((start, domain.end()))
            floor = domain.end()
    return out


def _addresses(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out = []
    for chain in _chains(text, runs, "."):
        for k in range(0, len(chain) - 3, 4):
            parts = [text[a:b].lstrip("0") or "0" for a, b in chain[k : k + 4]]
            if all(len(p) <= 3 and int(p) <= 255 for p in parts):
                out.append((chain[k][0], chain[k + 3][1]))
    return out


def _cards(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out = []
    for chain in _chains(text, runs, " -"):
        if 16 <= sum(b - a for a, b in chain) <= 19 and _luhn("".join(text[a:b] for a, b in chain)):
            out.append((chain[0][0], chain[-1][1]))
    return out


def _phones(text: str, plus: list[int]) -> list[tuple[int, int]]:
    found = (_PHONE.match(text, i) for i in plus)
    return [m.span() for m in found if m and 8 <= sum(map(m[0].count, _DIGITS)) <= 15]


def _valid_iban(code: str) -> bool:
    code = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _iban(text: str, at: int) -> tuple[int, int] | None:
    """The longest account number behind the cue that passes its check."""
    if found := _IBAN.match(text, at):
        start, end = found.span(1)
        while end - start >= 15:
            if text[end - 1] != " " and _valid_iban(text[start:end]):
                return start, end
            end -= 1
    return None


def _apart(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The leftmost of spans that overlap."""
    out: list[tuple[int, int]] = []
    for span in sorted(set(spans)):
        if not out or span[0] >= out[-1][1]:
            out.append(span)
    return out


def find_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind in a text, in order; kinds without any are left out."""
    anchors: dict[str, list[int]] = {}
    for end, kind in _anchors().iter(text):
        anchors.setdefault(kind, []).append(end)
    if not anchors:
        return {}
    out: dict[str, list[tuple[int, int]]] = {}
    if at := anchors.get("at"):
        out["email"] = _emails(text, at)
    if digits := anchors.get("digit"):
        runs = _runs(digits)
        out["ip"], out["card"] = _addresses(text, runs), _cards(text, runs)
        out["phone"] = _phones(text, anchors.get("plus", []))
    out["login"] = _apart([m.span() for i in anchors.get("scheme", []) if (m := _LOGIN.match(text, i + 1))])
    secrets = [m.span(1) for i in anchors.get("secret", []) if (m := _VALUE.match(text, i + 1)) and re.search("[0-9]", m[1])]
    secrets += [(i - 3, m.end()) for i in anchors.get("key", []) if (m := _PREFIXED.match(text, i + 1))]
    out["secret"] = _apart(secrets)
    out["iban"] = _apart([span for i in anchors.get("iban", []) if (span := _iban(text, i + 1))])
    return {kind: out[kind] for kind in KINDS if out.get(kind)}


def _listed(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in kinds for a, b in spans.get(kind, ()))


COLUMNS = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def _report(text: str) -> tuple:
    spans = find_spans(text)
    base = _listed(spans, BASE_KINDS)
    return *(len(spans.get(kind, ())) for kind in BASE_KINDS), hashlib.sha256(base.encode()).hexdigest(), _listed(spans, KINDS)


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and spans (``kind:start:end``) of personal data for every row of ``docs``.

    NULL and empty texts hold none.  Repeated rows each get a row, a NULL id stays NULL,
    and an empty table gives no rows.
    """
    return map_texts(docs, lambda: _report, COLUMNS, id_col, text_col)


def redact(text: str) -> str:
    """The text with each span replaced by its kind in brackets."""
    spans = sorted((a, -b, kind) for kind, found in find_spans(text).items() for a, b in found)
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
            at = -end
        elif -end > at:
            at = -end
    return "".join(out) + text[at:]


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in its texts replaced; NULL texts and all other columns stay."""

    @F.pandas_udf("string")
    def redacted(texts):
        return texts.map(redact, na_action="ignore")

    return docs.withColumn(text_col, redacted(text_col))
