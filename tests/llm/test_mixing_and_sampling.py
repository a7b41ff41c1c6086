"""Fill-in-the-middle texts, importance resampling and source mixing, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tillroll.llm import fill_in_middle, mixing, resampling
from tillroll.session import job_folder

WORDS = "the of AND or-on é中 x9 İx a_b <P> end.".split()


def made_up_rows() -> list[tuple]:
    r = random.Random(7)
    rows = [(k, " ".join(r.choices(WORDS[: 2 + k % 9], k=r.randint(1, 90))), f"s{k % 4}") for k in range(120)]
    odd = [None, "", " \t\r\n", "\x00\x0b", "😀", "<S>", "one", "\x1cword\x1c\xa0", "İ" * 50]
    rows += [(200 + k, text, None if k % 2 else "") for k, text in enumerate(odd)]
    return rows + [(300, rows[0][1], "s0"), (301, "long é text\n" * 120_000, "large")]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns whose names clash with output columns.
    rows = [(*row, "n", 1) for row in made_up_rows()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, output string, size int").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")


def test_middle_moves_to_the_end_and_back(docs, empty):
    texts = {k: text or "" for k, text, _ in made_up_rows()}
    arranged = fill_in_middle.fill_in_middle(docs)
    forms = set()
    for row in arranged.withColumn("back", fill_in_middle.restored("output", "form")).collect():
        text = texts[row.doc_id]
        groups = hashlib.sha256(f"1:{row.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(groups[k : k + 8], 16) for k in (0, 8, 16, 24))
        low, high = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        before, middle, after = text[:low], text[low:high], text[high:]
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            expected = "plain", None, None, text
        elif h4 % 100 < 20:
            expected = "spm", low, high - low, f"<S>{after}<P>{before}<M>{middle}"
        else:
            expected = "psm", low, high - low, f"<P>{before}<S>{after}<M>{middle}"
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == expected
        assert (row.n, row.back) == (len(text), text)
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}
    assert arranged.count() == len(texts) and fill_in_middle.fill_in_middle(empty).count() == 0


def test_rotations_restore_every_cut():
    marks = fill_in_middle.Marks("(pre)", "(suf)", "(mid)")
    for text in ("", "a", "é中😀", "((((", "a" * 70_000 + "é" * 70_000):
        for low, high in {(0, 0), (0, len(text)), (len(text) // 3, len(text) // 2), (len(text), len(text))}:
            for form in ("psm", "spm"):
                assert fill_in_middle.restore(fill_in_middle.rearrange(text, low, high, form, marks), form, marks) == text
    for bad in (("", "b", "c"), ("a", "a", "c"), ("<P", "P>", "<M>"), ("ab", "b", "c")):
        with pytest.raises(ValueError):
            fill_in_middle.Marks(*bad)


@pytest.mark.parametrize("max_words", [1, 3])
def test_resampling_matches_brute_force(spark, docs, empty, max_words):
    settings = resampling.Resampling(max_words=max_words, buckets=50, least_words=5, percent=30)
    target_texts = ["the of the AND of", None, "", "x9 of the"]

    def buckets(text):
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 50 for run in runs]

    found = {k: buckets(text) for k, text, _ in made_up_rows()}
    corpus = [b for _, each in found.values() for b in each]
    target = [b for text in target_texts for b in buckets(text)[1]]
    gain = [
        math.floor(1000 * math.log((target.count(b) + 1) * (len(corpus) + 50) / ((corpus.count(b) + 1) * (len(target) + 50)))) for b in range(50)
    ]
    expected = {}
    for k, (n_words, each) in found.items():
        weight = sum(gain[b] for b in each) // len(each) if each else 0
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        expected[k] = [n_words, len(each), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((k for k, row in expected.items() if row[0] >= 5), key=lambda k: (-expected[k][3], k))
    for place, k in enumerate(order[: 30 * len(order) // 100], 1):
        expected[k][4] = place

    targets = spark.createDataFrame([(text,) for text in target_texts], "text string")
    rows = resampling.resample(docs, targets, job_folder(spark, "test", fresh=True), settings).collect()
    assert {row.doc_id: list(row)[1:] for row in rows} == expected and len(rows) == len(expected)
    assert resampling.resample(empty, targets, job_folder(spark, "test", fresh=True), settings).count() == 0


def filled(sizes, weights, words, epochs):
    """Targets by the plain rule: hold what is above its cap, share the rest out anew."""
    held = {}
    while True:
        open_weight = sum(w for s, w in weights.items() if s not in held)
        left = words - sum(held.values())
        shares = {s: left * w / open_weight for s, w in weights.items() if s not in held}
        above = {s: epochs * sizes[s] for s, share in shares.items() if share > epochs * sizes[s]}
        if not above:
            return held | shares
        held |= above


def test_mix_meets_the_targets(spark, docs, empty):
    sizes, of = {}, {}
    for k, text, source in made_up_rows():
        of[k] = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] = sizes.get(source, 0) + of[k]
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    # Without the one large source, caps bind several others in turn.
    small = docs.where("doc_id < 301")
    for table, names in ((docs, order), (small, [s for s in order if s != "large"])):
        weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
        targets = filled({s: sizes[s] for s in names}, weights, sum(sizes[s] for s in names), 3)
        mix = mixing.mix_sources(table, (5, 2, 1), job_folder(spark, "test", fresh=True))
        rows, taken = mix.collect(), {}
        for row in rows:
            assert (row["size"], row.source_size) == (of[row.doc_id], sizes[row.source])
            assert row.target == pytest.approx(targets[row.source]) and 0 <= row.taken <= 3 * row["size"]
            taken[row.source] = taken.get(row.source, 0) + row.taken
        assert all(abs(taken[s] - targets[s]) <= 1 for s in names)
    again = mixing.mix_sources(small.repartition(5), (5, 2, 1), job_folder(spark, "test", fresh=True))
    assert sorted((r.doc_id, r.taken) for r in again.collect()) == sorted((r.doc_id, r.taken) for r in rows)
    assert mixing.mix_sources(empty, (5, 2, 1), job_folder(spark, "test", fresh=True)).count() == 0

    copies = mixing.mixed_texts(small, mix).select("doc_id", mixing.word_count(F.col("text")).alias("words"))
    given = {r.doc_id: r.words for r in copies.groupBy("doc_id").agg(F.sum("words").alias("words")).collect()}
    assert given == {r.doc_id: r.taken for r in rows if r.taken}
