"""Text rules, leaks and personal data against plain Python on random texts; long texts; the corpus pipeline's stages."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontamination, personal_data, quality_model, repeated_bytes, repeats, repetition, similar_documents, token_counts, token_files
from tillroll.session import job_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_repetition_figures_match_a_plain_count():
    r = random.Random(1)
    for _ in range(1500):
        text = "".join(r.choices(["a", "b", "é#", "c|", " ", " ", "\n", "\x0b", "\x85"], k=r.randint(0, 60)))
        words, lines, seen, dup = WORD.findall(text), text.split("\n"), set(), 0
        for line in lines:
            dup += bool(WORD.search(line)) and line in seen
            seen.add(line)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside)
        assert repetition.measure(text)[:5] == expected, repr(text)


def least_edits(item: str, text: str) -> int:
    """Least edit distance of an item to any passage, by the full table."""
    row = [0] * (len(text) + 1)
    for k, a in enumerate(item, 1):
        before, row = row, [k]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_leaks_match_the_full_edit_table():
    r, matching = random.Random(2), decontamination.Matching(edits_per_100=10, least_chars=12)
    held = 0
    for _ in range(600):
        items = [(k, "".join(r.choices("ab c", k=r.choice((3, 8, 20, 35))))) for k in range(4)]
        text = list("".join(r.choices("ab c", k=20)) + r.choice(items)[1] + "".join(r.choices("ab c", k=20)))
        for _ in range(r.randint(0, 4)):
            text[r.randrange(len(text))] = r.choice(["", "a", "b ", "x"])
        text = "".join(text)
        expected = {}
        for k, item in items:
            short = item.strip()
            if len(short) >= 12:
                edits = least_edits(item, text)
                if edits <= len(item) // 10:
                    expected[k] = edits
            elif short and re.search(rf"(?<!\w){re.escape(short)}(?!\w)", text):
                expected[k] = 0
        assert {k: edits for k, edits, *_ in decontamination.PassageFinder(items, matching).find(text)} == expected, (items, text)
        held += len(expected)
    assert held > 300


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_matches_the_plain_patterns():
    # Made-up fragments that form addresses and numbers, right and wrong.
    bits = ["a", "b.c", "@", "@d-e", ".org", "-", " ", "+", "(", ")", "4111", "1111", "10", "256", ".", "7", "+44 20 7946 0958", "192.168.0.1", "é"]
    digits = lambda span: re.sub("[^0-9]", "", span)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda span: all(int(part) <= 255 for part in span.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda span: 16 <= len(digits(span)) <= 19 and luhn(digits(span))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda span: 8 <= len(digits(span)) <= 15),
    }
    r = random.Random(3)
    for _ in range(5000):
        text = "".join(r.choices(bits, k=r.randint(0, 14)))
        found = personal_data.find_spans(text)
        for kind, (pattern, valid) in kinds.items():
            expected = [m.span() for m in re.finditer(pattern, text) if valid(m[0])]
            assert [tuple(span) for span in found.get(kind, [])] == expected, (kind, text)


def test_token_files_hold_the_library_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Plain words, twice. Plain words", None, "", "ÉCOLE é中 ﬁ 😀", "x" * 90, "it's <|endoftext|> 3.14", "long text " * 130_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder, library = job_folder(spark, "test", fresh=True), token_files.WordEncoder(path).tokenizer
    rows = token_files.read_token_files(token_files.write_token_files(docs, path, folder, 2), folder).collect()
    expected = {}
    for k, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected[k] = len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
    assert {row.doc_id: (row.n_tokens, row.ids_crc32) for row in rows} == expected


def test_texts_of_more_than_a_megabyte(spark):
    r = random.Random(4)
    long = " ".join(f"{r.choice('abc')}{r.randrange(10**6)}" for _ in range(180_000))
    docs = spark.createDataFrame([(1, long), (2, "x " + long), (3, "other")], "doc_id long, text string")
    assert repetition.measure(long)[:2] == (180_000, len(long) - 179_999)
    groups = similar_documents.near_duplicates(docs, job_folder(spark, "test", fresh=True)).collect()
    assert {row.doc_id: row.component_id for row in groups} == {1: 1, 2: 1, 3: 3}
    left = repeated_bytes.remove_repeated_bytes(docs, job_folder(spark, "test", fresh=True)).collect()
    assert {row.doc_id: (row.n_removed, row.n_spans) for row in left} == {1: (0, 0), 2: (len(long), 1), 3: (0, 0)}


def test_empty_tables(spark):
    empty, folder = spark.createDataFrame([], "doc_id long, text string"), os.environ["TOKENIZER_DIR"]
    assert byte_bpe.round_trips(empty, os.path.join(folder, "byte_bpe_50k.tiktoken")).isEmpty()
    assert token_counts.token_counts(empty, os.path.join(folder, "piece_bpe_32k.model")).isEmpty()
    assert personal_data.personal_data_report(empty).isEmpty()
    weights = quality_model.train(empty, spark.createDataFrame([], "doc_id long, label int"))
    assert quality_model.score(empty, weights).isEmpty() and quality_model.keep_good(empty, weights).isEmpty()


@pytest.fixture(scope="module")
def corpus_pipeline():
    return pytest.importorskip("corpus_pipeline")


def test_pipeline_stages_take_effect(spark, corpus_pipeline, scratch):
    # A made-up corpus: good texts, one shouting, a copy, a leaked question and an address.
    r = random.Random(5)
    good = [" ".join(r.choice(["plain", "words", "about", "rivers", "and", "trade"]) + str(r.randrange(900)) for _ in range(60)) for _ in range(80)]
    question = "Which of these made-up rivers has the longest way from its spring to the sea?"
    texts = [text.upper().replace(" ", "!! ") if k % 2 else text for k, text in enumerate(good)]
    texts += [texts[0] + " end", f"{texts[2]} {question}", f"{texts[4][:200]} someone@example.org {texts[6][:200]}"]
    rows = [(k, text, "en", "s", len(text)) for k, text in enumerate(texts)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(k, 1 - k % 2, 0) for k in range(80)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, question)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    docs, seen = tables["documents"], []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns
        docs = found.checkpoint()
        seen.append({row.doc_id: row.text for row in docs.collect()})
    poor, copies, leaks, private = seen
    assert set(poor) == {*range(0, 80, 2), 80, 81, 82}
    assert set(poor) - set(copies) == {80} and set(copies) - set(leaks) == {81}
    assert set(private) == set(leaks) and "someone@" not in private[82] and private[0] == texts[0]
    final = corpus_pipeline.run(spark, scratch)
    assert {row.doc_id for row in final.collect()} == set(private)


def test_suffixes_with_one_common_beginning_spread_over_partitions(spark):
    r = random.Random(11)
    texts = ["".join("a" * r.randint(6, 12) + r.choice("bcdefgh") for _ in range(60)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cuts = repeated_bytes.splitters(docs, 100, 8, share=1.0)
    rows = repeats.find_anchors(docs, lambda data: np.frombuffer(data, np.uint8), 100, repeated_bytes.LEADING, 8, cuts)
    sizes = {row["part"]: row["count"] for row in rows.groupBy("part").count().collect()}
    hot = rows.groupBy("lead").agg(F.count("*").alias("n"), F.count_distinct("part").alias("parts")).orderBy(F.desc("n")).first()
    assert hot["parts"] > 2 and hot["n"] > rows.count() / 3
    assert len(sizes) == 8 and max(sizes.values()) < 2 * rows.count() / 8
    assert rows.groupBy("key").agg(F.count_distinct("part").alias("parts")).where("parts > 1").isEmpty()
