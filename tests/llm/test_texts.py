"""Text operators against brute force, exact round trips and the tokenizer libraries, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from tillroll.llm import byte_bpe, decontamination, personal_data, quality_model, repeated_bytes, repeated_passages, repetition, similar_documents, token_counts, token_files
from tillroll.session import job_folder

WORDS = "the of and or on at Ing ther esh Tion hea. blend, stion wh!! ren é中 x9".split()


def made_up_texts() -> list[tuple]:
    """Random texts with copies, near copies, shared passages and odd rows."""
    r = random.Random(4)
    rows = [" ".join(r.choice(WORDS) + str(r.randint(0, 60)) for _ in range(r.randint(1, 160))) for _ in range(60)]
    passage = " ".join(rows[0].split()[:30]) + " " + " ".join(rows[1].split()[:30])
    rows += rows[:8] + [text + "\n" + passage for text in rows[8:16]]
    for text in rows[16:30]:
        words = text.split()
        words[r.randrange(len(words))] = "Changed"
        rows.append(" ".join(words))
    rows += [None, "", " \n\t", "one", "A a a a a a a a a a " * 40, "x" * 3000]
    return [(k, text) for k, text in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    # A column whose name clashes with an output column.
    return spark.createDataFrame([(k, t, "n") for k, t in made_up_texts()], "doc_id long, text string, n string").repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def without_repeats(length, split, join):
    seen, out = set(), {}
    for k, text in made_up_texts():
        symbols = split(text or "")
        gone = [False] * len(symbols)
        for at in range(len(symbols) - length + 1):
            window = tuple(symbols[at : at + length])
            if window in seen:
                gone[at : at + length] = [True] * length
            seen.add(window)
        out[k] = len(symbols), sum(gone), hashlib.sha256(join(s for s, g in zip(symbols, gone) if not g)).hexdigest()
    return out


def test_repeated_passages_match_brute_force(spark, docs, empty):
    rows = repeated_passages.remove_repeated_passages(docs, job_folder(spark, "test", fresh=True)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == without_repeats(20, lambda t: t.encode().split(), b" ".join)
    assert repeated_passages.remove_repeated_passages(empty, job_folder(spark, "test", fresh=True)).count() == 0


def test_repeated_bytes_match_brute_force(spark, docs, empty):
    rows = repeated_bytes.remove_repeated_bytes(docs, job_folder(spark, "test", fresh=True)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in rows} == without_repeats(100, str.encode, bytes)
    assert repeated_bytes.remove_repeated_bytes(empty, job_folder(spark, "test", fresh=True)).count() == 0


def test_near_duplicates_match_brute_force(spark, docs, empty):
    sets = {}
    for k, text in made_up_texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        words = [w.encode().lower() for w in words]
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    rows = similar_documents.near_duplicates(docs, job_folder(spark, "test", fresh=True)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(s), group[k]) for k, s in sets.items()}
    assert similar_documents.near_duplicates(empty, job_folder(spark, "test", fresh=True)).count() == 0


def test_byte_bpe_matches_library(docs):
    tiktoken = pytest.importorskip("tiktoken")
    bpe = byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    for _, text in made_up_texts():
        ids = bpe.encode(text or "")
        assert ids.tolist() == library.encode_ordinary(text or "")
        assert bpe.decode(ids) == (text or "").encode()
    table = byte_bpe.PrefixTable(bpe).append(b"warehou").append(b"sing")
    assert table.ids() == bpe.encode_piece(b"warehousing")
    assert table.replace(4, 9, b"n").ids() == bpe.encode_piece(b"waren" + b"ng")


def test_token_files_hold_all_documents_in_order(spark, docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = job_folder(spark, "test", fresh=True)
    rows = sorted(token_files.read_token_files(token_files.write_token_files(docs, path, folder, 2), folder).collect())
    library, start = token_files.WordEncoder(path).tokenizer, 0
    for row, (k, text) in zip(rows, made_up_texts(), strict=True):
        n = len(library.encode(text or "", add_special_tokens=False).ids) + 1
        assert (row.doc_id, row.start, row.n_tokens) == (k, start, n)
        start += n


def test_token_counts_match_library():
    tokenizers = pytest.importorskip("tokenizers")
    scores = {"<unk>": 0.0, "▁": -2.0, "a": -1.0, "b": -1.0, "ab": -2.0, "aba": -3.0, "▁a": -3.0}
    library = tokenizers.Tokenizer(tokenizers.models.Unigram(list(scores.items()), 0, False))
    library.pre_tokenizer = tokenizers.pre_tokenizers.Metaspace()
    counter, r = token_counts.UnigramCounter(scores), random.Random(1)
    for _ in range(2000):
        text = "".join(r.choice("aab \nx") for _ in range(r.randint(0, 12)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_leaks_within_the_edit_budget_are_found(spark, docs, empty):
    item = "Every benchmark question of this made-up test is about sixty characters long"
    changed = item.replace("question", "questions").upper()
    texts = spark.createDataFrame([(1, f"x {item} y"), (2, f"x {changed}"), (3, item[:40]), (4, None), (5, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = decontamination.leaked_passages(texts, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 7, 0), (2, 7, 1)]
    assert decontamination.drop_leaked(texts, benchmark).count() == 3
    assert decontamination.leaked_passages(empty, benchmark).count() == 0


def test_personal_data_is_found_and_replaced():
    # All of this personal data is made up for the test.
    text = "é a.b@c-d.org 10.0.0.256 10.1.2.3 4111 1111 1111 1111 +44 20 7946 0958 token = '0123456789abcdef0123'"
    kinds = {kind: [text[a:b] for a, b in spans] for kind, spans in personal_data.find_spans(text).items()}
    assert kinds["email"] == ["a.b@c-d.org"] and kinds["ip"] == ["10.1.2.3"]
    assert "secret" in kinds and "[email]" in personal_data.redact(text)
    assert personal_data.find_spans("") == {}


def test_repetition_rules(docs, empty):
    rows = {r.doc_id: r for r in repetition.repetition_report(docs).collect()}
    assert len(rows) == len(made_up_texts()) and repetition.repetition_report(empty).count() == 0
    assert repetition.measure("a b c d\na b c d\n\n")[:5] == (8, 8, 0, 1, 8)
    assert repetition.measure("")[:7] == (0, 0, 0, 0, 0, True, False)


def test_quality_model_tells_held_out_texts_apart(spark):
    # Made-up texts: shouting is poor, plain sentences are good.
    r = random.Random(2)
    lines = [" ".join(r.choice(WORDS[:8]) + str(r.randint(0, 900)) for _ in range(40)) for _ in range(160)]
    rows = [(k, line.upper().replace(" ", "!! ") if k % 2 else line, 1 - k % 2) for k, line in enumerate(lines)]
    texts = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, label int")
    weights = quality_model.train(texts, texts.where("doc_id < 100"))
    scores = {row.doc_id: row.score for row in quality_model.score(texts, weights).collect()}
    assert len(scores) == 162 and all((scores[k] > 0.5) == (k % 2 == 0) for k in range(100, 160))
    assert not quality_model.train(texts, texts.where("doc_id < 0")).any()
