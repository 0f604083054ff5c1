"""Piece tokens, ranked search and spelling groups against plain versions, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from gridcast.llm import lexical_search, pieces, spelling

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
FRAGMENTS = ["a", "the", "ing", " ", "   ", "▁", "\n", "\t", "\x00", "é", "é", "中文", "😀", ".", "²).", "ﬁ", "İ", "<s>", "0", "12", "​", "ل", "म"]


def odd_texts(n: int = 300) -> list[str | None]:
    rng = np.random.default_rng(11)
    own = ["".join(rng.choice(FRAGMENTS, rng.integers(0, 50))) for _ in range(n)]
    return [*own, None, "", " ", "\n", own[5], own[5], "word " * 30_000, "x" * 50_000, " " * 5_000]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i if i % 50 else None, text, "x", i) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n long").repartition(3)


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_piece_ids_equal_those_of_the_library(texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model_file())
    expected = Counter()
    for i, text in enumerate(odd_texts()):
        ids = library.encode(text or "")
        expected[i if i % 50 else None, tuple(ids), library.decode(ids), 0] += 1
    found = pieces.encode_documents(texts, model_file()).collect()
    assert Counter((r["doc_id"], tuple(r["ids"]), r["decoded"], r["n_corrected"]) for r in found) == expected
    assert pieces.encode_documents(texts.limit(0), model_file()).count() == 0


def test_remembered_parts_may_be_forgotten():
    encoder = pieces.PieceEncoder(Path(model_file()).read_bytes())
    encoder.REMEMBERED = 20
    for text in filter(None, odd_texts(60)):
        assert encoder.encode([text])[0][0].tolist() == encoder.library.encode(text)


def test_the_library_has_the_last_word():
    encoder = pieces.PieceEncoder(Path(model_file()).read_bytes())
    encoder.join_pairs = lambda part: [0]
    ids, corrected = encoder.encode(["some words", ""])
    assert ids[0].tolist() == encoder.library.encode("some words") and corrected == [2, 0]


def ranked(docs, queries, limit):
    """Every document scored for every query, one by one."""
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(i, Counter(terms.findall((text or "").translate(CAPITALS)))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for query, text in queries:
        scores = []
        for doc_id, held in counts:
            norm, score = 25 + 75 * held.total() * n_docs // n_terms, 0
            for term, times in Counter(terms.findall((text or "").translate(CAPITALS))).items():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for _, c in counts) + 1)))
                score += times * weight * (10**9 * held[term] // (1000 * held[term] + 8 * norm))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda x: (x[0], x[1], x[2] or 0))
        out += [(query, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores[:limit], 1)]
    return Counter(out)


def test_search_ranks_like_a_full_comparison(spark, monkeypatch):
    rng = np.random.default_rng(5)
    chances = 1 / np.arange(1, 301)
    words = [f"w{i}" if i % 7 else f"É{i}" for i in range(300)]

    def text(n: int) -> str:
        return ", ".join(rng.choice(words, n, p=chances / chances.sum())).title()

    docs = [(i, text(rng.integers(1, 60))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "!!"), (3, docs[3][1]), (404, docs[3][1]), (None, docs[3][1]), (405, text(20_000))]
    queries = [(i, text(rng.integers(1, 30))) for i in range(12)] + [(12, text(400)), (13, None), (14, "unheard"), (None, docs[3][1]), (15, docs[3][1])]
    frame = spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id long, text string, query_id string, score int").repartition(3)
    asked = spark.createDataFrame([(*r, 1) for r in [*queries, queries[2]]], "query_id long, text string, doc_id int")
    expected = ranked(docs, queries, 7)
    assert Counter(map(tuple, lexical_search.best_documents(frame, asked, 7).collect())) == expected
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 150)
    monkeypatch.setattr(lexical_search, "CELLS", 1)
    assert Counter(map(tuple, lexical_search.best_documents(frame, asked, 7).collect())) == expected
    assert lexical_search.best_documents(frame.limit(0), asked).count() == 0 and lexical_search.best_documents(frame, asked.limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped(counts: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(x, key=lambda y: (-counts[y], y)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if counts[x] >= 5 * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return rows


def test_spellings_equal_a_comparison_of_all_words(spark):
    rng = np.random.default_rng(9)
    counts = Counter()
    stems = ["".join(rng.choice(list("aeionst") + ["é", "÷"], n)) for n in (6, 7, 8, 12, 39, 40, 41, 60) for _ in range(3)] + ["ha" * 30]
    for stem in stems:
        word, n = stem, 700
        for _ in range(12):
            counts[word] = max(counts[word], n)
            at, kind = int(rng.integers(0, len(word))), rng.integers(0, 3)
            new = word[:at] + ["", "e", "s" + word[at]][kind] + word[at + 1 :]
            if rng.random() < 0.6:
                word = new
            counts[new] = max(counts[new], n := max(5, n // int(rng.integers(1, 8))))
    kept = {w: n for w, n in counts.items() if len(w) >= 6}
    rows = [(f"{w} " * (n // 2) + f"{w.translate(CAPITALS).capitalize() if w[0] < 'z' else w}-" * (n - n // 2), 1) for w, n in counts.items()]
    rows += [(None, 1), ("", 1), ("seldom " * 4 + "short " * 50, 1)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "text string, word int").repartition(3)).collect()
    assert len(found) == len(kept) and set(map(tuple, found)) == grouped(kept)
    assert any(r["root"] != (r["form"] or r["word"]) for r in found)


def test_written_out_edits_are_never_broadcast(spark, scratch):
    words = [(f"letter{a}{b}", 5) for a in "abcdefgh" for b in "stuvwxyz"] + [("n" * 45, 5), ("n" * 46, 5)]
    spark.createDataFrame(words, "word string, n long").write.parquet(f"{scratch}/words")
    near = spelling.near_words(spark.read.parquet(f"{scratch}/words"))
    assert near.count() == 64 * 14 + 2
    assert "BroadcastExchange" not in near._jdf.queryExecution().executedPlan().toString()


def test_no_texts_hold_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
