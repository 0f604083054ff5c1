"""Corpus operators against plain versions, on small rows made up for the tests.

Secrets, insults and licence notices below are invented test input.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridcast.llm import licenses, mixing, near_duplicates, packing, quality, secrets, toxicity, vector_duplicates, vector_search, web_archive

LAYOUT = "doc_id long, text string, lang string, source string, n_chars long, length string, spans int, row string, kept string, `class_id` int"
VOCABULARY = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "s", "ld", "mp")]


def sentence(rng, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY, n)).capitalize() + "."


def texts() -> list[tuple]:
    rng = np.random.default_rng(3)
    long = " ".join(sentence(rng, 12) for _ in range(300))
    base = " ".join(sentence(rng, 12) for _ in range(20))
    words = base.split()
    words[50] = "changed"
    own = [(i, " ".join(sentence(rng, 10) for _ in range(1 + i % 9))) for i in range(40)]
    own += [(40, None), (41, ""), (42, " \n"), (43, "!!!"), (44, base), (45, " ".join(words)), (46, base), (47, long), (48, "é" * 3000), (None, "no id"), (44, base)]
    own += [(49, "Texts end with <|endoftext|> or<|startoftext|>here.")]
    own += [(50, f'token = "{"0a1b2c3d" * 5}" and AKIA{"QWERTY123456"}'), (51, "Released under the MIT License. " + base[:40])]
    return [(i, text, "en", None if (i or 0) % 7 == 6 else f"s{(i or 0) % 3}", len(text or ""), "x", 1, "r", "k", 2) for i, text in own]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), LAYOUT).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], LAYOUT)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_equals_whole_text_tokens(docs, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text, *_ in texts():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for at in range(0, len(ids), 256):
            part = np.array(ids[at : at + 256], "<u4")
            expected[doc_id, at // 256, at, len(part), zlib.crc32(part.tobytes())] += 1
    found = packing.pack_documents(docs, tokenizer_file(), capacity=256, with_ids=True).toPandas()
    assert Counter((None if r.doc_id != r.doc_id else r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found.itertuples()) == expected
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in found.itertuples())
    for _, held in found.sort_values("offset").groupby("sequence_id"):
        assert list(held.offset) == list(np.cumsum(held.length) - held.length) and held.length.sum() <= 256
    assert packing.pack_documents(no_docs, tokenizer_file()).count() == 0


def test_words_encode_as_in_the_whole_text():
    """Odd marks, letters and quoted special tokens, thrown together at random."""
    from tokenizers import Tokenizer

    rng = np.random.default_rng(5)
    odd = ["a", "B", " ", "\n", ". ", ", ", ".,", "it's", "IT'S ", "'", "'ll", "é", "É", "é", "≠", ". \u0301", "\u0338", "<|endoftext|>", "<|ENDOFTEXT|>", "<", "|>"]
    odd += ["İ", "ſ", "K", "ß", "ẞ", "...", "5", "½", "²", "×. ", "÷, ", "À. ", "中", "\u200b", "\x85", "\xa0", "\x1c", "\u3000", "word", "ΑΣ. ", "٣", "_", "-"]
    texts = ["".join(rng.choice(odd, rng.integers(0, 40))) for _ in range(20_000)]
    whole = Tokenizer.from_file(tokenizer_file()).encode_batch_fast(texts, add_special_tokens=False)
    words = packing.WordTokenizer(Path(tokenizer_file()).read_text(encoding="utf-8"))
    words.REMEMBERED = 30_000
    found = [x for at in range(0, len(texts), 500) for x in words.encode([t.encode() for t in texts[at : at + 500]])]
    assert found == [np.array(x.ids, "<u4").tobytes() for x in whole]


def test_remembered_words_take_bounded_memory():
    """Made-up words, none of which comes twice."""
    words = packing.WordTokenizer(Path(tokenizer_file()).read_text(encoding="utf-8"))
    letters = np.frombuffer(b"bcdfghjklmnpqrst", np.uint8)
    most = 0
    for at in range(0, 800_000, 20_000):
        digits = np.arange(at, at + 20_000)[:, None] >> np.arange(0, 20, 4) & 15
        words.encode([b" ".join(x.tobytes() for x in letters[digits])])
        most = max(most, sys.getsizeof(words.known) + sys.getsizeof(words.earlier))
    assert most < 30_000_000


def test_rows_of_short_texts_leave_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    schema = pa.schema([(x, pa.int64()) for x in ("doc_id", "piece", "start", "length", "ids_crc32", "part", "nth")])
    texts = pa.RecordBatch.from_pydict({"doc_id": range(200_000), "text": [""] * 200_000})
    pieces = packing._pieces(SimpleNamespace(value=Path(tokenizer_file()).read_text(encoding="utf-8")), 2048, False, schema)
    sizes = [len(x) for x in pieces(iter([texts]))]
    assert sum(sizes) == 200_000 and max(sizes) < 100_000


def fewest_bins(lengths: list[int], capacity: int) -> int:
    best = len(lengths)

    def place(i: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for k, held in enumerate(bins):
            if held + lengths[i] <= capacity and held not in bins[:k]:
                place(i + 1, [*bins[:k], held + lengths[i], *bins[k + 1 :]])
        place(i + 1, [*bins, lengths[i]])

    place(0, [])
    return best


def test_fixed_sets_belong_to_a_best_packing():
    rng = np.random.default_rng(8)
    for _ in range(150):
        lengths = sorted(rng.integers(1, 21, rng.integers(1, 9)).tolist(), reverse=True)
        counts = [0] * 21
        for x in lengths:
            counts[x] += 1
        fixed = packing.dominating_sets(counts, 20)
        rest = [x for x in range(20, 0, -1) for _ in range(counts[x])]
        assert sum(n for _, n in fixed) + (fewest_bins(rest, 20) if rest else 0) == fewest_bins(lengths, 20), lengths


def test_alignment_equals_longest_common_subsequence():
    rng = np.random.default_rng(1)

    def common(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            after = [0]
            for j, y in enumerate(b):
                after.append(row[j] + 1 if x == y else max(row[j + 1], after[j]))
            row = after
        return row[-1]

    for _ in range(400):
        a = rng.integers(0, rng.choice([3, 20, 1000]), rng.integers(1, 60)).tolist()
        b = list(a)
        for _ in range(rng.integers(0, 8)):
            k = int(rng.integers(0, len(b)))
            b[k : k + int(rng.integers(0, 2))] = rng.integers(0, 1000, rng.integers(0, 2)).tolist()
            b = b or [1]
        length = common(a, b)
        similarity = length / (len(a) + len(b) - length)
        found = near_duplicates.aligned(np.array(a, np.uint64), np.array(b, np.uint64))
        assert found == pytest.approx(similarity if similarity >= 0.8 - 1e-12 else 0)


def test_alignment_of_long_texts_needs_little_memory():
    a = np.random.default_rng(7).integers(0, 1 << 32, 60_000).astype(np.uint64)
    b = a.copy()
    b[[5, 30_000, -5]] = 1, 2, 3
    tracemalloc.start()
    found = near_duplicates.aligned(a, b)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == pytest.approx(59_997 / 60_003) and peak < 100e6


def test_near_duplicates_keep_one_of_each_class(docs, no_docs):
    found = near_duplicates.near_duplicate_classes(docs).toPandas()
    classes = {r.doc_id: (r.class_id, r.copies) for r in found.itertuples()}
    assert len(found) == len(texts()) and classes[44] == classes[45] == classes[46] == (44, 4)
    assert classes[40] == classes[41] == (40, 2) and classes[43] == (43, 1)
    assert (found.groupby(found.class_id.fillna(-1)).kept.sum() == 1).all()
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == found.kept.sum()
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0


def test_alike_pages_of_one_template_are_found(spark):
    rng = np.random.default_rng(12)
    template, pages = rng.choice(VOCABULARY, 348).tolist(), []
    for i in range(1000):
        own = [f"p{i}w{k}" for k in range(52)]
        if i % 20 == 1:
            own[:20] = pages[-1][348:368]
        pages.append(template + own)
    frame = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(pages)], "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(frame).collect()}
    assert found == {i: i - 1 if i % 20 == 1 else i for i in range(1000)}


def test_a_large_class_is_joined_by_few_links(spark, monkeypatch):
    rng, pages = np.random.default_rng(15), []
    page = rng.choice(VOCABULARY, 300).tolist()
    for i in range(400):
        copy = list(page)
        copy[rng.integers(300)] = f"changed{i}"
        pages.append((i, " ".join(copy)))
    joined, components = [], near_duplicates.components
    monkeypatch.setattr(near_duplicates, "components", lambda links: joined.append(links.count()) or components(links))
    frame = spark.createDataFrame(pages, "doc_id long, text string")
    assert {r["class_id"] for r in near_duplicates.near_duplicate_classes(frame).collect()} == {0}
    assert sum(joined) <= 2 * len(pages)


def test_shared_words_equal_plain_counts():
    rng = np.random.default_rng(13)
    lists = [rng.integers(0, 300, rng.integers(1, 200)).astype(np.uint64) for _ in range(90)]
    found = near_duplicates.shared_words(lists)
    counts = [Counter(x.tolist()) for x in lists]
    assert all(found[i, j] == (counts[i] & counts[j]).total() for i in range(90) for j in range(90) if i != j)


def test_copies_with_changed_words_are_found(spark):
    rng = np.random.default_rng(14)
    pages, expected = [], {}
    for i in range(0, 600, 2):
        own = rng.choice(VOCABULARY, rng.integers(100, 500)).tolist()
        copy = list(own)
        for k in rng.choice(len(own), len(own) // 20, replace=False):
            copy[k] = f"changed{k}"
        pages += [(i, " ".join(own)), (i + 1, " ".join(copy))]
        expected |= {i: i, i + 1: i}
    frame = spark.createDataFrame(pages, "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(frame).collect()}
    missed = sum(found[i] != expected[i] for i in expected)
    assert missed <= 6 and all(found[i] in (i, expected[i]) for i in expected)


PATTERNS = {
    "assign": (r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def test_secrets_equal_a_plain_scan(spark):
    key = "AKIA" + "Z9" * 8
    rows = ["", None, "é token: short password = 'longenough1' " + "ab12" * 9, f"x{key}y {key}", 'API_KEY="' + "f0" * 20 + '"', "token=a token=b\nsecret:abcdefgh"]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in secrets.find_secrets(frame).collect()}
    for i, text in enumerate(rows):
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, (p, ok)) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if ok(m))
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans)
        assert found[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest() and found[i]["spans"] == listed
    masked = [r["text"] for r in secrets.without_secrets(frame).orderBy("doc_id").collect()]
    assert masked[1] is None and masked[3] == "x[secret]y [secret]" and masked[5] == "token=a token=b\n[secret]"


def test_randomness_tests_find_generated_tokens(spark):
    rng = np.random.default_rng(2)
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
    random = ["".join(rng.choice(letters, 64)) for _ in range(20)]
    plain = ["".join(rng.choice(VOCABULARY, 18))[:64] for _ in range(20)] + ["ab" * 32, "abcdefghijklmnopqrstuvwxyz" * 2]
    frame = spark.createDataFrame(list(enumerate(f"see {x} here" for x in random + plain)), "doc_id long, text string")
    found = {r["doc_id"] for r in secrets.find_secrets(frame).where("spans like 'random:4:%'").collect()}
    assert len(found & set(range(20))) >= 18 and not found - set(range(20))


def test_mix_meets_its_targets(docs, no_docs):
    found = mixing.words_taken(docs).toPandas()
    sizes = sorted(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in texts())
    assert sorted(found["size"]) == sizes and (found.taken <= 3 * found["size"]).all()
    for (_, target), held in found.groupby(["source_size", "target"]):
        assert held.taken.sum() == pytest.approx(target, rel=0.1, abs=64)
    assert mixing.target_sizes([10, 100, 1000], [1, 2, 3]) == [30.0, 300.0, 780.0]
    for n in (1, 2, 5, 100):
        assert sorted(mixing.permuted(np.arange(n), n, 1, 0)) == list(range(n))
    assert mixing.words_taken(no_docs).count() == 0
    unique = docs.dropDuplicates(["doc_id", "text"])
    mixed = mixing.mixed_documents(unique)
    taken = mixing.words_taken(unique).agg(F.sum("taken")).first()[0]
    assert mixed.columns == docs.columns and mixed.agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0] == taken


@pytest.mark.parametrize("size", [10**6, 10**10])
def test_shards_draw_at_random_from_any_number_of_slots(size):
    slots, rng = np.array([6 * size, 3 * size, 10, 0, size]), np.random.default_rng(8)
    taken = int(slots.sum()) // 4
    drawn = np.array([mixing.draw(slots, taken, rng) for _ in range(2000)])
    assert (drawn.sum(axis=1) == taken).all() and (drawn >= 0).all() and (drawn <= slots).all()
    share = slots / slots.sum()
    spread = np.sqrt(taken * share * (1 - share) * (1 - taken / slots.sum()))
    assert (np.abs(drawn.mean(axis=0) - taken * share) <= 5 * spread / np.sqrt(2000)).all()
    assert drawn.std(axis=0) == pytest.approx(spread, rel=0.1)


def test_mix_takes_passages_as_they_stand(spark):
    rng = np.random.default_rng(9)
    rows = [(i, "  " + "".join(f"w{i}x{k}" + str(rng.choice([" ", "\n\n    ", "\t"])) for k in range(300)), f"s{i % 3}") for i in range(30)]
    given = {i: text for i, text, _ in rows}
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r["text"] in given[r["doc_id"]] for r in mixed)
    assert any(r["text"] != given[r["doc_id"]] for r in mixed) and any(r["text"] == given[r["doc_id"]] for r in mixed)


def test_secrets_of_a_long_text_equal_a_plain_scan(spark):
    rng = np.random.default_rng(14)
    digits = list("0123456789abcdef")
    lines = ["".join(rng.choice(digits, 40)) + f"  é{i}" + (" token=longenough" if i % 7 == 0 else "") for i in range(2500)]
    text = "\n".join(lines) + " token=" + "0a" * 4000 + " end"
    frame = spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")
    spans = sorted((m.start(), k, m.end(), kind) for k, (kind, (p, ok)) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if ok(m))
    found = {r["doc_id"]: r for r in secrets.find_secrets(frame).collect()}
    listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans)
    assert found[1]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest() and found[2]["spans"] == ""
    expected, at = [], 0
    for a, _, b, _ in spans:
        expected += [text[at:a], "[secret]"] if a >= at else []
        at = max(at, b)
    masked = {r["doc_id"]: r["text"] for r in secrets.without_secrets(frame).collect()}
    assert masked == {1: "".join(expected) + text[at:], 2: "none"}


def labelled(spark, poor, n=120):
    rng = np.random.default_rng(4)
    rows = [(i, poor(rng, i) if i % 4 == 0 else " ".join(sentence(rng, 12) for _ in range(4))) for i in range(n)]
    marks = [(i, int(i % 4 > 0), int(i % 4 == 0)) for i in range(n) if i % 3]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(marks + [(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")


def test_quality_keeps_good_documents(spark, docs, no_docs):
    frame, labels = labelled(spark, lambda rng, i: "### %%% " * 40 + sentence(rng, 5))
    kept = {r["doc_id"] for r in quality.good_documents(frame, labels).collect()}
    good = {i for i in range(120) if i % 4}
    assert good <= kept and len(kept - good) <= 3
    assert quality.resample(docs, labels.limit(0)).where("kept").count() == len(texts())
    assert quality.resample(no_docs, labels).count() == 0


def test_toxicity_on_held_out_and_altered_insults(spark, no_docs):
    insults = ["blockhead", "nitwit", "dullard"]
    frame, labels = labelled(spark, lambda rng, i: f"{sentence(rng, 12)} You {insults[i // 12 % 3]} {sentence(rng, 5)}", 400)
    extra = spark.createDataFrame([(1000, "you b.l.o.c.k.h.e.a.d"), (1001, "you n i t w i t now"), (1002, "dullxard"), (1003, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(frame.union(extra), labels).collect()}
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    right = [found[i]["predicted"] == int(i % 4 == 0) for i in range(400) if found[i]["held_out"]]
    assert np.mean(right) >= 0.95
    assert [found[i]["predicted"] for i in range(1000, 1004)] == [1, 1, 1, 0]
    assert toxicity.score_toxicity(no_docs, labels).count() == 0


def test_licence_phrases_and_expressions(spark, docs):
    text = "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0 */\nUnder the MIT-License, under the mit license. CC BY-NC 4.0"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (3, 13, 21, "cc-by-nc,mit")
    assert row["labels"] == "apache-2.0,cc-by-nc,gpl-2.0-only,mit"
    assert licenses.evaluate_expression("GPL-2.0 WITH Classpath-exception-2.0") == (["gpl-2.0"], 0.5)
    assert licenses.evaluate_expression("((") == ([], 0.0)
    tags = "/* SPDX-License-Identifier: MIT */ a(); /* SPDX-License-Identifier: ISC */ " * 20_000
    assert licenses.scan_text(licenses.build_automaton(), tags.encode())[-2:] == ("isc,mit", 1.0)
    assert licenses.scan_licenses(docs).count() == len(texts())


@pytest.mark.parametrize(
    ("notice", "labels"),
    [
        ("it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or", "gpl-3"),
        ("the GNU General Public License\n * as published by the Free Software Foundation; either version 2\n * of the License, or", "gpl-2"),
        ("the GNU General Public License as published by the Free Software Foundation; version 2 of the License.", "gpl-2"),
        ("the GNU General Public License (GPL) version 3.", "gpl-3"),
        ("Licensed under the GNU General Public License v3.0.", "gpl-3"),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", "gpl-3"),
        ("the GNU Library General Public License as published by the Free Software Foundation; either version 2", "lgpl"),
        ("the GNU Lesser General Public License as published by the Free Software Foundation, either version 3", "lgpl"),
        ("the GNU Affero General Public License as published by the Free Software Foundation, either version 3", "agpl"),
        ("a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
        ("a Creative Commons Attribution-Non-Commercial-ShareAlike 2.0 license", "cc-by-nc"),
        ("the Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
        ("the Creative Commons Attribution-Share Alike 3.0 Unported license", "cc-by-sa"),
        ("a Creative Commons Attribution-NoDerivatives 4.0 International License", "cc-by-nd"),
        ("a Creative Commons Attribution-NoDerivs 3.0 Unported License", "cc-by-nd"),
        ("a Creative Commons Attribution-No Derivative Works 3.0 License", "cc-by-nd"),
        *((f"a Creative Commons Attribution {n} License", "cc-by") for n in ("1.0", "2.0", "2.5", "3.0", "4.0")),
        ("the terms of the Creative Commons Attribution License, which permits unrestricted use", "cc-by"),
        ("the Creative Commons Attribution (CC BY) license", "cc-by"),
        ("Creative Commons Zero v1.0 Universal", "cc0"),
        ("CC0 1.0 Universal", "cc0"),
    ],
)
def test_licence_notices_as_they_are_written(notice, labels):
    *_, base_labels, found, score = licenses.scan_text(licenses.build_automaton(), notice.encode())
    assert (base_labels, found) == ("", labels) and score == licenses.freedom(labels)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<head><title>T</title><p>Hello", "Hello"),
        ("<head><title>T</title>Hello <b>you</b>", "Hello you"),
        ("<html><head><meta charset=utf-8><style>p {}</style><noscript><img src=x>no</noscript><div>Hello</div>", "Hello"),
        ("<head><title>T</title><script>x</script></head><body>Hello", "Hello"),
    ],
)
def test_a_head_ends_where_text_begins(html, text):
    reader = web_archive.PageReader()
    reader.feed(html)
    reader.close()
    assert reader.text() == text and "".join(reader.title) in ("T", "")


def test_web_derivatives_name_their_source(spark):
    html = "<html><head><title>A &amp; B</title><script>x</script></head><body><p>One<br>two <a href='/c'>three</a></body>"
    pages = spark.createDataFrame([(1, "http://a.example/b", html), (2, None, None)], "page_id long, url string, html string")
    records = web_archive.derived_records(pages)
    meta, text = records.where("page_id = 1").orderBy(F.desc("record_type")).collect()
    assert text["block"] == "One\ntwo three" and text["refers_to"] == meta["refers_to"] and "http://a.example/c" in meta["block"]
    assert text["source_digest"] == web_archive.digest(html.encode()) and records.count() == 4
    import gzip

    member = web_archive.archive_members(records.where("page_id = 1 and record_type = 'conversion'"), "2024-01-01T00:00:00Z").first()["member"]
    head, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
    assert f"WARC-Refers-To: {text['refers_to']}".encode() in head and body == b"One\ntwo three\r\n\r\n"


@pytest.mark.parametrize("mark", ["<![x[", "<![>", "<![if IE]>", "<![endif]", "<![CDATA[x]]>", "<!", "<![", "</", "<!-", "<!x>", "<?", "&#xffffffff;", "&#"])
def test_malformed_marks_keep_their_page(mark):
    meta, text = (row[-1] for row in web_archive.derive("http://a.example/", f"<title>T</title><p>before {mark}> <p>after", "", "<urn:x>"))
    assert "before" in text and '"title": "T"' in meta
    if mark not in ("<!-", "</", "<?"):
        assert "after" in text
    web_archive.derive("http://a.example/", f"<p>{mark}", "", "<urn:x>")


def test_titles_of_drawings_and_base_addresses():
    html = "<title>Page</title><base href='/b/'><svg><title>Menu</title><text>t</text></svg><a href='c'>link</a>"
    meta, text = (row[-1] for row in web_archive.derive("http://a.example/x/y", html, "", "<urn:x>"))
    assert '"title": "Page"' in meta and "http://a.example/b/c" in meta and text == "tlink"


@pytest.mark.parametrize("spread", ["even", "three directions", "four coordinates"])
def test_links_are_found_however_neighbours_spread(spread):
    rng = np.random.default_rng(15)
    centres, aside = rng.normal(size=(1500, 64)), np.zeros((6000, 64))
    if spread == "even":
        aside = rng.normal(size=(6000, 64))
    elif spread == "three directions":
        aside = rng.normal(size=(6000, 3)) @ rng.normal(size=(3, 64))
    else:
        aside[:, :4] = rng.normal(size=(6000, 4))
    unit = centres[np.arange(6000) % 1500]
    unit = unit + aside * 0.2 * np.linalg.norm(unit, axis=1, keepdims=True) / np.linalg.norm(aside, axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    first, second = vector_duplicates.fit_codebook(unit[:, :32], 9), vector_duplicates.fit_codebook(unit[:, 32:], 9)
    reach = vector_duplicates.reach_for(unit, first, second)
    (i, a), (j, b) = vector_duplicates.least_distances(unit[:, :32], first), vector_duplicates.least_distances(unit[:, 32:], second)
    own, other = np.nonzero(np.triu(unit @ unit.T >= vector_duplicates.COSINE, 1))
    begins = np.minimum(a[own, i[other]] + b[own, j[other]], a[other, i[own]] + b[other, j[own]])
    assert len(own) > 1000 and (begins <= reach).mean() >= 0.999


def test_reach_is_measured_where_a_sample_misses_most_neighbours(spark, scratch, monkeypatch):
    rng = np.random.default_rng(12)
    centres = np.repeat(rng.normal(size=(600, 16)), 5, axis=0)
    vectors = centres + rng.normal(size=centres.shape) * 0.02
    spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)], "row long, embedding array<double>").write.parquet(f"{scratch}/vectors")
    monkeypatch.setattr(vector_duplicates, "SAMPLE_ROWS", 1000)
    first, second, reach = vector_duplicates._codebooks(spark.read.parquet(f"{scratch}/vectors"), len(vectors))[16]
    unit = vector_duplicates.directions(pa.array(list(vectors)))
    (i, a), (j, b) = vector_duplicates.least_distances(unit[:, :8], first), vector_duplicates.least_distances(unit[:, 8:], second)
    own, other = np.nonzero(np.triu(unit @ unit.T >= vector_duplicates.COSINE, 1))
    assert reach < vector_duplicates.MOST_REACH / 2
    assert (a[own, i[other]] + b[own, j[other]] <= reach).mean() > 0.99


def test_texts_to_learn_from_are_bounded_by_their_size(spark):
    rows = [(i, "x" * n, n) for i, n in ((1, 900), (2, 10), (3, 0), (4, 40), (5, 30), (5, 30), (6, 40))]
    texts = spark.createDataFrame(rows, "doc_id long, text string, size long")
    for characters, expected in ((10_000, [1, 2, 3, 4, 5, 5, 6]), (100, [2, 3, 4, 6]), (5, [3])):
        assert sorted(r["doc_id"] for r in toxicity.shortest_texts(texts, characters).collect()) == expected
    assert toxicity.shortest_texts(texts.limit(0), 5).count() == 0


def test_queries_in_several_hands_meet_all_rows(spark, monkeypatch):
    frame = spark.createDataFrame([r for r in vector_rows() if r[0] < 400], "vec_id long, embedding array<float>")
    whole = vector_search.nearest_vectors(frame, "vec_id % 4 = 0", 5).toPandas()
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 30)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 90)
    dealt = vector_search.nearest_vectors(frame, "vec_id % 4 = 0", 5).toPandas()
    both = whole.merge(dealt, on=["query_id", "vec_id"])
    assert len(whole) == len(dealt) == 500 and len(both) >= 490


def vector_rows() -> list[tuple]:
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * (0.05 if i % 2 else 0.5)).tolist()) for i in range(400)]
    rows += [(400, None), (401, [0.0] * 16), (402, [float("nan")] + [1.0] * 15), (403, []), (404, rows[7][1]), (405, rows[7][1]), (406, [1.0, 2.0])]
    return rows


def test_vector_search_and_links_equal_brute_force(spark):
    rows = vector_rows()
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, row int, cell string")
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if v and len(v) == 16 and np.isfinite(v).all() and any(v)]
    ids, vectors = np.array([i for i, _ in usable]), np.stack([v for _, v in usable])
    found = vector_search.nearest_vectors(frame, "vec_id % 20 = 0").toPandas()
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        expected = [i for i in ids[np.lexsort((ids, -scores))] if i != q][:20]
        assert len(set(expected) & set(found[found.query_id == q].vec_id)) >= 18

    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    roots = ids.copy()
    for _ in ids:
        roots = np.where(near, roots, 10**6).min(axis=1)
    links = {r["vec_id"]: r for r in vector_duplicates.linked_vectors(frame).collect()}
    assert {i: (links[i]["n_links"], links[i]["component_id"]) for i in ids} == {i: (n - 1, r) for i, n, r in zip(ids, near.sum(axis=1), roots, strict=True)}
    assert len(links) == len(rows) and all(links[i]["n_links"] == 0 and links[i]["kept"] for i in (400, 401, 402, 403, 406))
    assert vector_duplicates.linked_vectors(frame.limit(0)).count() == 0
    assert vector_search.nearest_vectors(frame.limit(0), "vec_id % 20 = 0").count() == 0


@pytest.mark.parametrize("unit", [1e-30, 1.0, 1e20, 1e100])
def test_nearest_vectors_of_any_magnitude(unit):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(900, 24)) * rng.choice([unit, unit / 50], (900, 1))
    bits, length, fit = vector_search.encode(vectors)
    rows = pa.table({"row": range(900), "vec_id": range(900), "embedding": pa.array(list(vectors)), "code": [x.tobytes() for x in bits], "length": length, "fit": fit})
    found = vector_search.nearest_in_block(rows.slice(0, 50), rows, 5).to_pandas()
    right = vectors[:50] @ vectors.T
    right[np.arange(50), np.arange(50)] = -np.inf
    best = np.argsort(-right, axis=1)[:, :5]
    assert (found.vec_id.to_numpy().reshape(50, 5) == best).mean() > 0.98


def test_pipeline_stages_hand_on_the_columns(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    step = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        step = stage(spark, step, scratch)
        assert step.columns == docs.columns
    assert corpus_pipeline.run(spark, scratch).count() > 0
