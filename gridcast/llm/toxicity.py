"""Score texts for toxicity with a subsequence string kernel.

Two words are alike if they share subsequences of three letters; gaps cost a
constant factor for each letter skipped, so an insult with letters put in,
left out or appended stays close to the plain one. Landmarks are word
beginnings typical of texts labelled toxic. They stand for the kernel's
whole space (Nystroem's method), in which a support vector machine is
trained on the most suspicious sentence of every labelled text.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from math import comb, log
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.shipping import ship_by_value
from gridcast.llm.common import saved, sized, table, texts_for_python

ship_by_value(__name__)

SAMPLE_ROWS = 3000  # of each label
SAMPLE_CHARACTERS = 50_000_000  # of all texts learned from
LANDMARKS = 64
LETTERS = 3
GAP = 0.5
WINDOW = 12
FLOOR = 0.6
REMEMBERED = 500_000
HELD_OUT = 5
MARKS = str.maketrans("", "", "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
SPACED = re.compile(r"(?<!\S)\w(?:[ ]\w(?!\S)){3,}")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")


def words_in(text: str) -> list[str]:
    """Lower-case words without marks; letters set apart by single spaces are joined."""
    return SPACED.sub(lambda m: m[0].replace(" ", ""), text.lower()).translate(MARKS).split()


def letter_codes(words: list[str]) -> np.ndarray:
    return np.array(words, dtype=f"<U{max(map(len, words))}").view(np.uint32).reshape(len(words), -1)


def letter_sets(codes: np.ndarray) -> np.ndarray:
    bits = np.where(codes > 0, np.uint64(1) << (codes % 61).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


def subsequence_kernel(words: np.ndarray, landmark: np.ndarray) -> np.ndarray:
    """Gap-weighted count of the three-letter subsequences that words share with one landmark."""
    n, t = len(words), len(landmark)
    before = np.ones((LETTERS, n, t + 1), np.float32)
    before[1:] = 0
    total = np.zeros(n, np.float32)
    for letter in words.T:
        equal = (letter[:, None] == landmark) * np.float32(GAP * GAP)
        total += (equal * before[LETTERS - 1, :, :-1]).sum(axis=1)
        for q in range(LETTERS - 1, 0, -1):
            run = np.zeros(n, np.float32)
            for j in range(t):
                run = GAP * run + equal[:, j] * before[q - 1, :, j]
                before[q, :, j + 1] = GAP * before[q, :, j + 1] + run
    return total


def likeness(words: list[str], landmarks: list[str]) -> np.ndarray:
    """How much of each landmark every word holds, from 0 to 1.

    Words may lack one in five of a landmark's different letters; those that
    lack more count as 0. Long words are read in overlapping windows.
    """
    out = np.zeros((len(words), len(landmarks)), np.float32)
    pieces, owners = [], []
    for i, word in enumerate(words):
        for at in range(0, max(1, len(word) - WINDOW // 2), WINDOW // 2):
            pieces.append(word[at : at + WINDOW])
            owners.append(i)
    if not pieces:
        return out
    codes, owners = letter_codes(pieces), np.array(owners)
    letters = letter_sets(codes)
    for k, landmark in enumerate(landmarks):
        own = letter_codes([landmark])
        near = np.flatnonzero(np.bitwise_count(letter_sets(own) & ~letters) <= len(set(landmark)) // 5)
        if len(near):
            found = subsequence_kernel(codes[near], own[0]) / subsequence_kernel(own, own[0])
            np.maximum.at(out[:, k], owners[near], np.minimum(found, 1))
    return out


class WordLikeness:
    """Landmark likeness of words, kept for the words that have any."""

    def __init__(self, landmarks: list[str]):
        self.landmarks, self.seen, self.near = landmarks, set(), {}

    def add(self, words: set[str]) -> None:
        if len(self.seen) > REMEMBERED:
            self.seen, self.near = set(), {}
        new = sorted(words - self.seen, key=len)
        for at in range(0, len(new), 50_000):
            part = new[at : at + 50_000]
            found = likeness(part, self.landmarks)
            for i in np.flatnonzero(found.max(axis=1, initial=0) >= FLOOR):
                self.near[part[i]] = np.where(found[i] >= FLOOR, found[i], 0)
        self.seen.update(new)

    def sentences(self, text: str) -> np.ndarray:
        """Features of the sentences that hold a word like a landmark."""
        found = []
        for sentence in SENTENCE_END.split(text):
            near = [self.near[w] for w in set(words_in(sentence)) if w in self.near]
            if near:
                found.append(np.max(near, axis=0))
        return np.array(found, np.float32).reshape(-1, len(self.landmarks))


def _without_copies(texts: list[set[str]], toxic: np.ndarray) -> tuple[list[set[str]], np.ndarray]:
    """Texts that share their four words of smallest checksum count once."""
    first: dict[tuple, int] = {}
    for i, words in enumerate(texts):
        first.setdefault(tuple(sorted(crc32(w.encode()) for w in words)[:4]), i)
    return [texts[i] for i in first.values()], toxic[list(first.values())]


def choose_landmarks(texts: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Word beginnings of four to ten letters that cover toxic texts and hardly occur in others."""
    texts, toxic = _without_copies(texts, toxic)
    starts = [{w[:n] for w in words for n in range(4, min(len(w), 10) + 1)} if bad else set() for words, bad in zip(texts, toxic, strict=True)]
    held = Counter(x for own in starts for x in own)
    clean: Counter = Counter()
    for words, bad in zip(texts, toxic, strict=True):
        if not bad:
            clean.update({w[:n] for w in words for n in range(4, min(len(w), 10) + 1)} & held.keys())
    # A beginning counts if chance would hardly put it into so many toxic texts and so few others.
    odds, limit = log(max(1, toxic.sum()) / len(toxic)), -log(20 * max(1, len(held)))
    pure = {x for x, n in held.items() if n * odds + log(comb(n + clean[x], n)) < limit}
    least = max(3, 0.01 * toxic.sum())
    chosen, open_texts = [], [own & pure for own in starts if own]
    while len(chosen) < LANDMARKS and open_texts:
        gains = Counter(x for own in open_texts for x in own)
        if not gains:
            break
        best, gain = max(gains.items(), key=lambda x: (x[1], held[x[0]], len(x[0]), x[0]))
        if gain < least:
            break
        chosen.append(best)
        open_texts = [own for own in open_texts if best not in own]
    # Further ones by how many toxic texts hold them, so that each insult has its own.
    for x in sorted(pure, key=lambda x: (-held[x], -len(x), x)):
        if len(chosen) >= LANDMARKS or held[x] < least:
            break
        if not any(x.startswith(y[:4]) or y.startswith(x[:4]) for y in chosen):
            chosen.append(x)
    return chosen


def fit_machine(features: np.ndarray, toxic: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Linear machine with squared hinge loss, both labels weighing alike; the last weight is the bias."""
    rows = np.hstack([features, np.ones((len(features), 1))])
    signs = np.where(toxic, 1.0, -1.0)
    weight = cost * len(toxic) / np.where(toxic, max(1, toxic.sum()), max(1, (~toxic).sum())) / 2
    weights = np.zeros(rows.shape[1])
    ridge = np.eye(rows.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        inside = signs * (rows @ weights) < 1
        own = rows[inside] * weight[inside, None]
        after = np.linalg.solve(ridge + own.T @ rows[inside], own.T @ signs[inside])
        if np.allclose(after, weights):
            break
        weights = after
    return weights


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> dict:
    """Landmarks, and weights on likeness to them, from labelled texts."""
    words = [set(words_in(text)) for text in texts]
    landmarks = choose_landmarks(words, toxic)
    if not landmarks or toxic.all():
        return {"landmarks": [], "weights": np.zeros(0), "bias": -2.0}
    memory = WordLikeness(landmarks)
    memory.add(set().union(*words))
    features = np.zeros((len(texts), len(landmarks)))
    for i, text in enumerate(texts):
        found = memory.sentences(text)
        if len(found):
            features[i] = found[found.sum(axis=1).argmax()]
    values, vectors = np.linalg.eigh(np.add(likeness(landmarks, landmarks), likeness(landmarks, landmarks).T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    machine = fit_machine(features @ root, toxic)
    return {"landmarks": landmarks, "weights": root @ machine[:-1], "bias": float(machine[-1])}


def _fitted(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values(["doc_id", "text"])
    return pd.DataFrame({"model": [pickle.dumps(fit_toxicity(frame["text"].tolist(), frame["toxic"].to_numpy() == 1))]})


def _scored(model):
    def run(batches):
        own = model.value
        memory = WordLikeness(own["landmarks"])
        for batch in batches:
            margins = np.full(len(batch), own["bias"])
            texts = [x.as_py() or "" for x in batch.column("text")]
            for begin in range(0, len(texts) if own["landmarks"] else 0, 500):
                words = [set(words_in(text)) for text in texts[begin : begin + 500]]
                memory.add(set().union(*words))
                for i, held in enumerate(words, begin):
                    if not memory.near.keys().isdisjoint(held):
                        margins[i] += (memory.sentences(texts[i]) @ own["weights"]).max(initial=0)
            score = 1 / (1 + np.exp(-3 * margins))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return run


def shortest_texts(texts: DataFrame, characters: int) -> DataFrame:
    """Rows of a small table ``texts (doc_id, text, size)``, the shortest first, as many as have ``characters`` in all.

    Only ids and sizes are put in order, and rows with one id stay together.
    """
    ids = texts.groupBy("doc_id").agg(F.sum("size").alias("size"))
    total = F.sum("size").over(Window.orderBy("size", "doc_id"))
    return texts.join(ids.select("doc_id", total.alias("total")).where(F.col("total") <= characters), "doc_id", "left_semi")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs (doc_id, text)`` after learning from ``labels (doc_id, toxic)``.

    One row per document: ``doc_id, held_out, score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.5). Documents whose ``held_out`` is
    true, a fifth by the checksum of their id, are never learned from; the
    others give at most about SAMPLE_ROWS texts of each label, and of these the
    longest are left out if all have more than SAMPLE_CHARACTERS. Null and empty
    texts get the score of a text without suspicious words; without labels of
    both kinds all texts do. Other columns play no part.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0, F.lit(False))
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(~held_out)
    marks = saved(marks, "toxic-labels")
    counts = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    share = F.when(F.col("toxic") == 1, SAMPLE_ROWS / max(1, counts.get(1, 0))).otherwise(SAMPLE_ROWS / max(1, counts.get(0, 0)))
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sized(marks.where(chance < share)), "doc_id")
    sample = shortest_texts(saved(sample.withColumn("size", F.length("text").cast("long")), "labelled-texts"), SAMPLE_CHARACTERS)
    fitted = sample.withColumn("part", F.lit(0)).groupBy("part").applyInPandas(_fitted, "model binary").first()
    model = pickle.loads(fitted["model"]) if fitted else {"landmarks": [], "weights": np.zeros(0), "bias": -2.0}

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    scored = texts_for_python(docs, "doc_id", "text").mapInArrow(_scored(spark.sparkContext.broadcast(model)), f"doc_id {doc_type}, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    return score_toxicity(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
