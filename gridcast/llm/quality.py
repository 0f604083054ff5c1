"""Select documents that read like good ones, by importance resampling.

Two generative models of hashed n-grams are counted: one of all documents,
one of documents labelled good. A document's weight is the ratio of its
probabilities under the two. Documents are then drawn without replacement in
proportion to their weights, by taking the largest keys of log weight plus
Gumbel noise.

N-grams are of three kinds: words, pairs of words, and triples of token
shapes. A shape says whether a token is a word, a number or marks, how it is
capitalised, how long it is and whether it repeats one just before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.shipping import ship_by_value
from gridcast.llm.common import saved, sized, table, texts_for_python
from gridcast.llm.words import WORD, Tokens, mix, parts, text_buffer

ship_by_value(__name__)

BUCKETS = 8192
GRAMS = 3
SMOOTHING = 20.0
STEPS = 4096


def gram_buckets(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of a batch's n-grams, and the text of each; kinds have ranges of their own."""
    hashes, n = tokens.hashes, len(tokens.hashes)
    text = np.repeat(np.arange(len(tokens.bounds) - 1), np.diff(tokens.bounds))
    again = np.zeros(n, bool)
    again[1:] |= hashes[1:] == hashes[:-1]
    again[2:] |= hashes[2:] == hashes[:-2]
    case = np.minimum(tokens.uppers, 2) + (tokens.uppers == tokens.sizes)
    size = np.minimum(tokens.sizes, 15) // 4
    shape = np.where(tokens.kinds == WORD, 64 + case * 8 + size, hashes % np.uint64(32)).astype(np.uint64) * np.uint64(2) + again
    pair = hashes[:-1] * np.uint64(3) + hashes[1:]
    triple = shape[:-2] * np.uint64(1 << 20) + shape[1:-1] * np.uint64(1 << 10) + shape[2:]
    found, owners = [], []
    for kind, grams in enumerate((hashes, pair, triple)):
        inside = text[: len(grams)] == text[kind : kind + len(grams)]
        found.append((mix(grams[inside]) % np.uint64(BUCKETS)).astype(np.int64) + kind * BUCKETS)
        owners.append(text[: len(grams)][inside])
    return np.concatenate(found), np.concatenate(owners)


def _counted(batches):
    """Counts of a task's n-grams: in all its texts, and in those labelled good."""
    counts = np.zeros((2, GRAMS * BUCKETS), np.int64)
    for batch in parts(batches):
        buckets, owners = gram_buckets(Tokens(*text_buffer(batch.column("text"))))
        good = batch.column("good").to_numpy(zero_copy_only=False).astype(bool)
        counts[0] += np.bincount(buckets, minlength=GRAMS * BUCKETS)
        counts[1] += np.bincount(buckets[good[owners]], minlength=GRAMS * BUCKETS)
    held = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(counts[0][held]), pa.array(counts[1][held])], ["bucket", "raw", "target"])


def fit_ratios(docs: DataFrame, good_ids: DataFrame) -> np.ndarray:
    """Log ratio of the two models for every bucket; the model's size is fixed."""
    marked = docs.join(good_ids, docs.doc_id == good_ids.good_id, "left").select("text", F.col("good_id").isNotNull().alias("good"))
    counts = marked.mapInArrow(_counted, "bucket int, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.zeros((2, GRAMS, BUCKETS))
    raw.reshape(-1)[counts["bucket"].to_numpy()] = counts["raw"]
    target.reshape(-1)[counts["bucket"].to_numpy()] = counts["target"]
    raw += 0.5
    raw /= raw.sum(axis=1, keepdims=True)
    # Counts of good texts are smoothed towards the model of all texts.
    smoothed = target + SMOOTHING * BUCKETS * raw
    return np.log(smoothed / smoothed.sum(axis=1, keepdims=True) / raw).ravel()


def _weighed(ratios):
    def run(batches):
        for batch in parts(batches):
            buckets, owners = gram_buckets(Tokens(*text_buffer(batch.column("text"))))
            weights = np.bincount(owners, weights=ratios.value[buckets], minlength=len(batch))
            yield batch.drop_columns(["text"]).append_column("log_weight", pa.array(weights))

    return run


def best_cut(weights: DataFrame, good_ids: DataFrame, poor_ids: DataFrame) -> float:
    """The log weight that best tells labelled good documents from poor ones.

    Both kinds count alike. Weights are compared on a signed logarithmic
    scale in a fixed number of steps; without poor labels nothing is cut.
    """
    step = F.round(F.signum("log_weight") * F.log1p(F.abs("log_weight")) * 100).cast("int").alias("step")
    marked = weights.join(good_ids.select(F.col("good_id").alias("doc_id"), F.lit(1).alias("good")).union(poor_ids.select("poor_id", F.lit(0))), "doc_id")
    rows = sorted(marked.groupBy(step).agg(F.sum("good"), F.count("*")).collect())
    good, poor = sum(r[1] for r in rows), sum(r[2] - r[1] for r in rows)
    if not good or not poor:
        return -np.inf
    best, cut, lost, caught = 0.0, -np.inf, 0, 0
    for place, kept, n in rows:
        lost, caught = lost + kept, caught + n - kept
        if caught / poor - lost / good > best:
            best, cut = caught / poor - lost / good, (place + 0.5) / 100
    return float(np.sign(cut) * np.expm1(abs(cut)))


def kth_key(keys: DataFrame, k: int) -> float:
    """The k-th largest ``key``, by narrowing a range in a few counting passes."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while low < high:
        width = (high - low) / STEPS
        if low + width in (low, high):
            break
        bins = keys.where(F.col("key").between(low, high)).groupBy(F.least(F.lit(STEPS - 1), F.floor((F.col("key") - low) / width)).alias("bin"))
        for row in bins.agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy(F.desc("bin")).collect():
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Draw the documents of ``docs (doc_id, text)`` that read like those labelled good.

    ``labels (doc_id, quality)`` marks some documents good (1) or poor (0).
    One row per document: ``doc_id, text_hash, log_weight, key`` and
    ``kept``. As many are kept as weigh at least the cut that best separates
    the labels, those with the largest keys; equal keys share their fate. All
    are kept if either label is missing. Null and empty texts weigh 0 in the
    log; repeated rows are drawn alike; other columns are left out.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    good_ids = sized(saved(marks.where("quality = 1").select(F.col("doc_id").alias("good_id")), "good"))
    poor_ids = saved(marks.where("quality = 0").select(F.col("doc_id").alias("poor_id")), "poor")
    own = texts_for_python(docs, "doc_id", "text")
    ratios = docs.sparkSession.sparkContext.broadcast(fit_ratios(own, good_ids))
    hashed = own.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    weights = hashed.mapInArrow(_weighed(ratios), f"doc_id {doc_type}, text_hash long, log_weight double")
    chance = (F.pmod(F.xxhash64("doc_id", "text_hash", F.lit("draw")), F.lit(1 << 52)) + 0.5) / (1 << 52)
    weights = saved(weights.withColumn("key", F.col("log_weight") - F.log(-F.log(chance))), "weights")

    k = weights.where(F.col("log_weight") >= best_cut(weights, good_ids, poor_ids)).count()
    least = kth_key(weights, k) if k else float("inf")
    return weights.withColumn("kept", F.col("key") >= least)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of ``docs`` that ``resample`` keeps, all columns as they are."""
    kept = resample(docs, labels).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    kept = saved(kept.distinct(), "kept")
    return docs.join(sized(kept), F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_hash")), "left_semi")


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights of all documents, and which of them a draw of good ones keeps."""
    return resample(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
