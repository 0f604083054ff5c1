"""Ranked search for words: the best documents for each of many text queries.

A document's score for a query is the sum, over the query's terms, of the
term's weight times a factor that grows with the term's occurrences and
falls with the document's length. Bitmaps tell which documents hold a term.
For each query they form a mask per document, and documents with equal masks
are a group with one greatest possible score. Groups are scored from the most
promising on, until no further one could reach the results.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.shipping import ship_by_value
from gridcast.llm.common import saved, table, texts_for_python
from gridcast.llm.words import parts, words_of

ship_by_value(__name__)

LENGTH_PERCENT = 75
QUERY_TERMS = 200_000
CELLS = 1 << 22


def _query_terms(batches):
    for batch in filter(len, batches):
        words, bounds = words_of(batch.column("text"))
        terms = [np.unique(words[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:], strict=False)]
        ids = np.repeat(np.arange(len(terms)), [len(x) for x, _ in terms])
        both = [np.concatenate(x) for x in zip(*terms, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids)), pa.array(both[0].view(np.int64)), pa.array(both[1])], ["query_id", "term", "times"])


def _indexed(vocabulary):
    """Each document's length in terms, and the terms of the vocabulary it holds with their occurrences."""

    def run(batches):
        known = vocabulary.value
        for batch in parts(batches):
            words, bounds = words_of(batch.column("text"))
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            hit = known[at] == words
            row = np.repeat(np.arange(len(batch)), np.diff(bounds))
            found, times = np.unique(row[hit] * len(known) + at[hit], return_counts=True)
            ends = pa.array(np.searchsorted(found, np.arange(len(batch) + 1) * len(known)).astype(np.int32))
            terms = pa.ListArray.from_arrays(ends, pa.array((found % len(known)).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(bounds)), terms, pa.ListArray.from_arrays(ends, pa.array(times))], ["doc_id", "n", "terms", "times"])

    return run


def _holders(size: int):
    def run(batches):
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("terms").flatten(), minlength=size)
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(terms.astype(np.int32)), pa.array(held[terms])], ["term", "held"])

    return run


class BestDocuments:
    """The best documents of one query among those seen so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, limit: int):
        self.terms, self.weights, self.limit = terms, weights, limit
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def look_through(self, held: np.ndarray, factors: np.ndarray, highest: np.ndarray, docs: np.ndarray) -> None:
        """Take in a block of documents.

        ``held`` has a bitmap over the documents for every term, ``factors``
        the terms' factors by document, ``highest`` their maxima.
        """
        bits = np.unpackbits(held[self.terms], axis=1, count=len(docs))
        packed = np.packbits(bits, axis=0).T
        masks = np.zeros((len(docs), -(-packed.shape[1] // 8) * 8), np.uint8)
        masks[:, : packed.shape[1]] = packed
        words = masks.view(np.uint64)
        keys = words.ravel() if words.shape[1] == 1 else masks.view(f"V{masks.shape[1]}").ravel()
        _, first, group = np.unique(keys, return_index=True, return_inverse=True)
        bounds = (self.weights * highest[self.terms]) @ bits[:, first].astype(np.int64)
        promise = bounds[group]
        order = np.argsort(-promise, kind="stable")
        begin, step = 0, 4 * self.limit
        while begin < len(order):
            least = self.scores[-1] if len(self.scores) == self.limit else 1
            end = begin + step
            if end < len(order):
                end = begin + int(np.searchsorted(-promise[order[begin:]], -promise[order[end]], side="right"))
            chosen = order[begin:end]
            chosen = chosen[promise[chosen] >= least]
            if not len(chosen):
                break
            self._add(factors[np.ix_(chosen, self.terms)] @ self.weights, docs[chosen])
            begin, step = end, 2 * step

    def _add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate((self.scores, scores)), np.concatenate((self.docs, docs))
        best = np.lexsort((docs, -scores))[: self.limit]
        best = best[scores[best] > 0]
        self.scores, self.docs = scores[best], docs[best]


def _ranked(queries, size: int, n_docs: int, n_terms: int, limit: int):
    """The best documents of a task's part of the index, for every query."""
    last = np.iinfo(np.int64).max

    def run(batches):
        best = [(query, BestDocuments(*terms, limit)) for query, *terms in queries.value]
        rows = max(64, CELLS // size)
        for whole in batches:
            for begin in range(0, len(whole), rows):
                batch = whole.slice(begin, rows)
                docs = batch.column("doc_id").cast(pa.int64()).fill_null(last).to_numpy()
                lengths = batch.column("n").to_numpy()
                row = np.repeat(np.arange(len(batch)), batch.column("terms").value_lengths().to_numpy())
                terms, times = batch.column("terms").flatten().to_numpy(), batch.column("times").flatten().to_numpy()
                norms = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * n_docs // max(n_terms, 1)
                factors = np.zeros((len(batch), size), np.int64)
                factors[row, terms] = 1_000_000_000 * times // (1000 * times + 8 * norms[row])
                held = np.packbits(factors.T > 0, axis=1)
                for _, found in best:
                    found.look_through(held, factors, factors.max(axis=0), docs)
        for query, found in best:
            if len(found.docs):
                docs = pa.array(found.docs, mask=found.docs == last)
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(docs), pa.int64()), docs, pa.array(found.scores)], ["query_id", "doc_id", "score"])

    return run


def _query_blocks(terms: DataFrame) -> list[DataFrame]:
    """Queries dealt into blocks of about ``QUERY_TERMS`` terms."""
    blocks = -(-terms.count() // QUERY_TERMS)
    return [terms.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == i) for i in range(blocks)]


def best_documents(docs: DataFrame, queries: DataFrame, limit: int = 10) -> DataFrame:
    """Rank ``docs (doc_id, text)`` for each of ``queries (query_id, text)``.

    Returns ``query_id, rank, doc_id, score`` for the ``limit`` highest scores
    above 0; equal scores rank by ascending ``doc_id``, a null one last. Ids are whole
    numbers. Terms are runs of letters, digits and characters beyond ASCII;
    only A to Z count as lower case. They are told apart by 64-bit hashes.
    Repeated terms of a query count as often. A repeated row of documents is a
    document of its own; a repeated row of queries counts once, and different
    texts under one ``query_id`` make one query. Null and empty texts have no
    terms and match nothing, as do empty tables; other columns are left out.
    Any number of queries is handled, in blocks that each read the texts once.
    """
    spark = docs.sparkSession
    rows = texts_for_python(queries.select("query_id", "text").distinct(), F.col("query_id").cast("long"), "text")
    asked = saved(rows.mapInArrow(_query_terms, "query_id long, term long, times long"), "query-terms")
    found = [_search(docs, block, limit) for block in _query_blocks(asked)]
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = spark.createDataFrame([], "query_id long, doc_id long, score long")
    for part in found:
        best = best.unionByName(part)
    return best.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= limit).select("query_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, asked: DataFrame, limit: int) -> DataFrame:
    """Candidates for one block of queries: the best of every part of the index."""
    context = docs.sparkSession.sparkContext
    terms_of = defaultdict(lambda: defaultdict(int))
    for r in asked.collect():
        terms_of[r["query_id"]][r["term"]] += r["times"]
    known = np.unique(np.array([t for terms in terms_of.values() for t in terms], np.int64).view(np.uint64))
    texts = texts_for_python(docs, F.col("doc_id").cast("long"), "text")
    index = texts.mapInArrow(_indexed(context.broadcast(known)), "doc_id long, n long, terms array<int>, times array<long>")
    index = saved(index, "term-index")

    n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(known), np.int64)
    for r in index.mapInArrow(_holders(len(known)), "term int, held long").groupBy("term").agg(F.sum("held").alias("held")).collect():
        holders[r["term"]] = r["held"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1))) for held in holders.tolist()], np.int64)

    wanted = []
    for query, terms in terms_of.items():
        at = np.searchsorted(known, np.array(list(terms), np.int64).view(np.uint64))
        wanted.append((query, at, weights[at] * np.array(list(terms.values()), np.int64)))
    ranked = _ranked(context.broadcast(wanted), len(known), n_docs, n_terms, limit)
    return index.mapInArrow(ranked, "query_id long, doc_id long, score long")


def documents_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = table(spark, base_dir, "benchmark").withColumnRenamed("item_id", "query_id")
    return best_documents(table(spark, base_dir, "documents"), items).withColumnRenamed("query_id", "item_id")
