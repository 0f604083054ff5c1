"""Near-duplicate documents by order min-hashing and banded alignment.

Two texts are alike when their words align well: with L words matched in
order, similarity is L / (n + m - L), the Jaccard measure with order kept.
Candidates come from order min-hashing of five-word shingles: each sketch
takes the few shingles with the smallest hashes, repeats told apart by their
occurrence number, and keeps them in text order, so texts meet only if they
share shingles in the same sequence. Each text is first compared with one
central text, then, where a bucket still holds several classes, with a few
more of other classes; what is left after that is compared in blocks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.shipping import ship_by_value
from gridcast.llm.common import SMALL_BATCH_BYTES, components, saved, sized, table, texts_for_python
from gridcast.llm.words import mix, parts, words_of

ship_by_value(__name__)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 24
KEPT = 3
STRIP = 4096
# A block's words; every text counts as some more, so that short ones don't make it wide.
BLOCK_SIZE = 1 << 20
TEXT_SIZE = 512
RARE = 32
_SEEDS = np.random.default_rng(5).integers(1, 1 << 62, SKETCHES, dtype=np.uint64)[:, None] | np.uint64(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the runs of five words; a shorter text is one shingle."""
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        out = out * np.uint64(0x100000001B3) + words[i : i + n]
    return mix(out)


def labelled(items: np.ndarray) -> np.ndarray:
    """Tell repeats apart: each hash combined with how often it occurred before."""
    order = np.argsort(items, kind="stable")
    ranked = items[order]
    first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    nth = np.arange(len(items)) - np.repeat(first, np.diff(first, append=len(items)))
    out = np.empty_like(items)
    out[order] = mix(ranked + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return out


def order_sketches(items: np.ndarray) -> np.ndarray:
    """One key per sketch: its smallest labelled shingles in text order."""
    marked = labelled(items)
    if len(items) > KEPT:
        hashed = marked[None, :] * _SEEDS
        hashed ^= hashed >> np.uint64(32)
        least = np.sort(np.argpartition(hashed, KEPT - 1, axis=1)[:, :KEPT], axis=1)
    else:
        least = np.broadcast_to(np.arange(len(items)), (SKETCHES, len(items)))
    keys = np.zeros(SKETCHES, np.uint64)
    for column in marked[least].T:
        keys = mix(keys * np.uint64(0x100000001B3) + column)
    return keys.view(np.int64)


def _word_print(words: np.ndarray, text: pa.StringScalar) -> bytes:
    content = words.tobytes() if len(words) else (text.as_py() or "").encode()
    return hashlib.blake2b(content, digest_size=16).digest()


def _sketched(batches):
    for batch in parts(batches):
        column = batch.column("text")
        words, bounds = words_of(column)
        prints, sizes, keys = [], [], []
        for i in range(len(batch)):
            own = words[bounds[i] : bounds[i + 1]]
            prints.append(_word_print(own, column[i]))
            sizes.append(len(own))
            keys.append(order_sketches(shingles(own)) if len(own) else [])
        columns = [pa.array(prints, pa.binary()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("doc_id", "text_hash")), *columns], ["doc_id", "text_hash", "print", "size", "keys"])


def _worded(batches):
    """Word sequences of the texts asked for, as unsigned 32-bit bytes."""
    for batch in parts(batches):
        column = batch.column("text")
        words, bounds = words_of(column)
        items = [words[bounds[i] : bounds[i + 1]].astype("<u4").tobytes() for i in range(len(batch))]
        yield pa.RecordBatch.from_arrays([batch.column("print"), pa.array(items, pa.binary())], ["print", "items"])


def aligned(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> float:
    """Similarity of two word sequences if it reaches ``similarity``, else 0.

    The longest common subsequence is computed a row at a time on the bits of
    whole numbers. Sequences that are alike enough differ by a bounded number
    of words, so only a diagonal band that wide is looked at. A word's
    places are kept in short strips, so memory grows with the length alone.
    """
    n, m = len(a), len(b)
    if min(n, m) < similarity * max(n, m):
        return 0.0
    need = similarity * (n + m) / (1 + similarity)
    if len(np.intersect1d(labelled(a), labelled(b), assume_unique=True)) < need - 1e-9:
        return 0.0
    short = min(n, m)
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[n - short + head :][::-1] != b[m - short + head :][::-1])
    tail = int(differ[0]) if len(differ) else short - head
    a, b = a[head : n - tail], b[head : m - tail]
    common = head + tail
    if common + min(len(a), len(b)) < need - 1e-9:
        return 0.0
    if len(a) and len(b):
        band = int(n + m - 2 * need) + 1
        places: dict[int, dict[int, int]] = {}
        for j, item in enumerate(b.tolist()):
            strips = places.setdefault(item, {})
            strips[j // STRIP] = strips.get(j // STRIP, 0) | (1 << j % STRIP)
        full = (1 << (2 * band + 1)) - 1
        row, base = full, 0
        for i, item in enumerate(a.tolist()):
            low = i - band
            if low > 0:
                base += not row & 1
                row = (row >> 1) | (1 << (2 * band))
            match = 0
            strips = places.get(item)
            if strips:
                low = max(low, 0)
                for strip in range(low // STRIP, (low + 2 * band) // STRIP + 1):
                    at = strip * STRIP - low
                    bits = strips.get(strip, 0)
                    match |= bits << at if at >= 0 else bits >> -at
            if match:
                match &= full
                hit = row & match
                row = ((row + hit) | (row & ~match)) & full
        common += base + (2 * band + 1) - row.bit_count()
    found = common / (n + m - common)
    return found if found >= similarity - 1e-12 else 0.0


def _verified(batches):
    for batch in batches:
        sides = [[np.frombuffer(x.as_buffer(), "<u4").astype(np.uint64) for x in batch.column(side)] for side in ("items_a", "items_b")]
        scores = pa.array([aligned(a, b) for a, b in zip(*sides, strict=True)], pa.float64())
        found = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), scores], ["a", "b", "similarity"])
        yield found.filter(pc.greater(scores, 0))


def _buckets(texts: DataFrame) -> DataFrame:
    """Texts by the sketches they share with others: ``n`` texts have the same, ``weight`` sums that for a text."""
    held = texts.select("print", "size", F.posexplode("keys").alias("band", "key"))
    buckets = held.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    held = saved(held.join(buckets, ["band", "key"]), "buckets")
    return saved(held.join(held.groupBy("print").agg(F.sum("n").alias("weight")), "print"), "weights")


def _met(held: DataFrame, *group: str) -> DataFrame:
    """Texts with the centre of their group, the text that most others share sketches with.

    Left out are texts of the centre's own class (``root``) and those whose
    length alone keeps them from being like it.
    """
    centre = held.groupBy(*group).agg(F.max(F.struct("weight", "print", "size", "root")).alias("centre"))
    alike = f"least(size, centre.size) >= {SIMILARITY} * greatest(size, centre.size)"
    return held.join(centre, list(group)).where(f"root <> centre.root and {alike}").select("print", F.col("centre.print").alias("other"), "centre.weight")


def _pairs(met: DataFrame) -> DataFrame:
    return met.select(F.least("print", "other").alias("a"), F.greatest("print", "other").alias("b")).distinct()


def _first_candidates(held: DataFrame) -> DataFrame:
    """One pair per text: with the centre that it shares most sketches with.

    Most copies of a large class join it by this one link each.
    """
    met = _met(held.withColumn("root", F.col("print")), "band", "key")
    shared = met.groupBy("print", "other").agg(F.count("*").alias("shared"), F.max("weight").alias("weight"))
    return _pairs(shared.groupBy("print").agg(F.max(F.struct("shared", "weight", "other")).alias("best")).select("print", "best.other"))


def _mixed(held: DataFrame, roots: DataFrame) -> DataFrame:
    """``held`` with each text's class, ``root``: only the buckets that hold several classes."""
    held = held.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print")).drop("node")
    buckets = held.groupBy("band", "key").agg(F.min("root").alias("first"), F.max("root").alias("last")).where("first < last")
    return held.join(buckets.select("band", "key"), ["band", "key"])


def _further_candidates(mixed: DataFrame) -> DataFrame:
    """Pairs of texts that share a sketch but no class yet: each with its bucket's centre and with a nearer neighbour.

    Large buckets are dealt into hands of about eight texts with a centre each,
    so most texts far from the bucket's centre meet others like them. This joins
    the bulk of every class; ``_meetings`` leads to the links that it leaves out.
    """
    dealt = mixed.withColumn("hand", F.expr("pmod(xxhash64(print, band), greatest(1, n div 8))"))
    return _pairs(_met(dealt, "band", "key").union(_met(dealt, "band", "key", "hand")))


def _meetings(mixed: DataFrame) -> DataFrame:
    """Deal the buckets that hold several classes into blocks, and every two blocks of a bucket into a meeting.

    Buckets of the same texts count once. One row per text and meeting:
    ``band, key, low, high`` (the meeting), ``block``, ``print``, ``root``.
    """
    mixed = mixed.select("print", "size", "band", "key", "root")
    buckets = mixed.groupBy("band", "key").agg(F.count("*").alias("n"), F.sum("size").alias("total"), F.bit_xor(F.xxhash64("print")).alias("members"))
    buckets = buckets.groupBy("n", "total", "members").agg(F.min(F.struct("band", "key")).alias("bucket"))
    buckets = buckets.select("bucket.*", F.expr(f"(total + n * {TEXT_SIZE}) div {BLOCK_SIZE} + 1").alias("blocks"))
    dealt = mixed.join(buckets, ["band", "key"]).withColumn("block", F.pmod(F.xxhash64("print", "band"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return dealt.select("band", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "print", "root")


def shared_words(texts: list[np.ndarray]) -> np.ndarray:
    """How many words every two texts have in common, repeats told apart."""
    owners = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    marks = np.concatenate([labelled(x) for x in texts])
    order = np.argsort(marks, kind="stable")
    owners, marks = owners[order], marks[order]
    _, column, counts = np.unique(marks, return_inverse=True, return_counts=True)
    times = counts[column]
    shared = np.zeros((len(texts), len(texts)), np.float32)
    # Rare words are paired one by one, the others as columns of a matrix.
    few = (times > 1) & (times <= RARE)
    rows, columns = owners[few], column[few]
    for step in range(1, RARE):
        same = np.flatnonzero(columns[step:] == columns[:-step])
        if not len(same):
            break
        np.add.at(shared, (rows[same], rows[same + step]), 1)
    shared += shared.T
    many = np.flatnonzero(times > RARE)
    _, columns = np.unique(column[many], return_inverse=True)
    rows = owners[many]
    for begin in range(0, int(columns.max(initial=-1)) + 1, 2048):
        low, high = np.searchsorted(columns, (begin, begin + 2048))
        part = np.zeros((len(texts), 2048), np.float32)
        part[rows[low:high], columns[low:high] - begin] = 1
        shared += part @ part.T
    return shared


def _linked(meeting: pa.Table) -> pa.Table:
    """Links that join the classes of a meeting's texts; two texts of one class need none."""
    texts = [np.frombuffer(x.as_buffer(), "<u4").astype(np.uint64) for x in meeting["items"]]
    prints, block = meeting["print"].to_pylist(), meeting["block"].to_numpy()
    classes = meeting["root"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    within = meeting["low"][0] == meeting["high"][0]
    sizes, shared, links = np.array([len(x) for x in texts]), shared_words(texts), []
    for i in range(len(texts)):
        enough = shared[i, :i] >= SIMILARITY * (sizes[i] + sizes[:i]) / (1 + SIMILARITY) - 1e-6
        for j in np.flatnonzero(enough & (within | (block[:i] != block[i]))):
            if classes[i] != classes[j] and aligned(texts[i], texts[j]):
                classes[classes == classes[j]] = classes[i]
                links.append((prints[i], prints[j]))
    return pa.table([pa.array([x[k] for x in links], pa.binary()) for k in (0, 1)], ["a", "b"])


def _alike(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``pairs`` of texts whose words align."""
    side = {x: items.select(F.col("print").alias(x), F.col("items").alias(f"items_{x}")) for x in "ab"}
    both = saved(pairs, "pairs").join(side["a"], "a").join(side["b"], "b").select("a", "b", "items_a", "items_b")
    return saved(both.mapInArrow(_verified, "a binary, b binary, similarity double").select("a", "b"), "near-links")


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Classes after more ``links``: a class so far takes part by one link per text, not by all that made it."""
    return components(links.union(roots.select("node", "root"))) if links.limit(1).count() else roots


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Group ``docs (doc_id, text)`` whose texts are alike.

    One row per document: ``doc_id, class_id`` (smallest doc_id of its
    class), ``copies`` (documents in the class), ``kept`` (true for one
    document of each class) and ``text_hash`` (of the text as it stands). Texts
    with the same words are copies; so are equal texts without words, null
    counting as empty. Documents link where their words align at a similarity
    of 0.8 or more, and a class is all that links connect. Repeated rows get a row each, and one of
    them is kept; rows whose doc_id is null keep their class but never name it
    unless all are null. Other columns are left out.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    texts_in = texts_for_python(docs, "doc_id", "text", F.xxhash64("text").alias("text_hash"), batch_bytes=SMALL_BATCH_BYTES)
    sketched = saved(texts_in.mapInArrow(_sketched, f"doc_id {doc_type}, text_hash long, print binary, size long, keys array<long>"), "sketches")
    same = sketched.groupBy("print").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.max("size").alias("size"), F.max("keys").alias("keys"))
    same = saved(same, "texts")
    held = _buckets(same)

    wanted = saved(same.join(held.select("print").distinct(), "print").select("print", "first.*"), "wanted")
    here = texts_in.join(sized(wanted), texts_in.doc_id.eqNullSafe(wanted.doc_id) & (texts_in.text_hash == wanted.text_hash))
    items = saved(here.select("print", "text").mapInArrow(_worded, "print binary, items binary").dropDuplicates(["print"]), "words")

    roots = components(_alike(_first_candidates(held), items))
    mixed = saved(_mixed(held, roots), "mixed")
    roots = _joined(roots, _alike(_further_candidates(mixed), items))
    meetings = _meetings(_mixed(mixed.drop("root"), roots)).join(items, "print")
    roots = _joined(roots, saved(meetings.groupBy("band", "key", "low", "high").applyInArrow(_linked, "a binary, b binary"), "further-links"))
    members = sketched.select("doc_id", "text_hash", "print").join(roots, F.col("print") == F.col("node"), "left")
    members = saved(members.select("doc_id", "text_hash", F.coalesce("root", "print").alias("root"), F.monotonically_increasing_id().alias("row")), "members")
    classes = members.groupBy("root").agg(F.count("*").alias("copies"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    joined = members.join(classes, "root")
    return joined.select("doc_id", F.col("first.doc_id").alias("class_id"), "copies", (F.col("row") == F.col("first.row")).alias("kept"), "text_hash")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near-duplicates, all columns kept."""
    kept = saved(near_duplicate_classes(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")), "kept")
    found = docs.join(sized(kept), F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_hash")), "left_semi")
    repeated = docs.groupBy("doc_id", F.xxhash64("text")).count().where("count > 1").limit(1).count()
    return found.dropDuplicates(["doc_id", "text"]) if repeated else found


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(table(spark, base_dir, "documents"))
