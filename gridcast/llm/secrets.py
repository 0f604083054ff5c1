"""Find and mask credentials in text with Spark's own functions.

Three patterns catch assigned passwords, cloud access keys and hexadecimal
keys. A battery of randomness tests adds other strings that look generated:
each long token is matched with an encoding, its symbols are tested for
uniform use, for runs and for serial correlation, and the false-discovery
rate is held within each class of lengths, since short tokens say little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import table

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
MASK = "[secret]"

LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
DIGITS = "0123456789"
# Encoding, what its tokens match, its alphabet, and how often two symbols of
# ordinary text in these characters are equal.
ENCODINGS = (
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef", 0.11),
    ("letters", "^([a-z]+|[A-Z]+)$", LOWER, 0.066),
    ("base36", "^([0-9a-z]+|[0-9A-Z]+)$", DIGITS + LOWER, 0.06),
    ("base64", "", UPPER + LOWER + DIGITS + "+/", 0.05),
)
FALSE_DISCOVERIES = 0.01
STEPS = 10
BLOCK = 128
SEGMENT = 4096
LAST = (1 << 31) - 1
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _once(value: Column, use) -> Column:
    """``use(value)``, the value being worked out once however often it is used."""
    return F.get(F.transform(F.array(value), lambda x: use(x)), F.lit(0))


def _running(values: Column, start: int, merge) -> Column:
    """For each of ``values``, what ``merge`` makes of ``start`` and all values before it.

    Works in blocks, since every step copies the array it adds to.
    """

    def cut(items: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")), lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))

    def before(items: Column) -> Column:
        first = F.struct(F.lit(start).alias("all"), F.array().cast("array<int>").alias("out"))

        def add(done: Column, x: Column) -> Column:
            return F.struct(merge(done["all"], x).alias("all"), F.concat(done["out"], F.array(done["all"])).alias("out"))

        return F.aggregate(items, first, add, lambda done: done["out"])

    def joined(blocks: Column) -> Column:
        earlier = before(F.transform(blocks, lambda block: F.aggregate(block, F.lit(start), lambda x, y: merge(x, y))))
        return F.flatten(F.zip_with(blocks, earlier, lambda block, so_far: F.transform(before(block), lambda x: merge(so_far, x))))

    return _once(values, lambda items: F.when(F.size(items) > 0, _once(cut(items), joined)))


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """All matches with their places, counted in code points.

    The pieces between matches give the places: each match starts where the
    pieces and matches before it end.
    """

    def span(x: Column, at: Column) -> Column:
        begin = at + F.length(x["gap"])
        return F.struct(begin.alias("start"), F.lit(kind).alias("kind"), (begin + F.length(x["hit"])).alias("end"), x["hit"].alias("value"))

    def placed(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda x: F.length(x["gap"]) + F.length(x["hit"]))
        return F.zip_with(pieces, _running(lengths, 0, lambda x, y: x + y), span)

    def found(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
        return F.when(F.size(hits) > 0, _once(F.zip_with(hits, gaps, lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap"))), placed))

    return F.coalesce(_once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), found), F.array().cast(_SPANS))


def _evidence(token: Column, alphabet: str, equal: float) -> Column:
    m = len(alphabet)
    chars, n = F.split(token, ""), F.length(token).cast("double")
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2)))
    excess = m * equal - 1
    spread = F.sqrt(2.0 * (m - 1) + 4 * (n - 1) * excess)
    ordinary = (squares * m / n - n - (m - 1) - (n - 1) * excess) / spread

    codes = F.transform(chars, lambda c: F.instr(F.lit(alphabet), c) - (m + 1) / 2)
    after = F.slice(codes, F.lit(2), F.size(codes) - 1)
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), after, lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    turns = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + ((p["x"] > 0) != (p["y"] > 0)).cast("double"))
    runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["x"] * p["y"]) / ((m * m - 1) / 12) / F.sqrt(n - 1)

    # Logistic form of the normal distribution's lower tail.
    tail = 1 / (1 + F.exp(-1.5976 * ordinary - 0.07056 * F.pow(ordinary, F.lit(3))))
    return F.when((F.abs(runs) > 3) | (F.abs(serial) > 3), 1.0).otherwise(F.greatest(tail, F.lit(1e-30)))


def token_evidence(token: Column) -> Column:
    """How likely ordinary text is to have made ``token``, from 0 to 1.

    The chi-squared statistic of its symbols is set against its value for
    ordinary text of that length, which repeats its favourite symbols. A
    token that fails the runs test or the serial-correlation test, as
    counting sequences and repeated syllables do, gets 1.
    """
    *shaped, (_, _, alphabet, equal) = ENCODINGS
    out = _evidence(token, alphabet, equal)
    for _, shape, alphabet, equal in reversed(shaped):
        out = F.when(token.rlike(shape), _evidence(F.lower(token), alphabet, equal)).otherwise(out)
    return out


def _length_class(token: Column) -> Column:
    return F.least(F.lit(16), F.floor(F.length(token) / 8)).cast("int")


def evidence_limits(docs: DataFrame) -> dict[int, float]:
    """For each class of token lengths, the evidence below which few finds are false.

    Benjamini and Hochberg's rule over the tokens of all documents, on counts
    by steps of a tenth of a decade: at most 15 classes of 301 steps.
    """
    tokens = docs.select(F.explode(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))).alias("token"))
    steps = F.floor(-F.log10(token_evidence(F.col("token"))) * STEPS)
    counts: dict[int, dict[int, int]] = {}
    for row in tokens.groupBy(_length_class(F.col("token")).alias("lengths"), steps.alias("step")).count().collect():
        counts.setdefault(row["lengths"], {})[row["step"]] = row["count"]
    limits = {}
    for lengths, bins in counts.items():
        total, found = sum(bins.values()), 0
        for step in sorted(bins, reverse=True):
            found += bins[step]
            if total * 10 ** (-step / STEPS) <= FALSE_DISCOVERIES * found:
                limits[lengths] = 10 ** (-step / STEPS)
    return limits


def secret_spans(text: Column, limits: dict[int, float]) -> Column:
    """The secrets in a text, by place: an array of ``start, kind, end, value``.

    ``kind`` is a place in KINDS; code points count from 0 and ``end`` is the
    first one after the secret. Null and empty texts give an empty array.
    """
    assigned = F.filter(_matches(text, ASSIGNED, 0), lambda x: F.length(F.regexp_extract(x["value"], ASSIGNED, 1)) >= 8)
    base = F.concat(assigned, _matches(text, ACCESS, 1), _matches(text, HEX, 2))
    if not limits:
        return F.array_sort(base)
    table_of_limits = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))

    def generated(x: Column) -> Column:
        return token_evidence(x["value"]) <= F.coalesce(F.try_element_at(table_of_limits, _length_class(x["value"])), F.lit(0.0))

    return _once(F.array_sort(F.concat(base, F.filter(_matches(text, TOKEN, 3), generated))), _apart)


def _apart(spans: Column) -> Column:
    """Sorted spans without those of the randomness tests that overlap one of the patterns'."""
    ends = F.transform(spans, lambda x: F.when(x["kind"] < 3, x["end"]).otherwise(0))
    starts = F.transform(F.reverse(spans), lambda x: F.when(x["kind"] < 3, x["start"]).otherwise(LAST))
    before, after = _running(ends, 0, F.greatest), F.reverse(_running(starts, LAST, F.least))
    room = F.zip_with(before, after, lambda x, y: F.struct(x.alias("from"), y.alias("to")))
    kept = F.zip_with(spans, room, lambda x, free: F.when((x["kind"] < 3) | ((free["from"] <= x["start"]) & (free["to"] >= x["end"])), x))
    return F.when(F.exists(spans, lambda x: x["kind"] == 3), F.filter(kept, lambda x: x.isNotNull())).otherwise(spans)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", F.element_at(kinds, x["kind"] + 1), x["start"], x["end"])))


def masked(text: Column, spans: Column) -> Column:
    """The text with every secret replaced by MASK; overlapping secrets share one.

    The text is cut into segments, each with the spans that reach into it, so
    that no step works on more than a segment.
    """

    def marked(found: Column) -> Column:
        before = _running(F.transform(found, lambda x: x["end"]), 0, F.greatest)
        return F.zip_with(found, before, lambda x, reach: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.when(x["start"] >= reach, MASK).otherwise("").alias("mark")))

    def without(segment: Column, begin: Column, marks: Column) -> Column:
        def add(done: Column, x: Column) -> Column:
            plain = F.substring(segment, done["at"] - begin + 1, F.greatest(x["start"] - done["at"], F.lit(0)))
            mark = F.when(x["start"] >= begin, x["mark"]).otherwise("")
            return F.struct(F.greatest(done["at"], x["end"]).alias("at"), F.concat(done["out"], plain, mark).alias("out"))

        own = F.filter(marks, lambda x: (x["end"] > begin) & (x["start"] < begin + SEGMENT))
        first = F.struct(begin.alias("at"), F.lit("").alias("out"))
        return F.aggregate(own, first, add, lambda done: F.concat(done["out"], F.substring(segment, done["at"] - begin + 1, F.lit(SEGMENT))))

    segments = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{SEGMENT}}}"), F.lit(0))

    def joined(found: Column) -> Column:
        cut = _once(marked(found), lambda marks: F.transform(segments, lambda segment, i: without(segment, i * SEGMENT, marks)))
        return F.when(F.size(found) > 0, F.array_join(cut, "")).otherwise(text)

    return _once(spans, joined)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; all other columns as they are."""
    return docs.withColumn("text", masked(F.col("text"), secret_spans(F.col("text"), evidence_limits(docs))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Count and place the secrets of ``docs (doc_id, text)``.

    One row per document: ``doc_id``, counts of the three patterns
    (``n_assign, n_access, n_hex``), ``base_sha256`` (digest of their spans)
    and ``spans`` (all spans, those of the randomness tests too). Null text
    counts as empty; texts without secrets give zeros and an empty list;
    repeated rows get a row each; other columns are left out.
    """
    found = docs.select("doc_id", secret_spans(F.col("text"), evidence_limits(docs)).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = spans_text(F.filter("found", lambda x: x["kind"] < 3))
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(base, 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(table(spark, base_dir, "documents"))
