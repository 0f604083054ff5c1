"""Pack tokenised documents into fixed-length sequences.

Lengths are whole numbers up to the capacity, so the packing problem is
fully described by how many pieces there are of each length. That histogram
is all the planner sees: it fixes sets of lengths that dominate every
alternative (Martello and Toth's reduction), then puts what is left where it
fits best. The plan says which lengths share a sequence and how often; each
piece finds its own place in it by its rank among pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.shipping import ship_by_value
from gridcast.llm.common import SMALL_BATCH_BYTES, saved, table, texts_for_python
from gridcast.llm.words import parts
from gridcast.llm.worker_memory import kept

ship_by_value(__name__)

CAPACITY = 2048
END = (0).to_bytes(4, "little")
PART_BYTES = 1 << 20
# A task holds rows of this many tokens before it sends them on; each row counts as some more.
HELD_TOKENS = 4_000_000
ROW_TOKENS = 64


class WordTokenizer:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    The vocabulary ignores letter case and never joins characters across
    white space, nor a letter or digit and the marks that end its word. So
    words are encoded once, without their closing marks, and remembered with
    them: those of the last ``REMEMBERED`` new words and of as many before.
    """

    # A dictionary doubles its table beyond 349,525 entries.
    REMEMBERED = 300_000
    MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def stem(self, word: bytes) -> bytes:
        """The word without its closing marks, if a letter or digit stands before them."""
        stem = word.rstrip(self.MARKS)
        if b"<|" in word or len(stem) == len(word):
            return word
        # U+00C0 to U+00FF but for the signs of multiplication and division are letters, too.
        return stem if stem[-1:].isalnum() or (stem[-2:-1] == b"\xc3" and stem[-1] not in b"\x97\xb7") else word

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Those of plain letters go through in long runs: each ends with its first closing token."""
        letters = [x for x in words if x.isalpha() and max(x) < "\u0100"]
        runs = self.tokenizer.encode_batch_fast([" ".join(letters[i : i + 1000]) for i in range(0, len(letters), 1000)], add_special_tokens=False)
        ids = np.array(list(chain.from_iterable(x.ids for x in runs)), "<u4")
        ends, data = (4 * np.flatnonzero(self.closing[ids]) + 4).tolist(), ids.tobytes()
        found = dict(zip(letters, map(data.__getitem__, map(slice, [0, *ends], ends)), strict=True))
        others = [x for x in words if x not in found]
        single = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        found.update((x, np.array(f.ids, "<u4").tobytes()) for x, f in zip(others, single, strict=True))
        return list(map(found.__getitem__, words))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        # A quoted special token counts only as it is written, so such texts keep their capitals.
        cut = [(x if b"<|" in x else x.lower()).split() for x in texts]
        if len(self.known) > self.REMEMBERED:
            self.earlier, self.known = self.known, {}
        known, earlier = self.known, self.earlier
        new = [w for w in set(chain.from_iterable(cut)) if w not in known]
        known.update((w, earlier[w]) for w in new if w in earlier)
        stems = {w: self.stem(w) for w in new if w not in known}
        plain = list({x for w, stem in stems.items() for x in (stem, w[len(stem) :]) if x and x not in known})
        known.update(zip(plain, self.encode_words([x.decode() for x in plain]), strict=True))
        known.update((w, known[stem] + known[w[len(stem) :]]) for w, stem in stems.items() if len(stem) < len(w))
        return [b"".join(map(known.__getitem__, words)) for words in cut]


def _pieces(definition, capacity: int, with_ids: bool, schema: pa.Schema):
    def run(batches):
        tokenizer = kept("words", definition.value, lambda: WordTokenizer(definition.value))
        seen, part = Counter(), TaskContext.get().partitionId()
        rows, held = defaultdict(list), 0

        def flush():
            return pa.RecordBatch.from_pydict({f.name: pa.array(rows[f.name], f.type) for f in schema}, schema=schema)

        for batch in parts(batches, PART_BYTES):
            texts = tokenizer.encode([x or b"" for x in batch.column("text").cast(pa.large_binary()).to_pylist()])
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                tokens = text + END
                for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part_ids = tokens[at : at + 4 * capacity]
                    length = len(part_ids) // 4
                    row = (doc_id, piece, at // 4, length, zlib.crc32(part_ids), part, seen[length])
                    for name, value in zip(schema.names, row + ((np.frombuffer(part_ids, "<u4"),) if with_ids else ()), strict=True):
                        rows[name].append(value)
                    seen[length] += 1
                    held += length + ROW_TOKENS
                if held > HELD_TOKENS:
                    yield flush()
                    rows.clear()
                    held = 0
        if rows:
            yield flush()

    return run


def dominating_sets(counts: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix the sets that some best packing must contain; ``counts`` keeps the rest.

    For the largest piece j of each length, a set of at most three pieces is
    fixed if any other company of j could be swapped for it, piece by piece
    and without loss: j alone if nothing fits beside it; j and the largest i
    that fits if i fills the sequence, no two pieces fit beside j, or i is as
    large as any two that do; j, i and the largest h beside them if no four
    fit and no two pieces above h fit. Repeats until nothing more can be fixed.
    """
    fixed = []

    def smallest(n: int, above: int = 0) -> list[int]:
        out: list[int] = []
        for length in range(above + 1, capacity + 1):
            out += [length] * min(counts[length], n - len(out))
            if len(out) == n:
                break
        return out + [capacity + 1] * (n - len(out))

    def largest(limit: int) -> int:
        return next((x for x in range(min(limit, capacity), 0, -1) if counts[x]), 0)

    def best_pair(room: int) -> int:
        best = 0
        lengths = [x for x in range(1, room + 1) if counts[x]]
        low, high = 0, len(lengths) - 1
        while low <= high:
            total = lengths[low] + lengths[high]
            if total > room:
                high -= 1
            else:
                if low < high or counts[lengths[low]] > 1:
                    best = max(best, total)
                low += 1
        return best

    changed = True
    while changed:
        changed = False
        for j in range(capacity, 0, -1):
            while counts[j]:
                counts[j] -= 1
                room = capacity - j
                i, small = largest(room), smallest(3)
                company: tuple[int, ...] | None = None
                if i == 0:
                    company = ()
                elif i == room or small[0] + small[1] > room or (sum(small) > room and i >= best_pair(room)):
                    company = (i,)
                elif sum(small) > room:
                    counts[i] -= 1
                    h = largest(room - i)
                    counts[i] += 1
                    if h and sum(smallest(2, above=h)) > room:
                        company = (i, h)
                counts[j] += 1
                if company is None:
                    break
                chosen = Counter((j, *company))
                times = min(counts[x] // n for x, n in chosen.items())
                for x, n in chosen.items():
                    counts[x] -= n * times
                fixed.append(((j, *company), times))
                changed = True
    return fixed


def best_fit(counts: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each piece into the fullest sequence that still has room.

    Equal sequences are handled together: the work depends on the number of
    different lengths, not of pieces.
    """
    groups: dict[int, Counter] = defaultdict(Counter)
    for length in range(capacity, 0, -1):
        left = counts[length]
        for room in range(length, capacity):
            if not left:
                break
            fit = room // length
            for held, n in list(groups[room].items()):
                full = min(n, left // fit)
                moves = [(full, fit)] if full else []
                left -= full * fit
                if left and n > full and left < fit:
                    moves.append((1, left))
                    left = 0
                for times, k in moves:
                    groups[room][held] -= times
                    groups[room - k * length][held + (length,) * k] += times
                if groups[room][held] == 0:
                    del groups[room][held]
                if not left:
                    break
        if left:
            fit = capacity // length
            if left // fit:
                groups[capacity - fit * length][(length,) * fit] += left // fit
            if left % fit:
                groups[capacity - left % fit * length][(length,) * (left % fit)] += 1
    return [(held, n) for group in groups.values() for held, n in group.items()]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, as runs of ranks.

    A run starts at ``key`` = length * 2^48 + first rank; its pieces take
    consecutive sequences from ``sequence`` on, each at ``offset``.
    """
    left = [counts.get(x, 0) for x in range(capacity + 1)]
    plan = dominating_sets(left, capacity)
    plan += best_fit(left, capacity)
    rank, runs, sequence = Counter(), [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            runs.append(((length << 48) + rank[length], sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    runs.sort()
    columns = np.array(runs, np.int64).reshape(-1, 3).T
    return dict(zip(("key", "sequence", "offset"), columns, strict=True))


def _placed(plan):
    def run(batches):
        keys, sequences, offsets = (plan.value[x] for x in ("key", "sequence", "offset"))
        for batch in batches:
            wanted = (batch.column("length").to_numpy() << 48) + batch.column("rank").to_numpy()
            at = np.searchsorted(keys, wanted, side="right") - 1
            kept = batch.drop_columns(["rank"])
            yield kept.append_column("sequence_id", pa.array(sequences[at] + wanted - keys[at])).append_column("offset", pa.array(offsets[at]))

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pack ``docs (doc_id, text)`` into as few sequences of ``capacity`` tokens as the plan finds.

    One row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``, and with ``with_ids`` the piece's token ``ids``.
    Every document ends with id 0; only documents longer than a sequence are
    cut. A null text counts as empty and gives the closing id alone; repeated
    rows are packed as documents of their own; an empty table gives no rows;
    other columns are left out.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    ids = ", ids array<long>" if with_ids else ""
    layout = f"doc_id {doc_type}, piece int, start long, length long, ids_crc32 long, part int, nth long{ids}"
    arrow = spark.createDataFrame([], layout).toArrow().schema
    pieces = texts_for_python(docs, "doc_id", "text", batch_bytes=SMALL_BATCH_BYTES).mapInArrow(_pieces(definition, capacity, with_ids, arrow), layout)
    pieces = saved(pieces, "pieces")

    dealt = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    dealt = saved(dealt.select("part", "length", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")), "piece-counts")
    counts = {r["length"]: r["n"] for r in dealt.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    plan = spark.sparkContext.broadcast(plan_sequences(counts, capacity))
    ranked = pieces.join(dealt.drop("n"), ["part", "length"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    ranked = ranked.select(*columns, (F.col("earlier") + F.col("nth")).alias("rank"))
    layout = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.drop("rank").schema)
    return ranked.mapInArrow(_placed(plan), f"{layout}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens of the tokenizer in ``TOKENIZER_DIR``."""
    return pack_documents(table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
