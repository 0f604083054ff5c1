"""Token ids of merge-type SentencePiece vocabularies, and their texts back.

A text starts as single characters. An agenda holds every adjacent pair that
the vocabulary joins; the pair with the best score (of equals, the leftmost)
is joined first, and its new neighbours enter the agenda. No piece reaches
over certain boundaries, such as from a letter to the next space, so texts
are cut there and each different part is worked out once.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.shipping import ship_by_value
from gridcast.llm.common import table, texts_for_python
from gridcast.llm.words import parts
from gridcast.llm.worker_memory import kept

ship_by_value(__name__)

SPACE = "▁"


def inseparable_parts(pieces: list[str]) -> re.Pattern:
    """A pattern that cuts a text only where no piece could reach across.

    Characters that stand side by side in some piece belong to one class; a
    part is a run of spaces with the run of one class after it.
    """
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        return re.compile(".+", re.DOTALL)
    above: dict[str, str] = {}

    def top(c: str) -> str:
        while above.setdefault(c, c) != c:
            above[c] = c = above[above[c]]
        return c

    for piece in pieces:
        body = piece.lstrip(SPACE)
        for a, b in zip(body, body[1:], strict=False):
            above[top(a)] = top(b)
    classes = defaultdict(list)
    for c in above:
        classes[top(c)].append(c)
    runs = [f"[{re.escape(''.join(sorted(x)))}]+" for x in sorted(classes.values(), key=len, reverse=True)]
    return re.compile(f"{SPACE}*(?:{'|'.join([*runs, f'[^{SPACE}]'])})|{SPACE}+", re.DOTALL)


class PieceEncoder:
    """Ids of whole texts; the last ``REMEMBERED`` new parts are remembered, and as many before."""

    REMEMBERED = 400_000

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.bytes = [i for i in ids if library.is_byte(i)]
        if len(self.bytes) != 256:
            raise ValueError("the vocabulary has no pieces for single bytes")
        usual = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        places = {score: place << 32 for place, score in enumerate(sorted({library.get_score(i) for i in usual}, reverse=True))}
        self.ids = {library.id_to_piece(i): i for i in usual}
        self.order = {piece: places[library.get_score(i)] for piece, i in self.ids.items() if len(piece) > 1}
        self.cut = inseparable_parts(list(self.order)).findall
        joined = set(chain.from_iterable(self.order))
        self.wall = next(c for c in map(chr, range(1, 1 << 16)) if c not in joined)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.corrected: set[str] = set()

    def join_pairs(self, part: str) -> list[int]:
        """Ids of one part by the agenda of adjacent pairs.

        An entry is the pair's place in the order of scores and, in its low
        32 bits, the position of its left symbol. Entries whose pair has
        changed since are passed over.
        """
        order = self.order.get
        symbols, end = list(part), len(part)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = [place + left for left, both in enumerate(map(add, part, part[1:])) if (place := order(both)) is not None]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            left = entry & 0xFFFFFFFF
            right = after[left]
            if right == end or not symbols[left]:
                continue
            both = symbols[left] + symbols[right]
            if order(both) != entry - left:
                continue
            symbols[left], symbols[right] = both, ""
            follower = after[left] = after[right]
            if follower < end:
                before[follower] = left
                if (place := order(both + symbols[follower])) is not None:
                    heappush(agenda, place + left)
            leader = before[left]
            if leader >= 0 and (place := order(symbols[leader] + both)) is not None:
                heappush(agenda, place + leader)
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids += [self.bytes[b] for b in symbol.encode()]
        return ids

    def learn(self, new: list[str]) -> None:
        """Work out new parts and hold them against the library, which has the last word."""
        skipped = len(self.library.encode(self.wall))
        for part, right in zip(new, self.library.encode([self.wall + x for x in new], num_threads=1), strict=True):
            ids = self.join_pairs(part)
            if ids != right[skipped:]:
                ids = right[skipped:]
                self.corrected.add(part)
            self.known[part] = pack(f"<{len(ids)}i", *ids)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[int]]:
        """Each text's ids, and how many of its parts the library had to correct."""
        cut = [self.cut(SPACE + x.replace(" ", SPACE)) if x else [] for x in texts]
        if len(self.known) > self.REMEMBERED:
            self.earlier, self.known = self.known, {}
            self.corrected.intersection_update(self.earlier)
        new = [x for x in set(chain.from_iterable(cut)) if x not in self.known]
        self.known.update((x, self.earlier[x]) for x in new if x in self.earlier)
        self.learn([x for x in new if x not in self.known])
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, x)), "<i4") for x in cut]
        return ids, [sum(p in self.corrected for p in x) if self.corrected else 0 for x in cut]


def _encoder(model) -> PieceEncoder:
    return kept("pieces", model.value, lambda: PieceEncoder(model.value))


def _lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))


def _encoded(model):
    def run(batches):
        encoder = _encoder(model)
        for batch in parts(batches):
            ids, corrected = encoder.encode([x or "" for x in batch.column("text").to_pylist()])
            decoded = pa.array(encoder.library.decode([x.tolist() for x in ids], num_threads=1), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(ids), decoded, pa.array(corrected, pa.int64())], ["doc_id", "ids", "decoded", "n_corrected"])

    return run


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Token ids of ``docs (doc_id, text)`` and the text that they decode to.

    Returns ``doc_id, ids, decoded, n_corrected``, one row per document. Ids
    are those of the sentencepiece library for the whole text, without begin
    and end marks. They come from the agenda; every batch's new parts are
    held against the library, and ``n_corrected`` counts parts where it had to
    step in: none for a vocabulary of the merge type that leaves texts as they
    are. A null or empty text has no ids; repeated rows stay; an empty table
    gives no rows; other columns are left out.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    layout = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string, n_corrected long"
    return texts_for_python(docs, "doc_id", "text").mapInArrow(_encoded(model), layout)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    Uses the vocabulary ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    found = encode_documents(table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_corrected",
    )
