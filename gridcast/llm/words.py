"""Hashes of the words in a batch of texts, computed on the Arrow buffers.

A token is a run of word characters (ASCII letters and digits, everything
beyond ASCII) or a run of other visible characters; white space and control
characters separate. ASCII letters count as lower case. Nothing here makes
a Python string, so a batch costs a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridcast.functions.shipping import ship_by_value

ship_by_value(__name__)

SPACE, WORD, MARK = 0, 1, 2
_STEP = 1 << 20

_byte = np.arange(256)
_letter = ((_byte | 32) >= ord("a")) & ((_byte | 32) <= ord("z")) & (_byte < 128)
_digit = (_byte >= ord("0")) & (_byte <= ord("9"))
KIND = np.where(_letter | _digit | (_byte >= 128), WORD, np.where((_byte <= 32) | (_byte == 127), SPACE, MARK)).astype(np.uint8)
UPPER = (_letter & (_byte < ord("a"))).astype(np.uint8)
_lower = np.where(UPPER == 1, _byte + 32, _byte)
_random = np.random.default_rng(20240229)
_CODES = np.where(KIND == SPACE, 0, _random.integers(1, 1 << 62, 256, dtype=np.uint64)[_lower]).astype(np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _ODD)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(256)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets.astype(np.int64)


def parts(batches: Iterator[pa.RecordBatch], size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Batches cut into runs of rows whose texts hold about ``size`` bytes, or one longer text."""
    for batch in batches:
        _, offsets = text_buffer(batch.column("text"))
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


class Tokens:
    """Tokens of a batch: ``hashes``, ``kinds``, ``uppers`` (capitals), ``sizes`` (bytes), ``bounds`` (per text)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        parts = []
        begin, end = int(offsets[0]), int(offsets[-1])
        while begin < end:
            stop = min(begin + _STEP, end)
            while stop < end and KIND[data[stop - 1]] != SPACE:
                rest = np.flatnonzero(KIND[data[stop : stop + _STEP]] == SPACE)
                stop = min(end, stop + (int(rest[0]) + 1 if len(rest) else _STEP))
            parts.append(self._scan(data, offsets, begin, stop))
            begin = stop
        starts, self.hashes, self.kinds, self.uppers, self.sizes = (
            (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, t) for t in (np.int64, np.uint64, np.uint8, np.int64, np.int64))
        )
        self.bounds = np.searchsorted(starts, offsets)

    @staticmethod
    def _scan(data, offsets, begin, stop):
        piece = data[begin:stop]
        kinds = KIND[piece]
        first = np.empty(len(piece), bool)
        first[0] = True
        np.not_equal(kinds[1:], kinds[:-1], out=first[1:])
        edges = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, stop)] - begin
        first[edges] = True
        runs = np.flatnonzero(first)
        lengths = np.diff(runs, append=len(piece))
        place = np.arange(len(piece)) - np.repeat(runs, lengths)
        powers = _POWERS if lengths.max() <= len(_POWERS) else _powers(int(lengths.max()))
        hashes = np.add.reduceat(_CODES[piece] * powers[place], runs)
        uppers = np.add.reduceat(UPPER[piece].astype(np.int64), runs)
        keep = kinds[runs] != SPACE
        runs = runs[keep]
        return runs + begin, mix(hashes[keep]), kinds[runs], uppers[keep], lengths[keep]


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a string column and each text's bounds in them."""
    tokens = Tokens(*text_buffer(column))
    word = tokens.kinds == WORD
    return tokens.hashes[word], np.concatenate(([0], np.cumsum(word)))[tokens.bounds]
