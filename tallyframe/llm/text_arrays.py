"""Numpy views of Arrow text batches: bytes, words and hashes without an object per word.

All non-ASCII characters are made of bytes from 0x80 up in UTF-8, so a word pattern that
treats every non-ASCII character alike can be applied to bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Small enough for a chunk's arrays to stay in a core's cache.
CHUNK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Chunk(NamedTuple):
    """Consecutive rows of a text column: row numbers, row bounds and their bytes."""

    first: int
    bounds: np.ndarray
    data: np.ndarray


class Words(NamedTuple):
    """Words of a chunk in order: row within the chunk, byte span and 64-bit hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into runs of whole rows of about ``chunk_bytes`` each.

    A null is an empty text; a row longer than ``chunk_bytes`` is a chunk of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Chunk(first, bounds[first:last + 1] - bounds[first], raw[bounds[first]:bounds[last]])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * _BASE
    return values ^ (values >> np.uint64(32))


_POWERS: dict[str, np.ndarray] = {}


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < max(count, 1):
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(count, CHUNK_BYTES + 1), base)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:count], _POWERS["down"][:count]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which :func:`span_hashes` reads any span's hash."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end); equal bytes give equal hashes."""
    return mix((sums[end] - sums[start]) * _powers(len(sums))[1][start])


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds, cut at the row ``bounds``."""
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = bounds[:-1] < bounds[1:]
    heads, tails = bounds[:-1][full], bounds[1:][full] - 1
    opens[heads], closes[tails] = inside[heads], inside[tails]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def rows_with_run(chunk: Chunk, characters: str, least: int) -> np.ndarray:
    """Rows that hold at least ``least`` of the given ASCII characters in a row."""
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    start, end = runs(table[chunk.data], chunk.bounds)
    return np.unique(np.searchsorted(chunk.bounds, start[end - start >= least], side="right") - 1)


def hashed_words(chunk: Chunk, table: np.ndarray) -> Words:
    """Words of the chunk: runs of bytes that ``table`` maps to a non-zero byte.

    ``table`` also folds case, as the hash covers the mapped bytes. Words end at row ends.
    """
    mapped = table[chunk.data]
    start, end = runs(mapped != 0, chunk.bounds)
    row = np.repeat(np.arange(len(chunk.bounds) - 1), np.diff(np.searchsorted(start, chunk.bounds)))
    return Words(row, start, end, span_hashes(prefix_hashes(mapped), start, end))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _STEP + words[k:k + count]
    return mix(total)


def sliding(reduce: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``reduce`` (np.minimum or np.maximum) over every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = reduce(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def winnow(values: np.ndarray, window_ok: np.ndarray, width: int) -> np.ndarray:
    """Positions whose value is the smallest of some allowed window of ``width`` values.

    ``window_ok`` tells for each window start whether the window lies within one text.
    All positions that share a smallest value are taken, so equal windows always have
    equal selected values.
    """
    if len(values) < width:
        return np.zeros(0, np.int64)
    values = values | np.uint64(1)
    lowest = np.where(window_ok, sliding(np.minimum, values, width), np.uint64(0))
    edge = np.zeros(width - 1, np.uint64)
    reach = sliding(np.maximum, np.concatenate([edge, lowest, edge]), width)
    return np.flatnonzero(values == reach)
