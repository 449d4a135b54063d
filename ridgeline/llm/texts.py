"""Arrays of UTF-8 text as NumPy buffers: word bounds, word hashes and word counts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All functions work on whole texts; a missing text
reads as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SPACES = (9, 10, 11, 12, 13, 32)
#: Texts are taken together until they reach this many bytes, so working arrays stay small.
CHUNK_BYTES = 1 << 18

#: Texts reach a Python worker in batches of about this many bytes, or one text if it is longer.
BATCH_BYTES = 4 << 20

_TEXT = pa.large_string()
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def bound_batches(spark: SparkSession) -> None:
    """Have the session hand rows to Python in batches of ``BATCH_BYTES``, so long texts don't add up in a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, length: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2**64."""
    if len(_powers[base]) < length:
        factors = np.full(max(length, CHUNK_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:length]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as (number of the first, bytes, start of each text and the end).

    Every text is followed by one line feed, so no word spans two texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(_TEXT), ""), pa.scalar("\n", _TEXT), pa.scalar("", _TEXT))
    if not len(ended):
        return
    _, offsets, data = ended.buffers()
    bounds = np.frombuffer(offsets, np.int64)[ended.offset : ended.offset + len(ended) + 1]
    data = np.frombuffer(data, np.uint8)
    first = 0
    while first < len(ended):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word; ``data`` ends with a space byte."""
    inside = np.empty(len(data) + 1, bool)
    inside[0] = False
    np.logical_not(_IS_SPACE[data], out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes; ``fold_case`` reads A-Z as a-z."""
    table = _BYTE_FOLDED if fold_case else _BYTE
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * _power(_BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data))[starts])


def count_words(texts: pa.Array) -> np.ndarray:
    """Number of words of each text."""
    counts = np.zeros(len(texts), np.int64)
    for first, data, bounds in text_chunks(texts):
        starts, _ = word_bounds(data)
        counts[first : first + len(bounds) - 1] = np.diff(np.searchsorted(starts, bounds))
    return counts
