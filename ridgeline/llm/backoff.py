"""Language-model scores of documents with stupid backoff over corpus counts.

Documents are dealt into blocks. Each block is exploded into its distinct words
and word pairs; these are dealt by hash to shards, each of which holds one part
of the count table. A shard adds up what all blocks have of its n-grams and
joins the totals back to the blocks. Triples follow in the same way, but only
where other documents have both pairs of a triple: no other can have the triple,
and count in its score, without them. Rows carry arrays of n-grams, so a frequent
word is one entry per block.

A document's own words are taken out of the counts that score it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.texts import bound_batches, mixed, text_chunks, word_bounds, word_hashes
from ridgeline.session import read_table

BACKOFF = 0.4
#: Documents of a block, and bytes of their texts, on average at most.
BLOCK_DOCUMENTS = 2048
BLOCK_BYTES = 16 << 20

_PAIR = np.uint64(0xD6E8FEB86659FD93)
_TRIPLE = np.uint64(0xA0761D6478BD642F)
#: Stands for any word: its count is the number of words.
_ANY = np.uint64(0)


def _grams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Hashes of all words and their documents (by position); which words end a pair, and its hash; the same for triples."""
    words, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, data, bounds in text_chunks(texts):
        starts, ends = word_bounds(data)
        words.append(word_hashes(data, starts, ends) | np.uint64(1))
        owners.append(first + np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(starts, bounds))))
    word, owner = np.concatenate(words), np.concatenate(owners)
    follows = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    pair = mixed(word[follows - 1] * _PAIR + word[follows]) | np.uint64(1)
    thirds = np.flatnonzero(owner[2:] == owner[:-2]) + 2
    before = np.zeros_like(word)
    before[follows] = pair
    return word, owner, follows, pair, thirds, mixed(before[thirds - 1] * _TRIPLE + word[thirds]) | np.uint64(1)


def _packed(data: bytes) -> bytes:
    """Compressed bytes after their number. An entropy coder makes them a good deal smaller than the shuffle's own codec."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [_packed((x or "").encode()) for x in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("block"), pa.array(packed, pa.binary())], ["doc_id", "block", "packed"])


def _texts(rows: pa.Table) -> pa.Array:
    return pa.array([_unpacked(x) for x in rows["packed"].to_pylist()], pa.large_binary()).cast(pa.large_string())


def _planes(values: np.ndarray) -> bytes:
    """64-bit values, packed, with their first bytes together, then their second ones, and so on.

    The high bytes of sorted hashes and of counts hardly change, so little is left of them.
    """
    return _packed(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def _values(planes: bytes, kind: type) -> np.ndarray:
    """The values of ``_planes``."""
    return np.frombuffer(_unpacked(planes), np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def _shard_bounds(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where the sorted keys of each shard begin, and the end."""
    inner = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, inner), [len(keys)]))


def _sharded(block: int, keys: np.ndarray, counts: np.ndarray, bits: int) -> pa.Table:
    """Sorted n-grams of a block with their counts, a row for each shard."""
    at = _shard_bounds(keys, bits)
    shards = [k for k in range(1 << bits) if at[k + 1] > at[k]]
    return pa.table(
        {
            "block": pa.array([block] * len(shards), pa.int64()),
            "shard": pa.array(shards, pa.int64()),
            "keys": pa.array([_planes(keys[at[k] : at[k + 1]]) for k in shards], pa.binary()),
            "counts": pa.array([_planes(counts[at[k] : at[k + 1]]) for k in shards], pa.binary()),
        }
    )


def _explode(block: int, rows: pa.Table, bits: int) -> pa.Table:
    """The distinct words and pairs of a block."""
    word, _, _, pair, _, _ = _grams(_texts(rows))
    keys, counts = np.unique(np.concatenate([word, pair]), return_counts=True)
    return _sharded(block, np.concatenate(([_ANY], keys)), np.concatenate(([len(word)], counts)), bits)


def _explode_triples(block: int, rows: pa.Table, counted: pa.Table, bits: int) -> pa.Table:
    """The distinct triples of a block that another document may have, given the totals of its words and pairs."""
    word, owner, follows, pair, thirds, triple = _grams(_texts(rows))
    _, _, pairs = _elsewhere(word, owner, follows, pair, _totals(counted))
    keys, counts = np.unique(triple[_shared(len(word), follows, pairs, thirds)], return_counts=True)
    return _sharded(block, keys, counts, bits)


def _add_up(rows: pa.Table) -> pa.Table:
    """For one shard, the corpus totals of each block's n-grams."""
    parts = [_values(x, np.uint64) for x in rows["keys"].to_pylist()]
    counts = np.concatenate([_values(x, np.int64) for x in rows["counts"].to_pylist()])
    _, place = np.unique(np.concatenate(parts), return_inverse=True)
    totals = np.bincount(place, weights=counts).astype(np.int64)[place]
    ends = np.cumsum([len(x) for x in parts])
    found = [_planes(totals[e - len(x) : e]) for x, e in zip(parts, ends)]
    return pa.table({"block": rows["block"], "shard": rows["shard"], "totals": pa.array(found, pa.binary())})


def _own_counts(owner: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """How often each n-gram occurrence's document has that n-gram."""
    _, same, counts = np.unique(owner * size + place, return_inverse=True, return_counts=True)
    return counts[same]


def _totals(counted: pa.Table) -> np.ndarray:
    """The totals of a block's sorted n-grams, from those of its shards."""
    joined = counted["totals"].to_pylist()
    return np.concatenate([np.zeros(0, np.int64), *(_values(joined[k], np.int64) for k in np.argsort(counted["shard"].to_numpy()))])


def _elsewhere(word: np.ndarray, owner: np.ndarray, follows: np.ndarray, pair: np.ndarray, totals: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of all words; and how often other documents have each word and each pair."""
    keys, place = np.unique(np.concatenate([word, pair]), return_inverse=True)
    at_word, at_pair = np.split(place, [len(word)])
    every, totals = int(totals[0]), totals[1:]
    words = totals[at_word] - _own_counts(owner, at_word, len(keys))
    return every, words, totals[at_pair] - _own_counts(owner[follows], at_pair, len(keys))


def _shared(size: int, follows: np.ndarray, pairs: np.ndarray, thirds: np.ndarray) -> np.ndarray:
    """Which triples consist of pairs that other documents have."""
    known = np.zeros(size, bool)
    known[follows] = pairs > 0
    return known[thirds] & known[thirds - 1]


def _score(rows: pa.Table, counted: pa.Table) -> pa.Table:
    """Score the documents of a block, given the totals of its n-grams."""
    word, owner, follows, pair, thirds, triple = _grams(_texts(rows))
    of_triples = counted["triples"].to_numpy()
    every, words, pairs = _elsewhere(word, owner, follows, pair, _totals(counted.filter(pa.array(~of_triples))))
    lengths = np.bincount(owner, minlength=len(rows))
    others = np.maximum(every - lengths[owner], 1)
    # A word met nowhere else counts as half a time.
    scores = np.log(np.maximum(words, 0.5) / others)
    scores[follows] += np.log(BACKOFF)
    seen = pairs > 0
    scores[follows[seen]] = np.log(pairs[seen] / words[follows[seen] - 1])
    scores[thirds] += np.log(BACKOFF)
    before = np.zeros(len(word), np.int64)
    before[follows] = pairs
    shared = _shared(len(word), follows, pairs, thirds)
    thirds, keys = thirds[shared], np.unique(triple[shared], return_inverse=True)[1]
    triples = _totals(counted.filter(pa.array(of_triples)))[keys] - _own_counts(owner[thirds], keys, len(keys))
    seen = triples > 0
    scores[thirds[seen]] = np.log(triples[seen] / before[thirds[seen] - 1])
    sums = np.bincount(owner, weights=scores, minlength=len(rows))
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": pa.array(lengths, pa.int64()),
            "log_score": pa.array(sums, pa.float64()),
            "word_score": pa.array(sums / np.maximum(lengths, 1), pa.float64(), mask=lengths == 0),
        }
    )


def backoff_scores(documents: DataFrame) -> DataFrame:
    """Score each document by the counts of words, pairs and triples in all other documents.

    A word scores the share that its triple has of the pair before it; where no
    other document has the triple, ``BACKOFF`` times the share that its pair has
    of the word before it; and where none has the pair, ``BACKOFF`` times again
    the word's share of all words. Returns ``doc_id``, ``n_words``, ``log_score`` (the sum of
    logarithms) and ``word_score`` (their mean; null for texts without words).
    """
    size = documents.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(1, -(-size["rows"] // BLOCK_DOCUMENTS), -(-size["bytes"] // BLOCK_BYTES))
    bits = (blocks - 1).bit_length()
    # The text takes part, so that documents with the same id don't all meet in one block.
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))
    bound_batches(documents.sparkSession)
    texts = documents.select("doc_id", "text", block.alias("block"))
    dealt = texts.mapInArrow(_pack_texts, "doc_id long, block long, packed binary").repartition(blocks, "block")

    def explode(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _explode(key[0].as_py(), rows, bits)

    def explode_triples(key: tuple[pa.Scalar, ...], rows: pa.Table, counted: pa.Table) -> pa.Table:
        return _explode_triples(key[0].as_py(), rows, counted, bits)

    def added_up(grams: DataFrame) -> DataFrame:
        return grams.groupBy("shard").applyInArrow(_add_up, "block long, shard long, totals binary")

    grams = "block long, shard long, keys binary, counts binary"
    totals = added_up(dealt.groupBy("block").applyInArrow(explode, grams))
    triples = added_up(dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(explode_triples, grams))
    counted = totals.withColumn("triples", F.lit(False)).union(triples.withColumn("triples", F.lit(True)))
    scored = dealt.groupBy("block").cogroup(counted.groupBy("block"))
    return scored.applyInArrow(_score, "doc_id long, n_words long, log_score double, word_score double")


def document_backoff_scores(spark: SparkSession, root: str) -> DataFrame:
    """Backoff scores of all documents."""
    return backoff_scores(read_table(spark, root, "documents"))
