"""Exact de-duplication with counting quotient filters.

Texts are equal when they are the same after each run of spaces, tabs and line
breaks is replaced by one space. Every task sums up its documents in a counting
quotient filter: a fingerprint's high bits, the quotient, name a slot, and the
slot keeps the sorted remainders with their counts. Filters merge without loss,
slot range by slot range. Only documents whose fingerprint was counted more
than once go on to be compared byte by byte; all others are known to be unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.texts import SPACES, bound_batches
from ridgeline.session import read_table, run_dir

QUOTIENT_BITS = 20
#: Slots are merged in ranges, each apart from the others, that hold about so many documents.
RANGE_DOCUMENTS = 1 << 14
#: Size of the table of repeated fingerprints that every task receives (2**27 bits are 16 MB).
REPEATED_BITS = 27
_BITS_PER_ROW = 1 << 15  # of Spark's bitmap functions

_TO_BLANK = bytes(32 if x in SPACES else x for x in range(256))


def normalised(text: str | None) -> bytes:
    """The text in UTF-8 with each run of white space as one space; nothing for a missing text."""
    data = (text or "").encode().translate(_TO_BLANK)
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    return data


def quotient_filter(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filled slots, and the sorted remainders and counts that they hold, as (slot, remainder, count) arrays."""
    values, counts = np.unique(fingerprints, return_counts=True)
    shift = np.uint64(64 - QUOTIENT_BITS)
    return (values >> shift).astype(np.uint32), values & ((np.uint64(1) << shift) - np.uint64(1)), counts


def merged(slots: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and summed counts of several filters' entries laid end to end."""
    whole = (slots.astype(np.uint64) << np.uint64(64 - QUOTIENT_BITS)) | remainders
    order = np.argsort(whole, kind="stable")
    whole = whole[order]
    first = np.flatnonzero(np.concatenate(([True], whole[1:] != whole[:-1]))) if len(whole) else np.zeros(0, np.int64)
    return whole[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def slot_ranges(documents: int) -> int:
    """In how many ranges the slots are merged, a power of two."""
    return 1 << min(QUOTIENT_BITS, (documents // RANGE_DOCUMENTS).bit_length())


def _build(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """One filter for the task's documents, as a row for each range of slots."""
    found = [np.array([xxhash.xxh3_64_intdigest(normalised(x)) for x in b.column("text").to_pylist()], np.uint64) for b in batches]
    slots, remainders, counts = quotient_filter(np.concatenate([np.zeros(0, np.uint64), *found]))
    at = np.searchsorted(slots, np.arange(ranges + 1) * ((1 << QUOTIENT_BITS) // ranges))
    rows = [(k, a, b) for k, (a, b) in enumerate(zip(at[:-1], at[1:])) if b > a]
    columns = [[x[a:b].tobytes() for _, a, b in rows] for x in (slots, remainders, counts.astype(np.int64))]
    arrays = [pa.array([k for k, _, _ in rows], pa.int32()), *(pa.array(x, pa.binary()) for x in columns)]
    yield pa.RecordBatch.from_arrays(arrays, ["slot_range", "slots", "remainders", "counts"])


def _repeated(filters: pa.Table) -> pa.Table:
    """Fingerprints that the filters of one range of slots count more than once."""
    kinds = {"slots": np.uint32, "remainders": np.uint64, "counts": np.int64}
    entries = [np.frombuffer(b"".join(filters[k].to_pylist()), kind) for k, kind in kinds.items()]
    values, counts = merged(*entries)
    return pa.table({"fingerprint": values[counts > 1].view(np.int64)})


def repeated_bitmap(texts: DataFrame) -> np.ndarray:
    """A bit for each value of ``REPEATED_BITS`` bits: whether a repeated fingerprint ends in it.

    Its size is fixed. With very many repeated fingerprints more unique
    documents are compared in vain; no repeated one is ever missed.
    """
    columns = "slot_range int, slots binary, remainders binary, counts binary"
    ranges = slot_ranges(texts.count())
    filters = texts.mapInArrow(lambda batches: _build(batches, ranges), columns)
    repeated = filters.groupBy("slot_range").applyInArrow(_repeated, "fingerprint long")
    bit = F.col("fingerprint").bitwiseAND((1 << REPEATED_BITS) - 1)
    rows = repeated.groupBy(F.floor(bit / _BITS_PER_ROW).alias("row")).agg(
        F.bitmap_construct_agg(F.pmod(bit, F.lit(_BITS_PER_ROW))).alias("bits")
    )
    table = np.zeros((1 << REPEATED_BITS) // 8, np.uint8)
    for row, bits in rows.collect():
        table[row * _BITS_PER_ROW // 8 :][: len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _marked(batches: Iterator[pa.RecordBatch], repeated: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Digest of each normalised text; and the text itself where its fingerprint may be repeated."""
    for batch in batches:
        digests, texts = [], []
        for text in batch.column("text").to_pylist():
            data = normalised(text)
            bit = xxhash.xxh3_64_intdigest(data) & ((1 << REPEATED_BITS) - 1)
            digests.append(hashlib.sha256(data).hexdigest())
            texts.append(data if repeated[bit >> 3] >> (bit & 7) & 1 else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(digests, pa.string()), pa.array(texts, pa.binary())],
            ["doc_id", "text_sha256", "bytes"],
        )


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """For each document, which one of those with its text stays.

    Returns ``doc_id``, ``keep_id`` (the least ``doc_id`` of the equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text). A
    missing text counts as empty. Rows that repeat both id and text are the same
    document and are kept or not together. A row without an id is kept only
    where no row with an id has its text. Other columns of ``documents`` are not read.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    repeated = spark.sparkContext.broadcast(repeated_bitmap(documents.select("text")))
    work = run_dir(spark, "exact-duplicates")
    marked = documents.select("doc_id", "text").mapInArrow(
        lambda batches: _marked(batches, repeated.value), "doc_id long, text_sha256 string, bytes binary"
    )
    marked.write.parquet(work)
    marked = spark.read.parquet(work)
    # The bytes are the key: texts group together only if they are equal throughout.
    groups = (
        marked.where("bytes is not null")
        .groupBy("bytes")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.first("text_sha256").alias("text_sha256"))
        .where("group_size > 1")
        .drop("bytes")
    )
    found = marked.drop("bytes").join(groups, "text_sha256", "left")
    keep = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def document_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_duplicates(read_table(spark, root, "documents"))
