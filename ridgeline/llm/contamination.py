"""Passages of benchmark items in documents.

An item's windows, ``WINDOW`` words in a row, are searched in all documents. Each
window is a set of shingles, ``SHINGLE`` words in a row, and can only be where all
of them are. So the shingles are ordered by how often the documents have them,
and only the rarest of each window, its prefix, is looked for. Where a document
has it, the window must begin a known number of words before; if the document
reaches that far both ways, its words are compared with the window's one by one.

Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.texts import bound_batches, text_chunks, word_hashes
from ridgeline.operators.joins import join_checked
from ridgeline.session import read_table, run_dir

WINDOW = 10
SHINGLE = 5
#: Size of the table of shingles that every task receives (2**27 bits are 16 MB).
TABLE_BITS = 27
_BITS_PER_ROW = 1 << 15  # of Spark's bitmap functions

_IN_WORD = np.zeros(256, bool)
_IN_WORD[list(range(0x30, 0x3A)) + list(range(0x41, 0x5B)) + list(range(0x61, 0x7B)) + list(range(0x80, 0x100))] = True
#: Bytes as they are compared: small letters, and a space for all that is not in a word.
_READ = bytes(x if _IN_WORD[x] else 32 for x in range(256)).lower()
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def words_of(data: bytes) -> list[bytes]:
    """The words of a text in UTF-8."""
    return data.translate(_READ).split()


def read_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts as (number of the first, bytes, start of each text, word hashes, number of each text's first word)."""
    for first, data, bounds in text_chunks(texts):
        inside = np.concatenate(([False], _IN_WORD[data]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        yield first, data, bounds, word_hashes(data, starts, ends, fold_case=True), np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies within one text."""
    n = max(len(hashes) - size + 1, 0)
    sums = hashes[:n] + np.uint64(size)
    for k in range(1, size):
        sums = sums * _FACTOR + hashes[k : k + n]
    whole = np.flatnonzero(np.arange(n) + size <= np.repeat(firsts[1:], np.diff(firsts))[:n])
    return whole, sums[whole]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of each item, with the size and hashes of its shingles."""
    for batch in batches:
        rows = []
        for first, data, bounds, hashes, firsts in read_words(batch.column("text")):
            for k in range(len(bounds) - 1):
                item, words = batch.column("item_id")[first + k].as_py(), words_of(data[bounds[k] : bounds[k + 1]].tobytes())
                length, size = min(WINDOW, len(words)), min(SHINGLE, len(words))
                if words:
                    found = shingles(hashes[firsts[k] : firsts[k + 1]], np.array([0, len(words)]), size)[1].view(np.int64)
                    for at in range(len(words) - length + 1):
                        rows.append((item, b" ".join(words[at : at + length]).decode(), length, size, found[at : at + length - size + 1].tolist()))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["item_id", "window", "length", "size", "shingles"])


def shingle_table(found: DataFrame) -> np.ndarray:
    """A bit for each value of a ``shingle``'s first ``TABLE_BITS`` bits: whether one of ``found`` begins so."""
    bit = F.shiftrightunsigned("shingle", 64 - TABLE_BITS)
    rows = found.groupBy(F.floor(bit / _BITS_PER_ROW).alias("row")).agg(
        F.bitmap_construct_agg(F.pmod(bit, F.lit(_BITS_PER_ROW))).alias("bits")
    )
    table = np.zeros((1 << TABLE_BITS) // 8, np.uint8)
    for row, bits in rows.collect():
        table[row * _BITS_PER_ROW // 8 :][: len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _listed(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    bit = values >> np.uint64(64 - TABLE_BITS)
    return np.flatnonzero(table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)


def shingle_counts(documents: DataFrame, table: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often the documents have each ``shingle`` of the table, and others that begin alike."""
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for _, _, _, hashes, firsts in read_words(batch.column("text")):
                for size in sizes:
                    values = shingles(hashes, firsts, size)[1]
                    found.append(values[_listed(values, shared.value)])
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "count"])

    counts = documents.select("text").mapInArrow(count, "shingle long, count long")
    return counts.groupBy("shingle").agg(F.sum("count").alias("count"))


def _places(documents: DataFrame, table: np.ndarray, sizes: list[int]) -> DataFrame:
    """Each document's id and number of words, and where it has shingles of the table, with the words around them."""
    shared = documents.sparkSession.sparkContext.broadcast(table)
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("lead", pa.int32()), ("words", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places = np.zeros(len(batch), np.int64), [[] for _ in range(len(batch))]
            for first, data, bounds, hashes, firsts in read_words(batch.column("text")):
                counts[first : first + len(bounds) - 1] = np.diff(firsts)
                for size in sizes:
                    starts, values = shingles(hashes, firsts, size)
                    listed = _listed(values, shared.value)
                    owners = np.searchsorted(firsts, starts[listed], "right") - 1
                    around = WINDOW - size if size == SHINGLE else 0
                    for k in np.unique(owners):
                        words = words_of(data[bounds[k] : bounds[k + 1]].tobytes())
                        for n in listed[owners == k]:
                            at = int(starts[n] - firsts[k])
                            begin = max(at - around, 0)
                            text = b" ".join(words[begin : at + size + around]).decode()
                            places[first + k].append({"shingle": int(values[n].view(np.int64)), "at": at, "lead": at - begin, "words": text})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(places, pa.list_(place))], ["doc_id", "n_words", "places"]
            )

    columns = "doc_id long, n_words long, places array<struct<shingle: long, at: long, lead: int, words: string>>"
    return documents.select("doc_id", "text").mapInArrow(read, columns)


def merged_spans(spans: Column) -> Column:
    """Sorted spans (``start``, ``end``) with those that overlap or touch made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        begun = F.concat(done, F.array(span))
        return F.when(F.size(done) == 0, begun).when(last["end"] < span["start"], begun).otherwise(
            F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined))
        )

    return F.aggregate(spans, F.array().cast("array<struct<start: long, end: long>>"), add)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of each document (``doc_id``, ``text``) lie in a passage of a benchmark item (``item_id``, ``text``).

    Returns for every row of ``documents`` its ``doc_id``, ``n_words``, ``spans``
    (numbers of the first word and the one after the last, of each stretch) and
    ``items``, the ids of the items found, as sorted text. An item with fewer than
    ``WINDOW`` words must be found whole. A missing text has no words, and an item
    without words is never found. An item without an id is listed as an empty
    text, items with the same id as one. Other columns are not read.
    """
    bound_batches(documents.sparkSession)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    windows = _stored(items.mapInArrow(_windows, "item_id string, window string, length int, size int, shingles array<long>"), "benchmark-windows")
    sizes = [r.size_ for r in windows.select(F.col("size").alias("size_")).distinct().collect()]
    tokens = windows.select("window", "length", F.posexplode("shingles").alias("offset", "shingle")).distinct()

    counts = shingle_counts(documents, shingle_table(tokens), sizes)
    ordered = tokens.join(counts, "shingle", "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")).alias("rarest")
    prefixes = ordered.groupBy("window", "length").agg(rarest).where("rarest.count > 0").select("window", "length", "rarest.*")
    prefixes = _stored(prefixes, "benchmark-prefixes")

    read = _places(documents, shingle_table(prefixes), sizes).withColumn("row", F.monotonically_increasing_id())
    read = _stored(read, "benchmark-places")
    places = read.where(F.size("places") > 0).select("row", F.explode("places").alias("place")).select("row", "place.*")
    met = join_checked(places, prefixes, "shingle").where("lead >= offset")
    there = F.array_join(F.slice(F.split("words", " "), F.col("lead") - F.col("offset") + 1, F.col("length")), " ")
    start = F.col("at") - F.col("offset")
    hits = met.where(there == F.col("window")).select("row", start.alias("start"), (start + F.col("length")).alias("end"), "window")
    hits = _stored(hits, "benchmark-hits")

    spans = hits.groupBy("row").agg(merged_spans(F.array_sort(F.collect_set(F.struct("start", "end")))).alias("spans"))
    owners = windows.select("window", "item_id").distinct()
    named = join_checked(hits.select("row", "window").distinct(), owners, "window")
    named = named.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return read.join(spans, "row", "left").join(named, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )
