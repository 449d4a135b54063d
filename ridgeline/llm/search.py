"""Exact top-k search by inner product over an impact-ordered index.

Components are whole numbers, floor(256 * x). A block of vectors is indexed once
as posting segments, one for each class of impact (by the bit length of a
component's magnitude), and all queries pass by it. Segments are processed from
the highest impact down, adding to the scores of a batch of queries. What the
lower segments can still add is bounded by the norms of what is left, so vectors
drop out once they provably cannot reach the top; the possible members that
remain are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.session import read_table

TOP = 5
QUERY_EVERY = 50
BLOCK_VECTORS = 4096
BATCH_QUERIES = 512
#: Magnitudes in one class differ by up to so many bits.
CLASS_BITS = 2
#: Vectors are scored exactly once so few of them, as a share of the block, can still be members.
POSSIBLE_SHARE = 0.05


def _matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros; cut to ``width`` if given."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(vectors), max(lengths.max(initial=0), width or 0)))
    found[np.arange(found.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return found[:, :width]


class ImpactIndex:
    """The posting segments of a block of (vec_id, impacts) rows, highest impact first.

    A segment holds the components of one class, and with it stands the norm of
    what the segments after it hold of each vector.
    """

    def __init__(self, rows: pa.RecordBatch):
        self.nameless = rows.column("vec_id").is_null().to_numpy(zero_copy_only=False)
        self.ids = rows.column("vec_id").fill_null(0).to_numpy()
        vectors = _matrix(rows.column("impacts"))
        self.exact = vectors.astype(np.int64)
        level = -(-np.frexp(np.abs(vectors))[1] // CLASS_BITS) * (vectors != 0)
        left = (vectors**2).sum(axis=1)
        self.segments = []
        for k in sorted(set(level.ravel().tolist()) - {0}, reverse=True):
            segment = np.where(level == k, vectors, 0.0)
            left = left - (segment**2).sum(axis=1)
            self.segments.append((segment, np.sqrt(np.maximum(left, 0))))

    def possible(self, queries: np.ndarray, own: np.ndarray, top: int) -> np.ndarray:
        """Which vectors can be among the ``top`` best of each query; ``own`` marks those left out."""
        scores = np.where(own, -np.inf, 0.0)
        lengths = np.sqrt((queries**2).sum(axis=1))[:, None]
        possible = ~own
        for segment, left in self.segments if scores.shape[1] > top else []:
            scores += queries @ segment.T
            rest = lengths * left + 1e-6
            least = np.partition(scores - rest, -top, axis=1)[:, -top, None]
            possible = (scores + rest >= least) & ~own
            if possible.mean() <= POSSIBLE_SHARE:
                break
        return possible

    def best(self, queries: pa.RecordBatch, top: int) -> pa.RecordBatch:
        """The ``top`` best of the block for each query."""
        names, asked = queries.column("vec_id").to_numpy(), _matrix(queries.column("impacts"), self.exact.shape[1])
        possible = self.possible(asked, (names[:, None] == self.ids) & ~self.nameless, top)
        found = []
        for name, query, members in zip(names, asked.astype(np.int64), map(np.flatnonzero, possible)):
            scores = self.exact[members] @ query
            order = np.lexsort((self.ids[members], self.nameless[members], -scores))[:top]
            found += [(name, self.ids[members[i]], scores[i], self.nameless[members[i]]) for i in order]
        query, vector, reached, unnamed = np.array(found, np.int64).reshape(-1, 4).T
        columns = [pa.array(query), pa.array(vector, mask=unnamed.astype(bool)), pa.array(reached)]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def search_blocks(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """Best matches within each block, from rows in the order of their block, its vectors before the queries."""
    block, held, index = None, [], None
    for batch in batches:
        keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in ("block", "asks")])
        starts = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)))) if len(batch) else []
        for first, last in zip(starts, [*starts[1:], len(batch)]):
            if keys[0, first] != block:
                block, held, index = keys[0, first], [], None
            if not keys[1, first]:
                held.append(batch.slice(first, last - first))
                continue
            if held:
                index, held = ImpactIndex(pa.Table.from_batches(held).combine_chunks().to_batches()[0]), []
            for at in range(first, last if index else first, BATCH_QUERIES):
                yield index.best(batch.slice(at, min(BATCH_QUERIES, last - at)), top)


def nearest(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest inner products of each query with all vectors but its own.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and
    last to vectors without one. Queries without a ``vec_id`` are not asked, and
    of several with one ``vec_id`` only that with the least components; all
    vectors with its ``vec_id`` are its own. Vectors that are missing or hold a
    missing or non-finite component take no part; shorter vectors count as
    filled up with zeros.
    """

    def whole(rows: DataFrame) -> DataFrame:
        valid = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        impacts = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
        return rows.where(F.col("embedding").isNotNull() & valid).select("vec_id", impacts.alias("impacts"))

    vectors = whole(vectors)
    queries = whole(queries).where("vec_id is not null").groupBy("vec_id").agg(F.min("impacts").alias("impacts"))
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    mark = F.when(F.col("vec_id").isNull(), F.xxhash64("impacts")).otherwise(F.xxhash64("vec_id"))
    held = vectors.select(F.pmod(mark, F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), "vec_id", "impacts")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asking = queries.select(every.alias("block"), F.lit(True).alias("asks"), "vec_id", "impacts")
    # A block is much work on few bytes, so blocks are not put together by their size.
    dealt = held.union(asking).repartition(blocks, "block").sortWithinPartitions("block", "asks")
    scored = dealt.mapInArrow(lambda batches: search_blocks(batches, top), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last())
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The best matches of every 50th vector among all embeddings."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.pmod("vec_id", F.lit(QUERY_EVERY)) == 0))
