"""Best-fit packing of documents into bins, keeping copies and sources apart.

Bins of a lane are kept in the order of their free room, and each carries a
bitmap of the sources and one of the duplicate clusters it holds. A document,
largest first, goes to the fullest bin that has room for it and holds neither
its source nor a copy: the search starts at the first bin with enough room and
goes on until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.measures import measure
from ridgeline.session import read_table, run_dir

BIN_WORDS = 2048
#: Documents packed together; the lanes follow the number of documents.
LANE_DOCUMENTS = 4096


def best_fit(pieces: list[tuple[int, str | None, int]], capacity: int) -> list[int]:
    """The bin of each (size, source, cluster) piece; sizes are at most ``capacity`` and do not grow.

    An unknown source conflicts with none.
    """
    sources: dict[str, int] = {}
    clusters: dict[int, int] = {}
    room: list[tuple[int, int]] = []
    held: list[tuple[int, int]] = []
    bins = []
    for size, source, cluster in pieces:
        its_source = 0 if source is None else 1 << sources.setdefault(source, len(sources))
        its_cluster = 1 << clusters.setdefault(cluster, len(clusters))
        at = bisect_left(room, (size, -1))
        while at < len(room) and (held[room[at][1]][0] & its_source or held[room[at][1]][1] & its_cluster):
            at += 1
        if at < len(room):
            free, chosen = room.pop(at)
        else:
            free, chosen = capacity, len(held)
            held.append((0, 0))
        held[chosen] = (held[chosen][0] | its_source, held[chosen][1] | its_cluster)
        if free > size:
            insort(room, (free - size, chosen))
        bins.append(chosen)
    return bins


def pack(documents: DataFrame, capacity: int = BIN_WORDS) -> DataFrame:
    """Bins for (``doc_id``, ``size``, ``source``, ``cluster``) rows.

    Returns a row for each piece of a document: ``doc_id``, ``part``, ``start``
    (in words), ``size`` and ``bin``. Documents longer than a bin are cut into
    full bins and a rest. Documents of size 0 take no room and have no bin. Among
    equal sizes, those without an id come last.
    """
    lanes = max(1, -(-documents.count() // LANE_DOCUMENTS))

    def fill(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        cut = []
        for doc, size, source, cluster in zip(*(rows[k].to_pylist() for k in ("doc_id", "size", "source", "cluster"))):
            starts = range(0, size, capacity)
            cut += [(min(capacity, size - at), doc, part, at, source, cluster) for part, at in enumerate(starts)]
            cut += [(0, doc, 0, 0, source, cluster)] * (not size)
        cut.sort(key=lambda x: (-x[0], x[1] is None, x[1] or 0, x[2]))
        used = [x for x in cut if x[0]]
        bins = best_fit([(x[0], x[4], x[5]) for x in used], capacity)
        found = [(key[0].as_py() << 32) + b for b in bins] + [None] * (len(cut) - len(used))
        columns = [[x[k] for x in cut] for k in (1, 2, 3, 0)] + [found]
        return pa.table({k: pa.array(c, pa.int64()) for k, c in zip(("doc_id", "part", "start", "size", "bin"), columns)})

    lane = F.pmod(F.xxhash64(F.coalesce("doc_id", "cluster")), F.lit(lanes))
    dealt = documents.select("doc_id", "size", "source", "cluster", lane.alias("lane"))
    return dealt.groupBy("lane").applyInArrow(fill, "doc_id long, part long, start long, size long, bin long")


def document_bins(spark: SparkSession, root: str) -> DataFrame:
    """Bins of all documents, with equal texts as duplicate clusters."""
    documents = read_table(spark, root, "documents")
    work = run_dir(spark, "bins")
    measure(documents, ["doc_id", "source"], fingerprint=True).write.parquet(work)
    return pack(spark.read.parquet(work))
