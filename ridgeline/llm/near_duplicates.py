"""Similarity join of documents on their word shingles, with parity sketches.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is 3/4 or more. Sets of sizes a and b that link differ in at most
(a + b) / 7 shingles. A sketch deals the shingles of a set over cells by their
hash and keeps the XOR of each cell's hashes. Two sketches differ in no more
cells than their sets have differing shingles, so among any more filled cells
than that, linked documents agree in one: each document is looked up under that
many of its cells, and what shares none cannot link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.components import connected_components
from ridgeline.llm.texts import bound_batches, mixed, text_chunks, word_bounds, word_hashes
from ridgeline.operators.joins import join_checked
from ridgeline.session import read_table, run_dir

WORDS = 5
#: Sets of up to this many shingles share one size band, with so many cells that each holds one shingle.
SMALL_SET = 64
SMALL_CELLS = 1 << 20

_PLACE = mixed(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's five-word shingles, A-Z read as a-z.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    for _, data, bounds in text_chunks(texts):
        starts, ends = word_bounds(data)
        words = word_hashes(data, starts, ends, fold_case=True)
        limits = np.searchsorted(starts, bounds)
        rows = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            rows += words[k : k + len(rows)] * _PLACE[k]
        rows = mixed(rows)
        for first, last in zip(limits[:-1], limits[1:]):
            if last - first >= WORDS:
                yield np.unique(rows[first : last - WORDS + 1])
            elif last > first:
                yield mixed((words[first:last] * _PLACE[: last - first]).sum(keepdims=True) + np.uint64(last - first))
            else:
                yield rows[:0]


def band_cells(size: int) -> int:
    """Number of cells of the sketches in the band of sets of this size."""
    return SMALL_CELLS if size <= SMALL_SET else 1 << (size - 1).bit_length()


def band_end(size: int) -> int:
    """Largest set size in the band of this size."""
    return SMALL_SET if size <= SMALL_SET else 1 << (size - 1).bit_length()


def sketch_cells(shingles: np.ndarray, cells: int, common: np.ndarray) -> np.ndarray:
    """One value for each filled cell: the XOR of its shingles' hashes, tied to cell and band.

    Cells that hold nothing but ``common`` shingles have the top bit set, so
    that they come last in order: passages that many documents share then
    bring together only documents that consist of little else.
    """
    place = shingles >> np.uint64(65 - cells.bit_length())
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    values = mixed(np.bitwise_xor.reduceat(shingles, first) + mixed(place[first] * np.uint64(2 * cells) + np.uint64(cells)))
    values >>= np.uint64(1)
    if len(common):
        known = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
        values |= np.logical_and.reduceat(known, first).astype(np.uint64) << np.uint64(63)
    return values


def lookup_cells(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The cells under which a set is looked up, in its band and, near the band's end, the next.

    In each band these are the first of its cells in order, one more than the
    shingles in which a linked set of that band can differ.
    """
    size = len(shingles)
    largest, end = size * 4 // 3, band_end(size)
    found = []
    for cells, partner in [(band_cells(size), min(largest, end))] + [(band_cells(end + 1), largest)] * (largest > end):
        values, most = sketch_cells(shingles, cells, common), (size + partner) // 7 + 1
        found.append(np.partition(values, most - 1)[:most] if most < len(values) else values)
    return np.concatenate(found)


def parity_bits(shingles: np.ndarray) -> bytes:
    """A bit for each place that a hash can fall on: whether an odd number of shingles did.

    There are twice as many places as the largest set has shingles in the last
    band where the set is looked up.
    """
    size = len(shingles)
    end = band_end(size)
    places = 2 * (band_end(end + 1) if size * 4 // 3 > end else end)
    odd = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def set_identity(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mixed(mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def describe(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Size, identity and sketches of each document's set, from (doc_id, text) batches.

    Documents with equal sets share ``set_id``; sketches are given once per set
    and task, so copies are not looked up again and again, and only for
    documents with an id, by which their texts can be found again.
    """
    seen: set[int] = set()
    for batch in batches:
        sizes, ids, cells, bits = [], [], [], []
        for doc, shingles in zip(batch.column("doc_id"), shingle_sets(batch.column("text"))):
            sizes.append(len(shingles))
            if not len(shingles):
                ids.append(None), cells.append(None), bits.append(None)
                continue
            ids.append(set_identity(shingles))
            new = doc.is_valid and ids[-1] not in seen
            if new:
                seen.add(ids[-1])
            cells.append(lookup_cells(shingles, common).view(np.int64) if new else None)
            bits.append(parity_bits(shingles) if new else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(ids, pa.int64()),
                pa.array(cells, pa.list_(pa.int64())),
                pa.array(bits, pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_id", "cells", "bits"],
        )


def folded(bits: list[bytes]) -> np.ndarray:
    """Sketches as rows of one length, that of the shortest.

    A sketch folds to half its length by XOR of its halves, as places are
    taken from the low bits of the hash.
    """
    width = min(map(len, bits)) // 8
    rows = np.empty((len(bits), width), np.uint64)
    for k, sketch in enumerate(bits):
        row = np.frombuffer(sketch, np.uint64)
        rows[k] = row if len(row) == width else np.bitwise_xor.reduce(row.reshape(-1, width))
    return rows


Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def alike_sketches(rows: pa.Table) -> Iterator[Pairs]:
    """Pairs (by position) of a member that asks with one of another label whose sizes and sketches allow a link, and how far apart they are."""
    sizes, bits = rows["n_shingles"].to_numpy(), folded(rows["bits"].to_pylist())
    labels, asks = rows["label"].to_numpy(), rows["asks"].to_numpy()
    asking, step = np.flatnonzero(asks), max(1, (1 << 20) // bits.size)
    for first in range(0, len(asking), step):
        own = asking[first : first + step]
        differ = np.bitwise_count(bits[own, None] ^ bits[None]).sum(axis=2, dtype=np.int64)
        both = sizes[own, None] + sizes
        close = (7 * differ <= both) & (labels[own, None] != labels)
        close &= 4 * np.minimum(sizes[own, None], sizes) >= 3 * np.maximum(sizes[own, None], sizes)
        close &= ~asks | (own[:, None] < np.arange(len(sizes)))
        i, j = np.nonzero(close)
        yield own[i], j, differ[i, j] / both[i, j]


def linked_sets(rows: pa.Table) -> Iterator[Pairs]:
    """Pairs (by position) of a member that asks with one of another label whose shingle sets are similar enough, and how far apart they are."""
    sets = rows["shingles"].combine_chunks()
    sizes, labels = sets.value_lengths().to_numpy().astype(np.int64), rows["label"].to_numpy()
    ends = sizes.cumsum()
    shingles = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    held = np.zeros(len(shingles), bool)
    for i in np.flatnonzero(rows["asks"].to_numpy()):
        own = shingles[ends[i] - sizes[i] : ends[i]]
        held[own] = True
        shared = np.add.reduceat(held[shingles], ends - sizes, dtype=np.int64)
        held[own] = False
        either = sizes[i] + sizes - shared
        j = np.flatnonzero((100 * shared >= 75 * either) & (labels != labels[i]))
        yield np.full(len(j), i), j, 1 - shared[j] / either[j]


def forest(found: Iterator[Pairs], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs found, the closest ones that join all labels which the pairs join: fewer than there are labels."""
    a, b, far = (np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 3, *found))
    if len(a) < 2:
        return a, b
    order = np.argsort(far, kind="stable")
    a, b = a[order], b[order]
    tree = np.unique(labels, return_inverse=True)[1]
    trees, kept = np.arange(tree.max() + 1), []
    while len(a):
        # Each tree takes its first pair and joins the tree at the other end.
        ends = np.stack([tree[a], tree[b]], axis=1)
        first = np.full(len(trees), -1)
        first[ends.ravel()[::-1]] = np.arange(2 * len(a))[::-1] // 2
        some = np.flatnonzero(first >= 0)
        taken = np.unique(first[some])
        kept.append((a[taken], b[taken]))
        to = trees.copy()
        to[some] = ends[first[some]].sum(axis=1) - some
        to = np.where((to[to] == trees) & (trees < to), trees, to)
        while (to[to] != to).any():
            to = to[to]
        tree = to[tree]
        apart = tree[a] != tree[b]
        a, b = a[apart], b[apart]
    return tuple(np.concatenate(x) for x in zip(*kept))


GROUP = ["least", "members", "part", "other"]


def pairs_in_groups(batches: Iterator[pa.RecordBatch], find: Callable[[pa.Table], Iterator[Pairs]]) -> Iterator[pa.RecordBatch]:
    """The ``forest`` of the pairs that ``find`` gives for each group of members, from rows in the order of their group.

    Groups with the same least member often share others too; a task gives their pairs once.
    """
    given: set[tuple[int, int]] = set()
    least = None

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        nonlocal least
        if rows["least"][0].as_py() != least:
            least = rows["least"][0].as_py()
            given.clear()
        ids = rows["set_id"].to_numpy()
        a, b = forest(find(rows), rows["label"].to_numpy())
        named = {(min(x, y), max(x, y)) for x, y in zip(ids[a].tolist(), ids[b].tolist())} - given
        given.update(named)
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in named], pa.int64()) for k in (0, 1)], ["a", "b"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
        keys = np.stack([rows[k].to_numpy() for k in GROUP])
        starts = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0))))
        for first, last in zip(starts[:-1], starts[1:]):
            yield pairs(rows.slice(first, last - first))
        held = rows.slice(starts[-1]) if len(rows) else None
    if held is not None:
        yield pairs(held)


#: A shingle is common in this share of all documents, and in no fewer than so many.
COMMON_SHARE = 1e-4
COMMON_DOCUMENTS = 3
#: A task counts the shingles of so many at a time.
BLOCK_SHINGLES = 1 << 22
#: Larger groups are cut into parts of about so many members.
PART_MEMBERS = 1024
#: Where whole sets are compared, one of more shingles than this takes the room of several members.
MEMBER_SHINGLES = 1024
#: Groups with the same least member are compared in one task, unless they are larger than this.
GROUP_MEMBERS = 64


def repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles that several texts of a block share, and how many texts do."""
    held: list[np.ndarray] = []
    size = 0

    def counted() -> pa.RecordBatch:
        found, texts = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
        several = texts >= COMMON_DOCUMENTS
        return pa.RecordBatch.from_arrays([pa.array(found[several].view(np.int64)), pa.array(texts[several])], ["shingle", "texts"])

    for batch in batches:
        for shingles in shingle_sets(batch.column("text")):
            if len(shingles):
                held.append(shingles)
                size += len(shingles)
            if size >= BLOCK_SHINGLES:
                yield counted()
                held.clear()
                size = 0
    yield counted()


def common_shingles(documents: DataFrame) -> np.ndarray:
    """Shingles that a good share of all documents have; they only order the lookup cells.

    All documents are read; a block of texts gives the counts of the shingles
    that several of them share, which leaves out the many that are rare.
    """
    least = max(COMMON_DOCUMENTS, COMMON_SHARE * documents.count())
    counted = documents.select("text").mapInArrow(repeated_shingles, "shingle long, texts long")
    rows = counted.groupBy("shingle").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def cell_groups(cells: DataFrame) -> DataFrame:
    """The groups of sets that share a cell, from (set_id, cell) rows, which may repeat.

    Most groups hold the same members as many others: one of each is given, as
    ``members`` (of the group), ``set_id``, ``n_members`` and ``least``.
    """
    same = Window.partitionBy("cell")
    # A set comes once from each task that has it, but counts once: repeats would cancel out of the XOR that tells groups apart.
    before = F.lag("set_id").over(same.orderBy("set_id"))
    once = cells.withColumn("before", before).where("before is null or before != set_id")
    met = once.select(
        "set_id",
        F.min("set_id").over(same).alias("least"),
        F.max("set_id").over(same).alias("most"),
        F.count("set_id").over(same).alias("n_members"),
        F.bit_xor(F.xxhash64("set_id")).over(same).alias("who"),
    ).where("least < most")
    return met.select(F.xxhash64("who", "n_members").alias("members"), "set_id", "n_members", "least").dropDuplicates(["members", "set_id"])


def _part(n_members: Column) -> tuple[Column, Column]:
    """The number of parts of so many members, and the one that holds ``set_id``."""
    parts = F.greatest(F.lit(1), F.ceil(n_members / PART_MEMBERS)).cast("int")
    return parts, F.pmod(F.xxhash64("set_id"), parts).cast("int")


def _parts_with_first(members: DataFrame) -> DataFrame:
    """Deal each part of a group to a piece of work of its own, along with the first part."""
    parts, own = _part(F.col("n_members"))
    pieces = F.when(own == 0, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own))
    alone = members.withColumn("label", F.col("set_id")).withColumn("asks", F.lit(True))
    return alone.withColumn("part", F.explode(pieces)).withColumn("other", F.lit(0))


def _outsiders_with_all(labelled: DataFrame, room: Column) -> DataFrame:
    """Deal groups of several components to pieces of work that bring the members outside the largest one to all members.

    In each piece the members of one part of those outside have ``asks`` set.
    ``room`` is what a member takes up of a part.
    """
    held = labelled.groupBy("members", "label").agg(F.sum(room).alias("n"))
    held = held.groupBy("members").agg(
        F.max_by("label", F.struct("n", "label")).alias("largest"),
        F.count("label").alias("n_labels"),
        F.sum("n").alias("n_members"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
    )
    rows = labelled.select("least", "members", "set_id", "label").join(held.where("n_labels > 1"), "members")
    parts, own = _part(F.col("n_members"))
    askers, asker = _part(F.col("n_outside"))
    outside = F.col("label") != F.col("largest")
    piece = lambda part, other: F.struct(part.alias("part"), other.alias("other"))
    asked = F.transform(F.sequence(F.lit(0), askers - 1), lambda k: piece(k, own))
    asking = F.transform(F.sequence(F.lit(0), parts - 1), lambda k: piece(asker, k))
    rows = rows.withColumn("piece", F.explode(F.when(outside, F.array_union(asked, asking)).otherwise(asked)))
    asks = outside & (F.col("piece.part") == asker)
    return rows.select("least", "members", "set_id", "n_members", "label", asks.alias("asks"), "piece.part", "piece.other")


def _joined(pieces: DataFrame, contents: DataFrame, find: Callable[[pa.Table], Iterator[Pairs]]) -> DataFrame:
    """Pairs of sets that join what ``find`` brings together in each piece of work, given what to compare of each set."""
    # Very similar sets have many large groups in common, all with the same least member.
    spread = F.pmod("members", F.ceil(F.col("n_members") / GROUP_MEMBERS))
    ordered = pieces.join(contents, "set_id").repartition("least", spread, "part", "other").drop("n_members")
    ordered = ordered.sortWithinPartitions(*GROUP, "set_id")
    return ordered.mapInArrow(lambda batches: pairs_in_groups(batches, find), "a long, b long").distinct()


def _spelt(asked: DataFrame, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """The shingles of the sets asked for, made anew from the texts."""
    asked = asked.select("set_id").distinct().join(sets.select("set_id", "doc_id"), "set_id")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("set_id").to_pylist(), shingle_sets(batch.column("text")))
            # Where several texts share an id, only that of the set counts.
            own = [(k, x.view(np.int64)) for k, x in both if len(x) and set_identity(x) == k]
            columns = [pa.array([k for k, _ in own], pa.int64()), pa.array([x for _, x in own], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "shingles"])

    texts = join_checked(documents.select("doc_id", "text"), asked, "doc_id").select("set_id", "text")
    return texts.mapInArrow(spell, "set_id long, shingles array<long>")


def _verified(pairs: DataFrame, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of set ids whose shingle sets are similar enough."""
    spelt = _spelt(pairs.select(F.explode(F.array("a", "b")).alias("set_id")), documents, sets)
    both = pairs.join(spelt.toDF("a", "left"), "a").join(spelt.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(100 * shared >= 75 * (F.size("left") + F.size("right") - shared)).select("a", "b")


def _labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` with the component of each as ``label``; a set without links is its own."""
    return members.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The group of each document under links of shingle similarity 3/4 or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable over links. Documents without words, or without text,
    have no shingles and stay alone. Rows may repeat, and texts may share an id;
    each row has a result. A row without an id is in the group of those that
    have its very shingles, else its ``component_id`` is null. Other columns of
    ``documents`` are not read.

    Sets that share a lookup cell form groups. In each group, the closest pairs
    that join all members with similar sketches are found and verified. Parts of
    a large group first meet only its first part; then the members outside its
    largest component meet all. So all links lie within the clusters that these
    pairs join. Where a cluster is not yet one component, the shingles of the
    members outside its largest component are compared with those of all. A
    comparison gives fewer pairs than it has members, however many are similar.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    documents = documents.select("doc_id", "text")
    common = common_shingles(documents)
    work = run_dir(spark, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    columns = "doc_id long, n_shingles long, set_id long, cells array<long>, bits binary"
    sketched = stored(documents.mapInArrow(lambda batches: describe(batches, common), columns), "sketched")
    table = stored(sketched.drop("cells"), "sets")
    sets = table.where("bits is not null").dropDuplicates(["set_id"])

    groups = cell_groups(sketched.where("cells is not null").select("set_id", F.explode("cells").alias("cell")))
    members = stored(groups, "members")
    _remove(spark, f"{work}/sketched")  # the cells take as much room as the texts and are done with

    sketches = sets.select("set_id", "n_shingles", "bits")
    pairs = stored(_joined(_parts_with_first(members), sketches, alike_sketches), "pairs")
    links = stored(_verified(pairs, documents, sets), "links")
    labels = connected_components(links)
    large = _outsiders_with_all(_labelled(members.where(F.col("n_members") > PART_MEMBERS), labels), F.lit(1))
    more = stored(_joined(large, sketches, alike_sketches), "more-pairs")

    clusters = connected_components(pairs.union(more)).select("set_id", F.col("label").alias("members"), F.col("label").alias("least"))
    clusters = _labelled(clusters.join(sets.select("set_id", "n_shingles"), "set_id"), labels)
    room = F.greatest(F.lit(1), F.ceil(F.col("n_shingles") / MEMBER_SHINGLES))
    pieces = stored(_outsiders_with_all(clusters, room), "pieces")
    more = stored(_joined(pieces, _spelt(pieces, documents, sets), linked_sets), "more-links")
    if more.head(1):
        labels = connected_components(links.union(more))

    smallest = table.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    smallest = _labelled(smallest, labels)
    least = smallest.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    components = smallest.select("set_id", "label").join(least, "label").select("set_id", "component_id")
    found = table.select("doc_id", "n_shingles", "set_id").join(components, "set_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, root, "documents"))
