"""Merkle manifest of a set of documents: one digest for all of them, one for each group, and a proof for each document.

Whoever holds the root can check a single document, without the others, by
folding its digest with those of its siblings up to the root.

A group's documents stand in order of their ids, but are never sorted: the ids
form a bitmap of 64-bit words, of which only those with a bit set are kept. Each
word comes with the number of documents before it, so a document's place is that
number plus the bits below its own. Nodes then go by their place into arrays of
``BLOCK`` slots, and each array is folded ``LEVELS`` levels up at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.windows import range_partition_ids
from ridgeline.session import run_dir

#: Children of a node, levels folded at once, and the slots that this takes.
FAN = 8
LEVELS = 3
BLOCK = FAN**LEVELS

#: Word of the bitmap for rows without an id: it comes before those of all 64-bit ids.
_NO_ID = -(1 << 58)


def _field(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in front, so that no two rows read the same; ``-`` is a null."""
    return F.sha2(F.concat(*map(_field, values)), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's to the root's, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _before(rows: DataFrame, group: str, order: list[Column], amount: Column) -> DataFrame:
    """``rows`` with ``before``, the ``amount`` of the rows ahead of each in its group, and ``n``, that of the whole group.

    Totals are taken within ranges of rows and then over the ranges, so no task holds a large group.
    """
    ranged = range_partition_ids(rows.withColumn("_amount", amount), [F.col(group), *order])
    ahead = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_pid", group).agg(F.sum("_amount").alias("_sum")).select(
        "_pid", group, F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_ahead"), F.sum("_sum").over(Window.partitionBy(group)).alias("n")
    )
    inside = Window.partitionBy("_pid", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("before", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
    return summed.join(ranges, ["_pid", group]).withColumn("before", F.col("before") + F.col("_ahead")).drop("_pid", "_amount", "_ahead")


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``n``, the leaves of their tree, and ``pos``, their place in it."""
    bit = F.col("doc_id").bitwiseAND(63).cast("int")
    leaves = leaves.withColumn("word", F.coalesce(F.shiftright("doc_id", 6), F.lit(_NO_ID)))
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")
    words = leaves.groupBy("tree", "word").agg(bits, F.count(F.lit(1)).alias("rows"))
    directory = _stored(_before(words, "tree", [F.col("word")], F.col("rows")), "manifest-directory")
    unique = F.coalesce(F.bit_count("bits"), F.lit(0)) == F.col("rows")

    below = F.col("bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit)))
    columns = [*(c for c in leaves.columns if c != "word"), "n"]
    ranked = leaves.join(directory.where(unique), ["tree", "word"]).select(*columns, (F.col("before") + F.bit_count(below)).alias("pos"))
    repeated = directory.where(~unique)
    if repeated.isEmpty():
        return ranked
    # A bit can't tell rows apart that share an id or have none: their digests put them in order.
    some = leaves.join(repeated.withColumnRenamed("before", "_start"), ["tree", "word"]).drop("bits", "rows")
    some = some.withColumn("_word", F.concat_ws("/", "word", "tree")).withColumn("_row", F.monotonically_increasing_id()).withColumnRenamed("n", "_n")
    some = _before(some, "_word", [F.col("doc_id"), F.col("leaf"), F.col("_row")], F.lit(1)).drop("n").withColumnRenamed("_n", "n")
    return ranked.unionByName(some.select(*columns, (F.col("_start") + F.col("before")).alias("pos")))


def _parents(digests: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda k: F.sha2(F.array_join(F.slice(digests, k * FAN + 1, F.lit(FAN)), ""), 256))


def _step(digests: Column, at: Column) -> Column:
    """The siblings before and after the digest ``at`` a slot."""
    slot = at % FAN
    return F.struct(
        F.array_join(F.slice(digests, at - slot + 1, slot), "").alias("before"),
        F.array_join(F.slice(digests, at + 2, FAN - 1 - slot), "").alias("after"),
    )


def _folded_up(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of every pass from the leaves up, and the one node that remains of each tree.

    ``nodes`` have ``tree``, ``n``, ``pos``, ``digest`` and others that stay with the leaves; ``largest`` is the greatest ``n``.
    """
    passes = []
    while not passes or largest > 1:
        inner = [c for c in nodes.columns if c not in ("tree", "n")]
        slots = F.sort_array(F.collect_list(F.struct("pos", *(c for c in inner if c != "pos")))).alias("slots")
        blocks = nodes.groupBy("tree", "n", F.floor(F.col("pos") / BLOCK).alias("block")).agg(slots)
        blocks = blocks.withColumn("level0", F.transform("slots", lambda x: x["digest"]))
        for k in range(LEVELS):
            # A tree is done once one node remains.
            level = F.when(F.col("n") > FAN**k, _parents(F.col(f"level{k}"))).otherwise(F.col(f"level{k}"))
            blocks = blocks.withColumn(f"level{k + 1}", level)
        blocks = _stored(blocks, "manifest-blocks")
        passes.append(blocks)
        nodes = blocks.select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("pos"), F.get(f"level{LEVELS}", 0).alias("digest"))
        largest = -(-largest // BLOCK)
    return passes, nodes


def _proved(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of ``passes`` with their ``proof``, and all that ``tops`` say of a tree; these have ``tree`` and ``proof``."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for k, blocks in enumerate(reversed(passes), 1):

        def proved(node: Column, at: Column) -> Column:
            steps = [F.when(F.col("n") > FAN**j, _step(F.col(f"level{j}"), F.floor(at / FAN**j).cast("int"))) for j in range(LEVELS)]
            return F.struct(node.alias("node"), F.array_compact(F.array(*steps)).alias("steps"))

        told = [c for c in above.columns if c not in ("block", "proof")]
        found = blocks.join(above, ["tree", "block"]).select(*told, "proof", F.explode(F.transform("slots", proved)).alias("_x"))
        proof = F.concat("_x.steps", "proof").alias("proof")
        above = found.select(*told, proof, *(["_x.node.*"] if k == len(passes) else [F.col("_x.node.pos").alias("block")]))
    return above


def prove(documents: DataFrame, group: str = "lang") -> DataFrame:
    """The ``documents`` with ``subroot``, the digest of their group, ``root``, that of all, and the ``proof`` between.

    ``documents`` have ``doc_id``, the column ``group``, ``leaf`` and any others, which are
    returned with them; columns named like those added here are not. The leaves of a group ascend by ``doc_id``. Every 8
    nodes in a row have one parent, until one is left; the groups in order of their
    names, the null group first, make up the rest of the tree in the same way. A
    ``proof`` lists, per level, the siblings before and after. Rows without an id come
    first in their group, and rows with the same id stand in order of their digests. No documents give no rows.
    """
    others = [c for c in documents.columns if c not in ("doc_id", "leaf", "subroot", "root", "proof")]
    rows = documents.select("doc_id", "leaf", F.struct(*others).alias("row"), _field(F.col(group)).alias("tree"))
    leaves = _placed(_stored(rows, "manifest-leaves")).select("tree", "n", "pos", F.col("leaf").alias("digest"), "doc_id", "row")
    leaves = _stored(leaves, "manifest-places")
    largest = leaves.agg(F.max("n")).first()[0] or 1
    passes, subroots = _folded_up(leaves, largest)

    name = [F.col("group") != "-", F.substr("group", F.instr("group", ":") + 1)]
    groups = subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group"))
    groups = _before(groups, "tree", name, F.lit(1)).withColumnRenamed("before", "pos")
    count = subroots.count()
    top_passes, roots = _folded_up(groups, count)
    steps = F.array().cast("array<struct<before: string, after: string>>")
    tops = _proved(top_passes, roots.select("tree", F.col("digest").alias("root"), steps.alias("proof")))
    tops = tops.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _proved(passes, tops).select("doc_id", "row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")
