"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled, laid end to end and cut into blocks of
equal word counts. Slots of the mix take their source from the points of a
golden-ratio sequence, mapped through the sources' cumulative weights; so every
stretch of the mix holds the sources in their proportions. The slots of a
source, in order, take its blocks in order and start over when all are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.measures import measure
from ridgeline.operators.joins import join_checked
from ridgeline.session import read_table, run_dir

WEIGHTS = (5, 2, 1)
#: Size of the mix, and the most that a source may give, as multiples of the words there are.
MIX_SHARE = 1.5
MOST_REPEATS = 2
#: A block has at most so many words, and fewer where a source would have too few blocks.
BLOCK_WORDS = 4096
LEAST_BLOCKS = 1024
#: Neighbouring Fibonacci numbers: their ratio is the golden ratio for as many points.
POINTS, STEP = 1134903170, 701408733
_CELLS = 4096
_SLOTS_TOGETHER = 1 << 16
_LANES = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per source of (``source``, ``size``) rows: ``source_no``, ``source_size`` and ``target`` in words.

    Sources in order (null last) take the weights in turn and share the mix by
    them. No target exceeds ``MOST_REPEATS`` times the source's size; what is
    left over goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(number, F.lit(len(weights))) + 1)
    totals = totals.select("source", "source_size", number.alias("source_no"), weight.alias("weight"))
    most = MOST_REPEATS * F.col("source_size")
    # In order of how soon a source is used up, the level that the rest would get is highest where the last one is full.
    order = Window.orderBy(most / F.col("weight"), "source_no")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = MIX_SHARE * F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(before), F.lit(0))
    levels = totals.withColumn("level", left / F.sum("weight").over(after))
    return levels.select(
        "source",
        "source_no",
        "source_size",
        F.least(most.cast("double"), F.max("level").over(every) * F.col("weight")).alias("target"),
    )


def _block_words() -> Column:
    return F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.ceil(F.col("source_size") / LEAST_BLOCKS)))


def schedule(targets: DataFrame) -> DataFrame:
    """How often each block of each source is taken: ``source_no``, ``block``, ``times``."""
    spark = targets.sparkSession
    wanted = targets.where("target > 0").select(
        "source_no",
        (F.col("target") / _block_words()).alias("slots"),
        F.ceil(F.col("source_size") / _block_words()).alias("blocks"),
    )
    so_far = Window.orderBy("source_no")
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    to = F.sum("slots").over(so_far) / F.sum("slots").over(every)
    reach = wanted.withColumn("to", to).withColumn("from", F.coalesce(F.lag("to").over(so_far), F.lit(0.0)))
    cells = F.sequence(F.floor(F.col("from") * _CELLS), F.floor(F.col("to") * _CELLS))
    reach = reach.withColumn("cell", F.explode(cells))

    slots = int(round(wanted.agg(F.sum("slots")).first()[0] or 0))
    # id * STEP stays within 64 bits as both are below 2**31.
    point = (F.pmod(F.pmod("id", F.lit(POINTS)) * STEP, F.lit(POINTS)) + 0.5) / POINTS
    points = spark.range(slots).withColumn("point", point).withColumn("cell", F.floor(F.col("point") * _CELLS))
    dealt = points.join(reach, "cell").where((F.col("from") <= F.col("point")) & (F.col("point") < F.col("to")))
    dealt = dealt.select("source_no", "blocks", "id", F.floor(F.col("id") / _SLOTS_TOGETHER).alias("stretch"))

    # Rank within the source: the rank in a stretch of slots, plus the slots of earlier stretches.
    counts = dealt.groupBy("source_no", "stretch").count()
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("source_no", "stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    local = F.row_number().over(Window.partitionBy("source_no", "stretch").orderBy("id")) - 1
    ranked = dealt.withColumn("local", local).join(counts, ["source_no", "stretch"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("local")).where(F.col("rank") < MOST_REPEATS * F.col("blocks"))
    return ranked.groupBy("source_no", F.pmod("rank", "blocks").alias("block")).agg(F.count("id").alias("times"))


def placed(sizes: DataFrame) -> DataFrame:
    """Add ``start``: where each document begins among the words of its source, in shuffled order.

    ``lane`` and ``place`` tell the rows of a source apart, also those that share an id.
    """
    mark = F.xxhash64("doc_id", F.lit("mix"))
    lanes = sizes.withColumn("mark", mark).withColumn("lane", F.pmod(F.shiftrightunsigned("mark", 20), F.lit(_LANES)))
    totals = lanes.groupBy("source_no", "lane").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_no", "lane", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("source_no", "lane").orderBy("mark", "doc_id", "size")
    ahead = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1))
    local = lanes.withColumn("ahead", F.coalesce(ahead, F.lit(0))).withColumn("place", F.row_number().over(order))
    return local.join(totals, ["source_no", "lane"]).withColumn("start", F.col("before") + F.col("ahead")).drop("mark", "before", "ahead")


def mix(documents: DataFrame) -> DataFrame:
    """Words that the mix takes of each document.

    Returns ``doc_id``, ``size`` (words, 0 for a missing text), ``source_size``,
    ``target`` (of its source) and ``taken``, which counts repeats and is at
    most ``MOST_REPEATS`` times ``size``. Reruns give the same mix. Every row of
    ``documents`` has a row, also where an id is missing or repeated.
    """
    spark = documents.sparkSession
    work = run_dir(spark, "mix")
    measure(documents, ["doc_id", "source"]).write.parquet(work)
    sizes = spark.read.parquet(work).select("doc_id", "source", "size")
    targets = source_targets(sizes).toDF("its_source", "source_no", "source_size", "target")
    own = join_checked(sizes, targets, F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source", "source")
    laid = placed(own)
    long = _block_words()
    first, last = F.floor(F.col("start") / long), F.floor((F.col("start") + F.col("size") - 1) / long)
    pieces = laid.withColumn("long", long).withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, last))))
    inside = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("long")) - F.greatest("start", F.col("block") * F.col("long"))
    taken = pieces.join(schedule(targets), ["source_no", "block"], "left").withColumn("taken", F.coalesce(inside * F.col("times"), F.lit(0)))
    found = taken.groupBy("source_no", "lane", "place", "doc_id", "size", "source_size", "target").agg(F.sum("taken").cast("long").alias("taken"))
    return found.select("doc_id", "size", "source_size", "target", "taken")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents' sources."""
    return mix(read_table(spark, root, "documents"))
