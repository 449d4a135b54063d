"""From raw documents to packed training bins, one stored table per stage.

Each stage takes (spark, docs, root) and works on all documents that the stage
before it kept. All but the last return the columns of ``docs``; the first adds
``row_key``, which tells rows apart whose ids are missing or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.exact_duplicates import exact_duplicates
from ridgeline.llm.language import UNKNOWN, identify, train
from ridgeline.llm.measures import measure
from ridgeline.llm.mixing import mix
from ridgeline.llm.near_duplicates import near_duplicates
from ridgeline.llm.packing import pack
from ridgeline.operators.joins import join_checked
from ridgeline.session import read_table, run_dir


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that can be told, which is filled in where ``lang`` is missing; those without any letter go.

    Where no document names its language there is none to learn, and all with a letter stay as they are.
    """
    model = train(docs)
    if model.languages:
        rows = docs.select(F.struct("*").alias("row"), "text")
        known = identify(rows, model, ["row"]).where(F.col("lang_pred") != UNKNOWN).select("row.*", "lang_pred")
        known = known.withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred")
    else:
        known = docs.where(F.col("text").rlike(r"\p{L}"))
    return known.withColumn("row_key", F.monotonically_increasing_id())


def _one_of_each(docs: DataFrame, groups: DataFrame, name: str) -> DataFrame:
    """The row with the least id of each group, from (row_key, group) rows; one without an id only where no other is."""
    groups = _stored(groups, name)
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    kept = groups.join(docs.select("row_key", "doc_id"), "row_key").groupBy("group").agg(F.min(order).alias("least"))
    copies = _stored(groups.join(kept.select("least.row_key"), "row_key", "left_anti").select("row_key"), f"{name}-copies")
    return join_checked(docs, copies, "row_key", "left_anti").select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    found = exact_duplicates(docs.select(F.col("row_key").alias("doc_id"), "text"))
    return _one_of_each(docs, found.select(F.col("doc_id").alias("row_key"), F.col("keep_id").alias("group")), "texts")


def distinct_contents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the least id."""
    found = near_duplicates(docs.select(F.col("row_key").alias("doc_id"), "text"))
    return _one_of_each(docs, found.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group")), "contents")


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in whole documents: not at all, once or twice.

    Documents are told apart by id and text, so that reruns give the same mix.
    """
    mark = F.xxhash64("doc_id", "text")
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    taken = mix(docs.withColumn("doc_id", mark)).groupBy(F.col("doc_id").alias("_mark")).agg(F.max(times).alias("_times")).where("_times > 0")
    taken = _stored(taken, "taken")
    found = join_checked(docs, taken, mark == F.col("_mark"))
    return found.withColumn("_times", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns)


def packed_bins(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The bins in which the documents are trained on."""
    return pack(_stored(measure(docs, ["doc_id", "source"], fingerprint=True), "measures"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("mix", mixed_sources),
    ("bins", packed_bins),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; returns the packed bins."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = _stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
