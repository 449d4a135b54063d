"""Spelling variants: words that differ from a much more frequent one by a single edit.

An edit leaves all of a word as it was but for a short stretch, so two words that
are one edit apart agree before and after one of the stretches of the longer one.
Words are gathered by what they have around each stretch, which puts no more
words together than a stretch can spell. Such groups are laid out as matrices of
code points, one padded on the right and one on the left, and blocks of rows are
compared at once: two words are one edit apart exactly if their common
prefix and suffix together reach the longer length less one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.texts import bound_batches
from ridgeline.session import run_dir

#: Words have at least this many code points and occurrences.
MIN_LENGTH = 6
MIN_COUNT = 5
#: A form is at least this many times as frequent as its variant.
TIMES = 5

#: Code points of a stretch. Words of more than 2 * STRETCHES code points have longer ones, not more of them.
STRETCH = 2
STRETCHES = 32
#: Code points compared at once, and different words that a task counts before it hands them on.
CELLS = 1 << 22
COUNTED = 1 << 19

_WORD = re.compile("[A-Za-zÀ-ÿ]{%d,}" % MIN_LENGTH)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()

    def taken() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update(_WORD.findall((text or "").encode().lower().decode()))  # bytes have only A-Z made small
            if len(counts) > COUNTED:
                yield taken()
                counts.clear()
    yield taken()


def word_counts(documents: DataFrame) -> DataFrame:
    """Each ``word`` of the texts that is long and frequent enough, with ``n``, how often it occurs."""
    bound_batches(documents.sparkSession)
    counts = documents.select("text").mapInArrow(_count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _blocks(groups: pa.RecordBatch) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The groups in order of length, as many together as ``CELLS`` allows: their words, and where each one's group ends."""
    groups = pa.Table.from_batches([groups]).sort_by("longest")
    sizes, longest = groups["words"].combine_chunks().value_lengths().to_numpy(), groups["longest"].to_numpy()
    first = 0
    while first < len(groups):
        cells = np.cumsum(sizes[first:]) * longest[first:]
        last = first + max(1, int(np.searchsorted(cells, CELLS, "right")))
        part, size = groups.slice(first, last - first), sizes[first:last]
        row = np.repeat(np.arange(len(size)), size)
        words = pa.table({k: part[k].combine_chunks().flatten() for k in ("words", "counts")})
        for k in ("longest", "start", "width"):
            words = words.append_column(k, part[k].take(pa.array(row)))
        yield words, np.cumsum(size)[row]
        first = last


def _code_points(words: list[str], longest: int) -> np.ndarray:
    return np.array(words, f"<U{longest}").view(np.uint32).reshape(len(words), longest)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of words one edit apart, both ways round. A pair comes up in one group only, that of its first difference."""
    for batch in batches:
        for table, ends in _blocks(batch):
            words = table["words"].to_pylist()
            lengths = np.array([len(w) for w in words])
            longest, start, width = (table[k].to_numpy() for k in ("longest", "start", "width"))
            left = _code_points(words, int(longest.max()))
            right = _code_points([w[::-1] for w in words], int(longest.max()))
            after, shift = ends - np.arange(len(words)) - 1, 0
            pairs = []
            while len(rows := np.flatnonzero(after > shift)):
                shift += 1
                prefix = (left[rows] != left[rows + shift]).argmax(axis=1)
                suffix = (right[rows] != right[rows + shift]).argmax(axis=1)
                longer = np.maximum(lengths[rows], lengths[rows + shift])
                near = (longer == longest[rows]) & (prefix + suffix >= longer - 1) & (prefix < start[rows] + width[rows])
                pairs.append(np.stack([rows[near], rows[near] + shift]))
            a, b = np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1)
            a, b = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
            columns = [table["words"].take(a), table["words"].take(b), table["counts"].take(b)]
            yield pa.RecordBatch.from_arrays([c.combine_chunks() for c in columns], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``) of different words one edit apart, with ``near_n``, the ``n`` of the second."""
    # A word is the longer one of a pair, or as long, or shorter by one.
    sized = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longest"))
    sized = sized.withColumn("width", F.greatest(F.lit(STRETCH), F.ceil(F.col("longest") / STRETCHES)).cast("int"))
    keyed = sized.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("longest") - 1, F.col("width"))))
    behind = F.greatest(F.col("longest") - F.col("start") - F.col("width"), F.lit(0))
    around = F.xxhash64(F.left("word", F.col("start")), F.right("word", behind))
    groups = keyed.groupBy("longest", "start", "width", around.alias("around")).agg(F.collect_list(F.struct("word", "n")).alias("found"))
    groups = groups.where(F.size("found") > 1).select("longest", "start", "width", F.col("found.word").alias("words"), F.col("found.n").alias("counts"))
    return groups.mapInArrow(_near, "word string, near string, near_n long")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each ``word`` leads to, as ``root``; every pass doubles the steps taken."""
    roots = _stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = _stored(roots.join(further, "root", "left"), "spelling-roots")
        roots = moved.select("word", F.coalesce("_next", "root").alias("root"))
        if moved.where("_next is not null").isEmpty():
            return roots


def spelling_variants(documents: DataFrame) -> DataFrame:
    """The words of all texts, each with the form that it is a variant of.

    Returns ``word`` (letters up to U+00FF, A-Z made small), ``form``, its near word that is most
    frequent, if that is ``TIMES`` times as frequent as the word (of equals the
    first in code-point order; else null), ``root``, the last of the forms of
    forms, ``n``, the occurrences, ``n_near``, the number of near words, and
    ``form_n``. Missing and empty texts have no words; repeated rows count each
    time. Only the column ``text`` is read.
    """
    words = _stored(word_counts(documents), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    frequent = -F.col("best.less") >= TIMES * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    found = _stored(found, "spelling-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
