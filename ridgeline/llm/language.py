"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the hashed n-grams of labelled texts per language with Spark.
The table of log probabilities (n-gram bucket by language) goes to every task,
where each text's sparse n-gram counts are scored against it with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.texts import bound_batches
from ridgeline.session import read_table

UNKNOWN = "und"
GRAM_LENGTHS = (1, 2, 3)
BUCKET_BITS = 16
#: At most about so many labelled documents are used for training.
TRAINING_DOCUMENTS = 20_000
#: Characters scored at once.
CHUNK_CHARACTERS = 1 << 19

_LETTER = regex.compile(r"\p{L}")
_STEP = np.uint32(0x9E3779B1)


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of the lower-cased texts, a row for each length, and where each text begins.

    Texts are framed by line feeds. An n-gram that would run over into the next
    text has the bucket after the last.
    """
    spelt = ["\n" + x.lower() + "\n" for x in texts]
    codes = np.frombuffer("".join(spelt).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(x) for x in spelt])
    state, found = np.zeros(len(codes), np.uint32), np.full((len(GRAM_LENGTHS), len(codes)), 1 << BUCKET_BITS, np.int32)
    for k in range(max(GRAM_LENGTHS)):
        state = (state[: len(codes) - k] ^ codes[k:]) * _STEP
        state ^= state >> np.uint32(15)
        if k + 1 in GRAM_LENGTHS:
            row = found[GRAM_LENGTHS.index(k + 1)]
            row[: len(state)] = state >> np.uint32(32 - BUCKET_BITS)
            for back in range(1, k + 1):
                row[ends - back] = 1 << BUCKET_BITS
    return found, ends - np.array([len(x) for x in spelt])


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and a row of log P(bucket | language) for each; the bucket after the last counts nothing."""

    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its posterior; ``und`` and 0 without letters or languages."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, x in enumerate(texts) if self.languages and x and _LETTER.search(x)]
        first = 0
        while first < len(known):
            last, size = first, 0
            while last < len(known) and (last == first or size + len(texts[known[last]]) <= CHUNK_CHARACTERS):
                size += len(texts[known[last]])
                last += 1
            found, starts = gram_buckets([texts[i] for i in known[first:last]])
            every = np.empty((len(self.languages), last - first))
            for k, table in enumerate(self.log_probability):
                every[k] = self.log_prior[k] + sum(np.add.reduceat(table.take(row), starts, dtype=np.float64) for row in found)
            posterior = 1 / np.exp(every - every.max(axis=0)).sum(axis=0)
            for i, k, p in zip(known[first:last], every.argmax(axis=0), posterior):
                names[i], scores[i] = self.languages[k], float(p)
            first = last
        return names, scores


def train(labelled: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from rows (``doc_id``, ``text``, ``lang``); more than ``limit`` are thinned out by a hash of their id.

    Rows without a language are left out. What reaches the driver is one count
    for each language and bucket.
    """
    bound_batches(labelled.sparkSession)
    labelled = labelled.where("lang is not null")
    share = min(1.0, limit / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                found, _ = gram_buckets([text or ""])
                total = sums.setdefault(lang, np.zeros(2 + (1 << BUCKET_BITS), np.int64))
                total[:-1] += np.bincount(found.ravel(), minlength=len(total) - 1)
                total[-1] += 1
        for lang, total in sums.items():
            total[-2] = total[-1]
            at = np.flatnonzero(total[:-1])
            columns = [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    counted = drawn.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
    rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.zeros((len(languages), 1 + (1 << BUCKET_BITS)))
    table[[languages.index(x) for x in rows["lang"]], rows["bucket"]] = rows["n"]
    documents, grams = table[:, -1].copy(), table[:, :-1] + 0.5
    table[:, :-1] = np.log(grams / grams.sum(axis=1, keepdims=True))
    table[:, -1] = 0
    return LanguageModel(languages, np.log(documents / max(1, documents.sum())), table.astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel, columns: list[str]) -> DataFrame:
    """``columns`` of the documents with ``lang_pred`` and ``score``, the posterior of the predicted language.

    The whole of each text is read. Texts that are missing or hold no letter are ``und`` with score 0.
    """
    bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column("_text").to_pylist())
            kept = [batch.column(k) for k in columns]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*columns, "lang_pred", "score"]
            )

    rows = documents.select(*columns, F.col("text").alias("_text"))
    kinds = rows.select(*columns).schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(label, kinds)


def held_out() -> F.Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document: doc_id, held_out, lang_pred, score."""
    documents = read_table(spark, root, "documents")
    model = train(documents.where(~held_out()))
    found = identify(documents.select("doc_id", "text"), model, ["doc_id"])
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
