"""Word counts and text fingerprints of documents, taken in one pass over their texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.texts import bound_batches, count_words


def measure(documents: DataFrame, columns: list[str], fingerprint: bool = False) -> DataFrame:
    """``columns`` of the documents with ``size``, the words of the whole text, and on request ``cluster``.

    ``cluster`` is a hash of the text's words, so texts that differ only in
    white space share it. A missing text has no words.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("_text")
            found = [*(batch.column(k) for k in columns), pa.array(count_words(texts))]
            if fingerprint:
                words = (b" ".join((x or "").encode().split()) for x in texts.to_pylist())
                found.append(pa.array([xxhash.xxh3_64_intdigest(x) - (1 << 63) for x in words], pa.int64()))
            yield pa.RecordBatch.from_arrays(found, names)

    bound_batches(documents.sparkSession)
    rows = documents.select(*columns, F.col("text").alias("_text"))
    kinds = rows.select(*columns).schema.add("size", "long")
    kinds = kinds.add("cluster", "long") if fingerprint else kinds
    names = kinds.fieldNames()
    return rows.mapInArrow(read, kinds)
