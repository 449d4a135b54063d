"""Benchmark passages in documents against a plain search, on made-up rows and on the tables."""

import os
import random
import re

import pytest

from ridgeline.llm.contamination import WINDOW, benchmark_passages, document_contamination
from ridgeline.session import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower().decode())


def expected(documents, items):
    """For each document, by id: number of words, those hit, and the items found."""
    windows = {}
    for item_id, text in items:
        w = words(text)
        for k in range(max(len(w) - WINDOW, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + WINDOW]), set()).add("" if item_id is None else str(item_id))
    lengths = {len(w) for w in windows}
    for doc_id, text in documents:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                for item in windows.get(tuple(w[k : k + n]), ()):
                    found.add(item)
                    hit.update(range(k, k + n))
        yield doc_id, len(w), tuple(sorted(hit)), tuple(sorted(found))


def found(rows):
    return [(r.doc_id, r.n_words, tuple(x for s in r.spans for x in range(s.start, s.end)), tuple(r["items"])) for r in rows.collect()]


@pytest.mark.parametrize("seed", range(3))
def test_made_up_texts(spark, seed):
    """Few different words, so that shingles and windows recur; short, repeated, missing and unnamed items."""
    rng = random.Random(seed)
    letters = ["a", "b", "Cé", "d4", "ñandú"][: 2 + seed]
    line = lambda n: " ".join(rng.choices(letters, k=n))
    items = [(k, line(rng.randint(8, 16))) for k in range(12)] + [(3, line(11)), (None, line(12)), (50, None), (51, "?!"), (52, "zz, top"), (53, "yy")]
    documents = [(k, line(rng.randint(0, 60))) for k in range(60)] + [(None, items[0][1] + "."), (7, items[1][1]), (7, None), (8, "")]
    documents += [(90, "x " * 30_000 + items[2][1] + " y" * 9), (91, "a zz-top b yy"), (92, "\n".join(items[4][1].upper().split()))]
    benchmark = spark.createDataFrame([(*x, "other") for x in items], "item_id long, text string, window string")
    rows = spark.createDataFrame([(*x, 1) for x in documents], "doc_id long, text string, row int").repartition(3)
    key = lambda x: (str(x[0]), x[1:])
    assert sorted(found(benchmark_passages(rows, benchmark)), key=key) == sorted(expected(documents, items), key=key)
    assert benchmark_passages(rows.limit(0), benchmark).count() == 0
    clean = benchmark_passages(rows, benchmark.limit(0)).collect()
    assert len(clean) == len(documents) and not any(r.spans or r["items"] for r in clean)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    documents = [tuple(r) for r in read_table(spark, root, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_table(spark, root, "benchmark").select("item_id", "text").collect()]
    want = {d: (n, len(hit), len(items), bool(hit)) for d, n, hit, items in expected(documents, items)}
    rows = document_contamination(spark, root).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in rows} == want
    assert any(r.contaminated for r in rows) and len(rows) == len(documents)
