"""The stages from documents to bins over rows with missing and repeated ids."""

import corpus_pipeline as corpus

SCHEMA = "doc_id long, text string, source string, lang string"


def test_documents_stay_without_a_language_to_learn(spark):
    rows = [(1, "some words", "s", None), (2, "12 3", "s", None), (3, None, "s", None), (4, "\u044f", "s", None)]
    kept = corpus.known_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 4]


def test_rows_are_told_apart_without_ids_or_languages(spark, tmp_path):
    def stored(rows, name):
        rows.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    one, other, third = (" ".join(f"{x}{k}" for k in range(40)) for x in "abc")
    rows = [(1, one), (3, one), (3, other), (1, one), (None, one), (None, third), (None, third), (7, "12 3"), (8, None), (9, other + " end")]
    docs = spark.createDataFrame([(*x, "s", None) for x in rows], SCHEMA)
    docs = stored(corpus.known_language(spark, docs, ""), "language")
    assert docs.count() == 8
    docs = stored(corpus.distinct_texts(spark, docs, ""), "texts")
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted([(1, one), (3, other), (None, third), (9, other + " end")], key=str)
    docs = stored(corpus.distinct_contents(spark, docs, ""), "contents")
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted([(1, one), (3, other), (None, third)], key=str)
    nameless = stored(docs.where("doc_id is null"), "nameless")
    mixed = stored(corpus.mixed_sources(spark, nameless, ""), "mixed")
    assert {r.text for r in mixed.collect()} == {third}
    assert corpus.packed_bins(spark, mixed, "").count() == mixed.count()


def test_missing_languages_are_filled_in(spark):
    """Made-up texts of two languages, some of which don't say which one."""
    english, spanish = "the people and the house of this time number {}", "la casa de los hombres y el tiempo numero {}"
    rows = [(k, (english, spanish)[k % 2].format(k), (None if k % 5 == 0 else ("en", "es")[k % 2])) for k in range(200)]
    rows = spark.createDataFrame(rows + [(900, "12 34", "en")], "doc_id long, text string, lang string")
    kept = corpus.known_language(spark, rows, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(k, ("en", "es")[k % 2]) for k in range(200)}


def test_whole_run(spark, tmp_path):
    """Made-up documents with copies and near copies, in a folder of their own; and none at all."""
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(k, f"document {k} " + " ".join(f"{w}{k}" for w in "abcdefghijk"), "en", f"s{k % 7}", 1) for k in range(140)]
    rows += [(200 + k, text + " end" * (k % 2), "en", "s1", 1) for k in range(6)] + [(300, None, None, None, None), (301, "...", "en", "s1", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, table in (("some", documents), ("none", documents.where("false"))):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    packed = corpus.run(spark, f"{tmp_path}/some")
    found = {r.doc_id for r in packed.collect()}
    assert found and not found & {201, 202, 203, 204, 205, 300, 301}
    assert corpus.run(spark, f"{tmp_path}/none").count() == 0
