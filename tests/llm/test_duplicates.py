"""Exact and near duplicates against brute force over small made-up texts."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import ridgeline.llm.exact_duplicates as exact
import ridgeline.llm.near_duplicates as near
from ridgeline.llm.components import connected_components
from ridgeline.llm.exact_duplicates import exact_duplicates
from ridgeline.llm.near_duplicates import cell_groups, near_duplicates

SCHEMA = "doc_id long, text string, set_id string, keep_id int"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Texts with copies, near copies in chains, shared passages, odd white space and missing ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdéXY.", k=rng.randint(1, 6)))
    passage = [word() for _ in range(60)]
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "a b c d", "a b c d", "A  b\tc\nd", "a b c d e", "a b c d e f", "x " * 3000]
    for size in (5, 9, 30, 64, 66, 128, 130, 400, 1100):
        for _ in range(4):
            words = [word() for _ in range(size)]
            texts += [" ".join(words), "\n".join(words), " ".join(passage + words)]
            for _ in range(4):
                for _ in range(max(1, size // 40)):
                    words[rng.randrange(size)] = word()
                texts.append(" ".join(words))
            texts.append(" ".join(words + words[: size // 4]))
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(3 * k + 1, text, "clash", None) for k, text in enumerate(made_up_texts())]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


def shingles(text: str | None) -> set[tuple[str, ...]]:
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("part_members", [near.PART_MEMBERS, 3])
def test_near_duplicates_equal_brute_force(documents, monkeypatch, part_members):
    monkeypatch.setattr(near, "PART_MEMBERS", part_members)
    monkeypatch.setattr(near, "GROUP_MEMBERS", min(part_members, near.GROUP_MEMBERS))
    sets = {r.doc_id: shingles(r.text) for r in documents.collect()}
    label = {k: k for k in sets}

    def root(k):
        while label[k] != k:
            k = label[k]
        return k

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    expected = {(k, len(sets[k]), root(k)) for k in ids}
    assert {tuple(r) for r in near_duplicates(documents).collect()} == expected
    assert len({c for _, _, c in expected}) < len(ids) - 100


@pytest.mark.parametrize("find", ["alike_sketches", "linked_sets"])
def test_many_similar_members_give_fewer_pairs_than_members(find):
    """Made-up variants of one text, most of which are similar to most others."""
    rng, members = random.Random(3), 200
    texts = []
    for k in range(members):
        words = [f"w{n}" for n in range(150)]
        for _ in range(1 + k % 3):
            words[rng.randrange(150)] = f"x{k}"
        texts.append(" ".join(words))
    sets = [x.copy() for x in near.shingle_sets(pa.array(texts))]
    shingle_lists = pa.array([x.view("int64") for x in sets], pa.list_(pa.int64()))
    same = dict.fromkeys(["least", "members", "part", "other"], pa.array([0] * members, pa.int64()))
    own = {"set_id": range(members), "label": range(members), "asks": [True] * members, "n_shingles": map(len, sets)}
    own = {name: pa.array(list(values)) for name, values in own.items()}
    rows = pa.table(same | own | {"bits": pa.array(map(near.parity_bits, sets)), "shingles": shingle_lists})
    found = pa.Table.from_batches(near.pairs_in_groups(iter(rows.to_batches(max_chunksize=70)), getattr(near, find))).to_pylist()
    linked = [(a, b) for b in range(members) for a in range(b) if 100 * len({*sets[a]} & {*sets[b]}) >= 75 * len({*sets[a]} | {*sets[b]})]
    assert len(linked) > 10 * members
    assert len(found) == members - 1
    assert {r[k] for r in found for k in "ab"} == set(range(members))
    assert find == "alike_sketches" or {(r["a"], r["b"]) for r in found} <= set(linked)


def test_common_shingles_are_counted_over_all_documents(spark):
    """Made-up passages, each in 7 or 5 of 60,000 texts; 6 make one common."""
    passages = [" ".join(f"p{k}w{n}" for n in range(5)) for k in range(60)]
    texts = [p for k, p in enumerate(passages) for _ in range(5 + 2 * (k % 2))]
    texts += [f"alone{k}" for k in range(60_000 - len(texts))]
    random.Random(2).shuffle(texts)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    expected = {int(x[0]) for x in near.shingle_sets(pa.array(passages[1::2]))}
    assert set(near.common_shingles(documents).tolist()) == expected


def test_groups_of_sets_met_in_two_partitions(spark):
    cells = spark.createDataFrame([(5, 1), (7, 1), (5, 2), (3, 2), (7, 3)], "set_id long, cell long").coalesce(1)
    groups: dict[int, set[int]] = {}
    for row in cell_groups(cells.union(cells)).collect():
        assert row.n_members == 2
        groups.setdefault(row.members, set()).add(row.set_id)
    assert sorted(map(sorted, groups.values())) == [[3, 5], [5, 7]]


def test_copies_in_two_partitions_are_one_group(spark, documents):
    once = documents.where("doc_id < 200").coalesce(1)
    expected = {r.doc_id: r.component_id for r in near_duplicates(once).collect()}
    copies = once.union(once.withColumn("doc_id", F.col("doc_id") + 1000))
    for row in near_duplicates(copies).where("n_shingles > 0").collect():
        assert row.component_id == expected[row.doc_id % 1000]


@pytest.mark.parametrize("range_documents", [exact.RANGE_DOCUMENTS, 2])
def test_exact_duplicates_equal_grouping_by_text(documents, monkeypatch, range_documents):
    monkeypatch.setattr(exact, "RANGE_DOCUMENTS", range_documents)
    texts = {r.doc_id: SPACE.sub(" ", r.text or "") for r in documents.collect()}
    groups: dict[str, list[int]] = {}
    for k, text in texts.items():
        groups.setdefault(text, []).append(k)
    expected = {
        (k, min(groups[t]), len(groups[t]), k == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for k, t in texts.items()
    }
    assert {tuple(r) for r in exact_duplicates(documents).collect()} == expected


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"w{k}" for k in range(40))
    longer, other = text + " end", "something else"
    rows = [(None, text), (8, text), (3, longer), (3, other), (3, other), (9, other), (None, "alone")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = sorted((tuple(r)[::2] for r in near_duplicates(documents).collect()), key=str)
    assert found == sorted([(None, 3), (8, 3), (3, 3), (3, 3), (3, 3), (9, 3), (None, None)], key=str)
    found = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(documents).collect()), key=str)
    expected = [(None, 8, 2, False), (8, 8, 2, True), (3, 3, 1, True), (3, 3, 3, True), (3, 3, 3, True), (9, 3, 3, False), (None, None, 1, True)]
    assert found == sorted(expected, key=str)


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).collect() == []
    assert exact_duplicates(empty).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (205, 203), (203, 204)]
    found = {r.set_id: r.label for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = dict.fromkeys(range(1, 41), 1) | dict.fromkeys(range(100, 130), 100) | dict.fromkeys((203, 204, 205), 203)
    assert found == expected
