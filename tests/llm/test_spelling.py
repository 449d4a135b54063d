"""Spelling variants against a comparison of all words, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from ridgeline.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def expected(texts):
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(t or "" for t in texts).encode().lower().decode())
    n = {w: k for w, k in Counter(runs).items() if len(w) >= 6 and k >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 5 * n[w] else None for w, v in form.items()}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n[w], len(near[w]), n.get(form[w])


@pytest.mark.parametrize("seed", range(4))
def test_made_up_words(spark, seed):
    """Words of few letters, so that many are near, and edits of some in chains; long, accented and short words."""
    rng = random.Random(seed)
    letters = ["ab", "abc", "aé×Z", "abcdefghij"][seed]
    words = {"".join(rng.choices(letters, k=rng.randint(5, 9))): rng.choice([4, 5, 6, 25, 30]) for _ in range(150)}
    for length, times in ((12, 650), (70, 130), (300, 26), (9000, 25)):
        word = "".join(rng.choices(letters + "xy", k=length))
        for step in range(3):
            words[word] = max(times // 5**step, 5)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "q", "qw"[:1] + word[at]]) + word[at + 1 :]
    runs = [w for w, k in words.items() for _ in range(k)]
    rng.shuffle(runs)
    texts = [None, "", " .1 "] + [" ".join(runs[k::40]) + ", Tail" for k in range(40)]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    found = sorted(map(tuple, spelling_variants(rows).collect()))
    assert found == sorted(expected(texts)) and any(r[1] for r in found)
    assert spelling_variants(rows.limit(0)).count() == 0
