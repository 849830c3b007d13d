"""Spelling variants, repeated passages and highest scores against brute force.

All texts and vectors are made up for the tests.
"""

import random
from collections import Counter

import numpy as np
import pytest

from haulwise.llm import periods, spelling, top_scores


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_forms_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL", 40)
    rng = random.Random(5)
    words = Counter({"élan": 9, "ÿaaab": 2, "a" * 300: 4, "a" * 301: 9})
    for _ in range(150):
        base = "".join(rng.choice("abcdeàé") for _ in range(rng.randint(3, 8)))
        for _ in range(5):
            i = rng.randrange(len(base))
            words[rng.choice([base[:i] + base[i + 1:], base[:i] + rng.choice("abyÿ") + base[i + 1:], base[:i] + "x" + base[i:], base])] += rng.randint(1, 20)
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b is not None and words[b] >= 2 * n else None for (w, n), b in zip(words.items(), best.values())}

    def root(w):
        return root(form[w]) if form[w] is not None else w

    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert got == {w: (n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Don't ÉCOLE école"), (2, None), (3, ""), (4, "ab1AB ab" + " long" * 50_000)], "doc_id long, text string")
    words = spelling.words_of(docs)
    assert Counter(r.word for r in words.collect()) == {"don": 1, "t": 1, "École": 1, "école": 1, "ab": 3, "long": 50_000}
    counts = {r.word: r.n for r in spelling.counted(words, length=4, times=1).collect()}
    assert counts == {"École": 1, "école": 1, "long": 50_000}
    assert spelling.forms(spelling.counted(words).limit(0)).count() == 0


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q) and i > start:
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(8)
    for _ in range(600):
        words, symbols = [], rng.choice([1, 2, 3, 5])
        for _ in range(rng.randint(0, 6)):
            words += ([rng.randrange(symbols) for _ in range(rng.randint(1, 12))] * rng.randint(1, 8))[:rng.randint(1, 90)]
        assert periods.runs(np.array(words, np.int64)) == plain_runs(words)
    assert periods.runs(np.arange(100_000) % 4321) == [(0, 100_000, 4321)]


def test_differences_are_those_of_the_definition():
    rng = np.random.default_rng(2)
    blocks, windows = rng.integers(0, periods.PRIME, (3, 8), np.uint64), rng.integers(0, periods.PRIME, (3, 16), np.uint64)
    expected = [[sum((int(x) - int(y)) ** 2 for x, y in zip(b, w[i:])) % periods.PRIME for i in range(8)] for b, w in zip(blocks, windows)]
    assert periods.differences(blocks, windows).tolist() == expected


def test_collapsed_texts(spark):
    texts = ["go go go go go go  now", "a b " * 20, "", None, " \t", "no repeats here", "x " * 60_000 + "end"]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: (r.text, [tuple(x) for x in r.runs]) for r in periods.collapsed(docs).collect()}
    assert got == {0: ("go now", [(0, 6, 1)]), 1: ("a b", [(0, 40, 2)]), 2: ("", []), 3: ("", []), 4: ("", []), 5: ("no repeats here", []),
                   6: ("x end", [(0, 60_000, 1)])}
    assert periods.collapsed(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [3, 900, 2**30])
def test_top_scores_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(top_scores, "BLOCK", 64)
    rng = np.random.default_rng(size)
    vectors = rng.integers(-size, size, (300, 6)).tolist()
    vectors[40:90] = [vectors[0]] * 50
    vectors[7], vectors[8] = vectors[7][:4], []
    rows = [(i, v) for i, v in enumerate(vectors)] + [(300, None)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    got = top_scores.top_scores(table.where("id % 20 = 0"), table, 10).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:10])]
    assert [tuple(r) for r in got] == expected


def test_top_scores_of_few_and_broken_vectors(spark):
    rows = [(0, [0.5, -0.0004]), (1, [1.0, 1.0]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, None), (5, [None, 1.0])]
    table = spark.createDataFrame(rows, "id long, v array<float>").select("id", top_scores.fixed_point("v").alias("vector"))
    assert [tuple(r) for r in top_scores.top_scores(table, table).orderBy("query_id").collect()] == [(0, 1, 1, 511 * 1024), (1, 1, 0, 511 * 1024)]
    assert top_scores.top_scores(table.limit(0), table).count() == 0
    assert top_scores.top_scores(table, table.limit(0)).count() == 0
