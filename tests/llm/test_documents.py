"""Operators on documents against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter
import numpy as np
import pytest
from pyspark.sql import functions as F

from haulwise.llm import archives, decontamination, line_chunks, near_duplicates, quality, repeated_spans, rollups, toxicity
from haulwise.llm.suffixes import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, hash string, component string, n string"


def prose(rng, n, size=4000):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def frame(spark, texts):
    """Documents with columns whose names the operators also use inside."""
    rows = [(i, t, "en" if i % 5 else None, "s", len(t or ""), "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def edited(rng, text, n):
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [prose(rng, rng.randint(30, 200)) for _ in range(40)]
    copies = [edited(rng, base[0], rng.randint(0, 40)) for _ in range(120)] + [edited(rng, rng.choice(base), rng.randint(0, 6)) for _ in range(60)]
    return [*base, *copies, base[1], base[1].upper(), "one", "ONE", "two words", "", " \n\t", None, None, "long " * 30_000]


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else set(w))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.groups(frame(spark, texts), size=2).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == group
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    assert [r.kept for r in got] == [i == g for i, g in enumerate(group)]
    assert near_duplicates.groups(frame(spark, texts[:3]).limit(0)).count() == 0


def test_pairs_meet_in_the_first_band_they_share(spark):
    """The signatures agree in band 0 by their low bytes only, so the pair shares no bucket there."""
    text, signature = "one two three four", bytes(near_duplicates.HASHES)
    near = spark.createDataFrame([(i, [i, *range(10, 9 + near_duplicates.BANDS)], signature, text) for i in (1, 2)],
                                 "doc_id long, bands array<long>, signature binary, text string")
    rows = spark.createDataFrame([((band, 9 + band), i, i) for band in (1, 2) for i in (1, 2)], "bucket struct<band int, key long>, doc_id long, component long")
    assert [tuple(r) for r in near_duplicates.between_components(rows, near, 2, 0.8).collect()] == [(1, 2)]


def test_few_pairs_are_dropped_over_all_batches():
    rng = np.random.default_rng(5)
    n = 200_000
    alive, matches = np.ones(n, bool), np.zeros(n, np.int64)
    for least in near_duplicates.fewest_matches(0.8):
        matches += rng.binomial(near_duplicates.BATCH, 0.8 + 0.2 / 256, n)
        alive &= matches >= least
    assert 1 - alive.mean() < 1.3 * near_duplicates.MISS


def test_suffix_arrays_equal_sorting():
    rng = random.Random(1)
    for _ in range(300):
        text = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 40))]
        order = suffix_array(np.array(text, np.uint16))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        if text:
            shared = common_prefixes(np.array(text, np.uint16), order)
            for a, b in zip(order[:-1], order[1:]):
                assert text[a:a + shared[b]] == text[b:b + shared[b]] and text[a:a + shared[b] + 1] != text[b:b + shared[b] + 1]


def test_repeated_spans_equal_brute_force(spark):
    rng = random.Random(4)
    passage = prose(rng, 60)
    texts = [prose(rng, 80), *(f"{prose(rng, 30)} {passage} é{prose(rng, 20)}" for _ in range(6)), passage, passage, "ha " * 300, "", None, "x" * 199, "y" * 201]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    got = repeated_spans.without_repeats(frame(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(data, got):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(text), gone.sum(), hashlib.sha256(kept).hexdigest())
        assert row.n_spans == len(repeated_spans.ranges(gone)[0])


def test_shared_line_chunks_stay_once(spark):
    rng = random.Random(6)
    shared = [prose(rng, 6) for _ in range(30)]
    texts = ["\n".join([prose(rng, 6) for _ in range(rng.randint(1, 9))] + shared + [prose(rng, 6)]) for _ in range(8)] + ["\n".join(shared), "a\nb", "", None, "\n\n"]
    got = line_chunks.without_shared_lines(frame(spark, texts)).orderBy("doc_id").collect()
    assert got[0].text == texts[0] and got[0].n_removed == 0
    for text, row in zip(texts[1:8], got[1:8]):
        left, own = row.text.split("\n"), text.split("\n")
        assert row.n_removed >= 20 and row.n_lines == len(own) and len(left) + row.n_removed == len(own)
        assert set(own) - set(left) <= set(shared)
    assert [r.text for r in got[9:]] == texts[9:]


def test_lines_are_cut_once_where_the_result_is_filtered(spark):
    left = line_chunks.without_shared_lines(frame(spark, ["a\nb\nc", "a\nb", None])).where("n_removed = 0 or trim(text) != ''")
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("EvalPython|InArrow|InPandas", plan.split("Initial Plan")[0])) == 1
    assert {r.doc_id for r in left.collect()} == {0, 2}


@pytest.mark.parametrize("size", [2, 3, 4, 5])
def test_short_shared_passages_go_whole(spark, size):
    rng = random.Random(size)
    passages = [[prose(rng, 8) for _ in range(size)] for _ in range(20)]
    around = [[[prose(rng, 6) for _ in range(rng.randint(0, 3))] for _ in range(2)] for _ in range(60)]
    single = prose(rng, 8)
    texts = ["\n".join([*before, *passages[i % 20], *after]) for i, (before, after) in enumerate(around)]
    texts += [f"{prose(rng, 5)}\n{single}\n{prose(rng, 5)}" for _ in range(2)] + ["x\n\ny\nz\nx\n\ny", "r\nr\nr\nr\nr"]
    got = line_chunks.without_shared_lines(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got[:20]] == texts[:20]
    assert [r.text for r in got[20:60]] == ["\n".join([*before, *after]) for before, after in around[20:]]
    assert [r.n_removed for r in got[20:60]] == [size] * 40
    assert [r.text for r in got[60:]] == [*texts[60:62], "x\n\ny\nz", "r\nr"]


def test_benchmark_items_are_found_in_context(spark):
    rng = random.Random(7)
    items = [(i, f"{prose(rng, 25)}? {prose(rng, 4)}.") for i in range(60)] + [(90, "too short"), (91, None)]
    texts = [prose(rng, 400) for _ in range(40)]
    for i in range(0, 40, 4):
        words = texts[i].split()
        texts[i] = " ".join(words[:150] + [items[i][1].upper()] + words[150:])
    texts += ["", None, items[3][1].split("?")[0], "too short"]
    got = decontamination.leaks(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(0, 40, 4)}
    assert decontamination.leaks(frame(spark, texts), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>a</p>", "<p>b\r\n\r\nWARC/1.1\r\n</p>", "<p>a</p>", None, "", "é" * 5000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x/{i} y", h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    archives.write_archives(archives.resolve(pages), str(tmp_path / "warc"))
    got = archives.read_archives(spark, str(tmp_path / "warc")).orderBy("page_id").collect()
    assert [r.refers_to for r in got] == [None, None, 0, None, 3, None, 0]
    assert [r.payload_bytes for r in got] == [len((h or "").encode()) for h in html]
    for row, text in zip(got, html):
        import base64

        assert row.payload_digest == base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
        assert row.payload is None if row.refers_to is not None else bytes(row.payload) == (text or "").encode()


def test_quality_rules_judge_noise_and_prose(spark):
    rng = random.Random(8)
    vowels = lambda: "".join(rng.choice("bdglmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
    texts = [" ".join(vowels() for _ in range(120)) for _ in range(200)]
    noise = " ".join("".join(chr(rng.randrange(33, 127)) for _ in range(7)) for _ in range(120))
    texts += [noise, "few words", None, "", "a b c d e f g h " * 20, "#one one\n#one one\n\n \n|x|"]
    got = quality.judged(frame(spark, texts)).orderBy("doc_id").collect()
    assert all(r.kept for r in got[:200])
    assert not got[200].kept and not got[200].base_failed
    assert [r.base_failed for r in got[201:]] == [True] * 5
    assert (got[204].n_words, got[204].n_repeat_words) == (160, 160)
    assert (got[205].n_words, got[205].word_chars, got[205].n_symbols, got[205].n_dup_lines, got[205].n_repeat_words) == (5, 17, 4, 1, 0)
    assert quality.judged(frame(spark, texts).limit(0)).count() == 0


def test_quality_rules_reject_shuffled_words_and_tables(spark):
    """Both are made up of the words of clean texts, in sentences or not."""
    rng = random.Random(12)
    known = ["".join(rng.choice("bdglmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(800)]
    sentence = lambda: " ".join(rng.choice(known) for _ in range(rng.randint(4, 10))).capitalize() + "."
    clean = [" ".join(sentence() for _ in range(rng.randint(8, 80))) for _ in range(300)]
    shuffled = [" ".join(rng.sample(own, len(own))) for own in map(str.split, clean[:15])]
    tables = [" | ".join(rng.choice(known) for _ in range(rng.randint(60, 300))) for _ in range(15)]
    got = quality.judged(frame(spark, clean + shuffled + tables).drop("lang").selectExpr("*", "'en' as lang")).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in got)
    assert all(r.kept for r in got[:300])
    assert not any(r.kept for r in got[300:])


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(9)
    marks = ["grumblefoot", "snarkwad", "mudbrain"]
    toxic = [i % 4 == 0 for i in range(600)]
    texts = [f"{prose(rng, 60)} {' '.join(rng.choices(marks, k=rng.randint(2, 9))) if t else ''} {prose(rng, 20)}" for t in toxic] + ["", None]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:300])], "doc_id long, toxic int")
    got = toxicity.graded(frame(spark, texts), toxicity.train(frame(spark, texts), labels)).orderBy("doc_id").collect()
    assert np.mean([r.toxic == t for r, t in zip(got[300:], toxic[300:])]) > 0.97
    assert not got[600].toxic and not got[601].toxic
    nothing = toxicity.train(frame(spark, texts), labels.limit(0))
    assert toxicity.graded(frame(spark, texts), nothing).agg({"severity": "max"}).first()[0] == 0


def test_toxicity_of_short_and_quoted_words(spark):
    """The abusive words are made up; in training they stand without punctuation."""
    rng = random.Random(10)
    texts = [f"{prose(rng, 40)} {['zok', 'mudbrain'][i // 4 % 2] if i % 4 == 0 else ''} {prose(rng, 20)}" for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.train(frame(spark, texts), labels)
    new = [f"{prose(rng, 20)} {word} {prose(rng, 20)}" for word in ("zok", "Zok!", "(zok)", '"mudbrain"', "\u201cmudbrain\u201d", "\u00bfMudbrain?", "\u00abzok\u00bb", "fine", "(...)", "\u2026")]
    assert [r.toxic for r in toxicity.graded(frame(spark, new), model).orderBy("doc_id").collect()] == [True] * 7 + [False] * 3


def test_rollups_follow_changes_once(spark, tmp_path):
    path, schema = str(tmp_path / "totals"), "doc_id long, source string, lang string, tokenizer string, action string, tokens long"
    batches = {"1": [(1, "a", "en", "t", "insert", 10), (2, "a", "en", "t", "insert", 5), (3, None, "de", "t", "insert", 7)],
               "2": [(1, "a", "en", "t", "revise", 12), (2, "a", "en", "t", "delete", None), (9, "a", "en", "t", "delete", None), (3, "b", "de", "t", "revise", 7)]}
    for name, rows in batches.items():
        assert rollups.apply_batch(spark.createDataFrame(rows, schema), path, name)
        assert not rollups.apply_batch(spark.createDataFrame(rows, schema), path, name)
    assert {tuple(r) for r in rollups.totals(spark, path).collect()} == {("a", "en", "t", 1, 12), ("b", "de", "t", 1, 7)}


def test_debris_is_rejected_by_its_perplexity(spark):
    """Prose of a made-up vocabulary beside strings of symbols and numbers."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("aeiou") if i % 2 else rng.choice("bdfglmnprst") for i in range(rng.randint(3, 9))) for _ in range(400)]
    good = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(120)]
    debris = [" ".join(rng.choice(["|", "#", "$%", "&&", "<x>", "0.1"]) + str(rng.randrange(99)) for _ in range(80)) for _ in range(20)]
    rows = quality.judged(frame(spark, good + debris).withColumn("lang", F.lit("en"))).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in rows)
    assert [r.kept for r in rows] == [True] * 120 + [False] * 20
