"""Severity of abusive language by cumulative-link ordinal regression.

One set of weights over sparse text features serves all severity grades; ordered thresholds
cut the weighted sum into grades. Features are the beginnings of words (4, 5, 6 and 8 bytes,
A-Z as a-z), which also meet inflected and compound forms, and whole words of up to 3 bytes.
Punctuation around a word does not count. The model is fitted on a bounded
sample of labelled documents and applied to every document in one pass.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm.store import saved, table
from haulwise.llm.words import Words, mix, powers, slices, words

SAMPLE = 20_000
FEATURES = 2048
SIZES = (4, 5, 6, 8)
HASH_BITS = 20
TOXIC_FROM = 0.25

_IS_MARK = np.zeros(256, bool)
_IS_MARK[list(string.punctuation.encode())] = True


def strip_marks(found: Words) -> None:
    """Move the edges of each word past its outer punctuation: that of ASCII, U+0080 to U+00BF
    and U+2000 to U+203F, which hold the quotes and the marks that open Spanish sentences."""
    data = found.data
    mark = _IS_MARK[data]
    two = np.flatnonzero(data == 0xC2)
    three = np.flatnonzero(data == 0xE2)
    three = three[data[three + 1] == 0x80]
    mark[np.concatenate([two, two + 1, three, three + 1, three + 2])] = True
    plain = np.flatnonzero(~mark)
    if len(found.start):
        found.start = np.minimum(plain[np.searchsorted(plain, found.start)], found.end)
        found.end = np.maximum(plain[np.searchsorted(plain, found.end) - 1] + 1, found.start)


def short_words(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """(owner, hash) of the words that are too short to have a beginning."""
    size = found.end - found.start
    short = np.flatnonzero((size > 0) & (size < min(SIZES)))
    start, end = found.start[short], found.end[short]
    return found.owner()[short], mix((found.total[end] - found.total[start]) * powers(len(found.total), inverse=True)[start] + size[short].astype(np.uint64))


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, count) for each distinct feature of each text."""
    found = words(texts, fold=True)
    strip_marks(found)
    owner, hashes = (np.concatenate(x) for x in zip(short_words(found), *(found.beginnings(size) for size in SIZES)))
    keys, n = np.unique(owner.astype(np.int64) << HASH_BITS | (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64), return_counts=True)
    return keys >> HASH_BITS, keys & ((1 << HASH_BITS) - 1), n


@dataclass
class Model:
    """``chosen``: sorted features; ``weights``: theirs; ``cuts``: thresholds between grades."""

    chosen: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def above(self, total: np.ndarray) -> np.ndarray:
        """For each weighted sum, the probabilities of lying above each threshold."""
        return np.where(np.isinf(self.cuts), 0, 1 / (1 + np.exp(np.clip(self.cuts - total[:, None], -40, 40))))


def fit(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int,
        rounds: int = 800, ridge: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """(weights, ascending thresholds) by gradient steps on the likelihood of the grades.

    Weights stay at 0 or above: no word makes up for another, and an empty text is the mildest.
    """
    top = int(grades.max(initial=0))
    share = np.array([(grades > k).mean() for k in range(top)]).clip(1e-4, 1 - 1e-4)
    state = np.concatenate([np.zeros(width), np.log(1 / share - 1)])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    index = np.arange(len(grades))
    for step in range(1, rounds + 1):
        weights, cuts = state[:width], state[width:]
        total = np.bincount(rows, weights[columns] * values, len(grades))
        # P(grade >= k) for k = 0..top + 1; a grade's likelihood is the difference of two.
        above = np.ones((len(grades), top + 2))
        above[:, -1] = 0
        above[:, 1:-1] = 1 / (1 + np.exp(np.clip(cuts - total[:, None], -40, 40)))
        slope = above * (1 - above)
        chance = (above[index, grades] - above[index, grades + 1]).clip(1e-9)
        low, high = slope[index, grades] / chance, slope[index, grades + 1] / chance
        pull = low - high
        push = np.zeros((len(grades), top + 2))
        push[index, grades] -= low
        push[index, grades + 1] += high
        gradient = np.concatenate([-np.bincount(columns, values * pull[rows], width) / len(grades) + ridge * weights,
                                   -push[:, 1:-1].mean(0)])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        state = state - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        state[:width] = np.maximum(state[:width], 0)
        state[width:] = np.maximum.accumulate(state[width:] + np.arange(top) * 1e-3)
    return state[:width], state[width:]


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` documents that ``labels`` (doc_id, toxic 0/1) covers.

    Labels only tell whether a document is toxic. Toxic ones are split into mild (1) and severe
    (2) at the median number of features that mark toxic documents. Without toxic and other labelled
    documents, every document gets severity 0.
    """
    labelled = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    # At most ``sample`` rows of two numbers, so the documents need not be shuffled to meet them.
    labelled = F.broadcast(labelled.orderBy(F.xxhash64("doc_id")).limit(sample))
    texts = saved(docs.select("doc_id", "text").join(labelled, "doc_id"), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << HASH_BITS), np.int64)
        for batch in batches:
            toxic = batch["toxic"].to_numpy() > 0
            for first, own in slices(batch["text"].to_pylist()):
                text, feature, _ = features(own)
                np.add.at(total, (toxic[first + text].astype(int), feature), 1)
        seen = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, total[0, seen], total[1, seen])], ["feature", "clean", "toxic"])

    seen = texts.mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rate = texts.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not rate or rate == 1:
        return Model(np.zeros(0, np.int64), np.zeros(0), np.array([np.inf]))
    # How far the toxic documents with a feature exceed what its frequency lets expect. Only signs
    # of toxicity count, so a text without any of them is clean.
    expected = (F.col("clean") + F.col("toxic")) * F.lit(rate)
    best = seen.withColumn("z", (F.col("toxic") - expected) / F.sqrt(expected + 1)).where("z > 0").orderBy(F.desc("z"), "feature").limit(FEATURES).toPandas()
    best = best.sort_values("feature")
    chosen, marks = best["feature"].to_numpy(), best["z"].to_numpy() > 4

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, own in slices(batch["text"].to_pylist()):
                text, feature, n = features(own)
                at = np.searchsorted(chosen, feature).clip(max=len(chosen) - 1)
                hit = chosen[at] == feature
                split = np.searchsorted(text[hit], np.arange(1, len(own)))
                yield pa.RecordBatch.from_arrays(
                    [batch["toxic"].slice(first, len(own)).cast(pa.int64()),
                     pa.array(np.split(at[hit], split), pa.list_(pa.int64())), pa.array(np.split(n[hit], split), pa.list_(pa.int64()))],
                    ["toxic", "at", "n"])

    rows = texts.mapInArrow(pick, "toxic long, at array<long>, n array<long>").toPandas()
    row = np.repeat(np.arange(len(rows)), rows["at"].map(len))
    column, n = (np.concatenate(rows[c].to_list()).astype(np.int64) for c in ("at", "n"))
    toxic = rows["toxic"].to_numpy() > 0
    marked = np.bincount(row, np.log1p(n) * marks[column], len(rows))
    grades = np.where(toxic, 1 + (marked > np.median(marked[toxic])), 0)
    weights, cuts = fit(row, column, np.log1p(n), grades, len(chosen))
    return Model(chosen, weights, cuts)


def graded(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, severity, grade, toxic): expected severity, likeliest grade, and whether the
    chance of any severity is at least TOXIC_FROM. NULL and empty texts have no features."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, own in slices(batch["text"].to_pylist()):
                total = np.zeros(len(own))
                if len(model.chosen):
                    text, feature, n = features(own)
                    at = np.searchsorted(model.chosen, feature).clip(max=len(model.chosen) - 1)
                    hit = model.chosen[at] == feature
                    total = np.bincount(text[hit], model.weights[at[hit]] * np.log1p(n[hit]), len(own))
                above = model.above(total)
                edges = np.concatenate([np.ones((len(own), 1)), above, np.zeros((len(own), 1))], 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(own)), pa.array(above.sum(1)), pa.array((edges[:, :-1] - edges[:, 1:]).argmax(1).astype(np.int32)),
                     pa.array(above[:, 0] >= TOXIC_FROM)], ["doc_id", "severity", "grade", "toxic"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, severity double, grade int, toxic boolean")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade all documents of a data folder by a model fitted on its labels."""
    docs = table(spark, data_dir, "documents")
    return graded(docs, train(docs, table(spark, data_dir, "labels")))
