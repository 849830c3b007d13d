"""Finding benchmark items in training documents.

The items form an inverted index with BM25 weights. Every passage of every document is a query:
the best weights that its words have in a block of items bound the score of all items in the
block, so only blocks that can reach the threshold are scored (block-max WAND, taken for many
passages at once). An item is reported when both its question and its answer stand in the
document.

Passages are overlapping runs of twice the longest item's length, so an item that a document
quotes lies whole in one of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm.store import table
from haulwise.llm.words import slices, words

SCORE = 0.6
OVERLAP = 0.8
SHINGLE = 5
ANSWER = 10
BLOCK = 8
INDEX_BYTES = 32 << 20
K1, B = 1.2, 0.75


def shingles(hashes: np.ndarray, size: int) -> set[bytes]:
    return {hashes[i:i + size].tobytes() for i in range(len(hashes) - size + 1)}


def parts(text: bytes) -> list[set[bytes]]:
    """Shingles of the question (all but the last sentence) and of the answer (the last one).

    A short answer takes in words before it up to ANSWER words, so that one word glued to the
    next text does not hide it. An item of one sentence is both parts.
    """
    found = words([text], fold=True)
    ends = [i + 1 for i, end in enumerate(found.end[:-1]) if text[end - 1:end] in (b".", b"?", b"!", b":")]
    cut = ends[-1] if ends else 0
    question, answer = found.hashes[:cut], found.hashes[max(0, min(cut, len(found.hashes) - ANSWER)):]
    return [shingles(own, min(SHINGLE, len(own))) for own in (question if cut else answer, answer)]


class Index:
    """BM25 weights of the items, as shares of the score an item has against itself."""

    def __init__(self, items: list[tuple[int, bytes]], score: float = SCORE):
        # Items under SHINGLE words are no evidence of a leak wherever they occur.
        found = words([text for _, text in items], fold=True)
        sizes = np.diff(found.first)
        order = [i for i in range(len(items)) if sizes[i] >= SHINGLE]
        self.ids = [items[i][0] for i in order]
        self.parts = [parts(items[i][1]) for i in order]
        self.span = int(max((sizes[i] for i in order), default=1))
        own = [np.unique(found.hashes[found.first[i]:found.first[i + 1]], return_counts=True) for i in order]
        self.terms = np.unique(np.concatenate([x[0] for x in own])) if own else np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(order)), [len(x[0]) for x in own])
        term = np.searchsorted(self.terms, np.concatenate([x[0] for x in own])) if own else item
        n = np.concatenate([x[1] for x in own]) if own else item
        held = np.bincount(term, minlength=len(self.terms))
        length = sizes[order] / max(sizes[order].mean(), 1) if order else sizes[:0]
        weight = np.log(1 + (len(order) - held[term] + 0.5) / (held[term] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * length[item]))
        weight /= np.bincount(item, weight, len(order))[item] if order else 1
        self.weights: list[dict[int, float]] = [{} for _ in order]
        for i, t, w in zip(item.tolist(), term.tolist(), weight.tolist()):
            self.weights[i][t] = w
        # Common terms together give an item little; they only enter exact scores, and what
        # they can add lowers the bar for the bounds.
        common = np.zeros(len(self.terms), bool)
        rest = np.zeros(len(order))
        by_term = np.argsort(term, kind="stable")
        starts = np.concatenate([[0], np.cumsum(held)])
        for t in np.argsort(-held, kind="stable"):
            rows = by_term[starts[t]:starts[t + 1]]
            if len(rows) < 2 or (rest[item[rows]] + weight[rows]).max() > score / 3:
                break
            rest[item[rows]] += weight[rows]
            common[t] = True
        self.common = common
        blocks = len(order) // BLOCK + 1
        self.bar = np.full(blocks, score)
        np.minimum.at(self.bar, np.arange(len(order)) // BLOCK, score - rest)
        rare = ~common[term]
        keys, place = np.unique(term[rare] * blocks + item[rare] // BLOCK, return_inverse=True)
        self.best = np.zeros(len(keys))
        np.maximum.at(self.best, place, weight[rare])
        self.block, self.score = keys % blocks, score
        self.first = np.searchsorted(keys // blocks, np.arange(len(self.terms) + 1))

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """(text, item, score) for every item that a passage of a text matches."""
        if not len(self.terms):
            return
        found = words(texts, fold=True)
        at = np.searchsorted(self.terms, found.hashes).clip(max=len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == found.hashes)
        term, owner = at[hit], found.owner()[hit]
        # Cells of ``span`` words; passage c is made of cells c - 1 and c.
        cells = np.diff(found.first) // self.span + 2
        base = np.cumsum(cells) - cells
        cell = base[owner] + (hit - found.first[owner]) // self.span
        n_terms = len(self.terms)
        pairs = np.unique(np.concatenate([cell * n_terms + term, (cell + 1) * n_terms + term]))
        passage, term = np.divmod(pairs, n_terms)
        rare = ~self.common[term]
        t, p = term[rare], passage[rare]
        n = self.first[t + 1] - self.first[t]
        place = np.repeat(self.first[t] - np.cumsum(n) + n, n) + np.arange(n.sum())
        keys, back = np.unique(np.repeat(p, n) * len(self.bar) + self.block[place], return_inverse=True)
        bound = np.bincount(back, self.best[place], len(keys))
        open_ = keys[bound >= self.bar[keys % len(self.bar)] - 1e-9]
        best: dict[tuple[int, int], float] = defaultdict(float)
        for key in open_.tolist():
            number, block = divmod(key, len(self.bar))
            own = set(term[np.searchsorted(passage, number):np.searchsorted(passage, number, "right")].tolist())
            text = int(np.searchsorted(base, number, "right")) - 1
            for i in range(block * BLOCK, min(block * BLOCK + BLOCK, len(self.ids))):
                total = sum(w for t, w in self.weights[i].items() if t in own)
                if total >= self.score:
                    best[text, i] = max(best[text, i], total)
        for (text, i), total in best.items():
            yield text, i, total


def leaks(docs: DataFrame, items: DataFrame, score: float = SCORE, overlap: float = OVERLAP) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) for every benchmark item
    (item_id, text) that a document (doc_id, text) holds.

    ``score`` is the share of an item's own BM25 score that a passage reaches; the overlaps are
    shares of five-word shingles found in the document. Items of under five words and NULL texts
    match nothing. A benchmark above INDEX_BYTES is searched for in several passes.
    """
    items = items.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // INDEX_BYTES + 1
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

    def one_pass(number: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).orderBy("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"].encode()) for r in own])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Index(shared.value, score)
            for batch in batches:
                for first, texts in slices(batch["text"].to_pylist()):
                    rows = []
                    for text, i, total in index.search(texts):
                        hashes = words([texts[text]], fold=True).hashes
                        sets = {n: shingles(hashes, n) for n in {len(next(iter(p))) // 8 for p in index.parts[i]}}
                        shares = [len(p & sets[len(next(iter(p))) // 8]) / len(p) for p in index.parts[i]]
                        if min(shares) >= overlap:
                            rows.append((batch["doc_id"][first + text].as_py(), index.ids[i], total, *shares))
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, schema)

    return reduce(DataFrame.unionByName, [one_pass(i) for i in range(passes)])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all documents of a data folder for its benchmark items."""
    return leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
