"""Groups of spelling variants: words that differ by one letter from a far more frequent one.

Words are points in a space of letter counts. One inserted, deleted or replaced letter moves a
word by at most two steps there: one letter more, one fewer, or both. A k-d tree over the points
leaves only few boxes that such a move can reach; in these, the order of the letters decides.

Each length has its own tree. Its upper part, fitted to a bounded sample of words, cuts the space
into cells that tasks search on their own: a word lies in one cell and asks in all that it can
reach. Every pair is found once, from the word whose differing letter comes first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.llm.store import saved

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters are counted in so many places, by the last bits of their code points.
PLACES = 64
# Words that the upper parts of the trees are fitted to, and words of a cell.
SAMPLE, CELL = 100_000, 4096
# Questions that go through a tree at once.
STEP = 1 << 14


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of letters in whole texts, with A-Z in lower case. NULL has none."""
    word = F.col("word")
    small = F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word")).select("doc_id", small.alias("word"))


def counted(words: DataFrame, length: int = 5, times: int = 3) -> DataFrame:
    """(word, n): words of at least ``length`` letters that occur at least ``times`` times."""
    return words.where(F.length("word") >= length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    out = np.zeros((len(codes), PLACES), np.uint8 if codes.shape[1] < 256 else np.int32)
    rows = np.arange(len(codes))
    for column in codes.T:
        out[rows, column % PLACES] += 1
    return out


class Tree:
    """A k-d tree over letter counts, cut until a leaf has at most ``size`` rows or equal ones."""

    def __init__(self, counts: np.ndarray, size: int = 1):
        self.place, self.cut, self.child = np.zeros((3, 1), np.int64)
        self.rows, self.first, self.size = np.arange(len(counts)), np.zeros(1, np.int64), np.array([len(counts)])
        level = np.zeros(1 if len(counts) else 0, np.int64)
        while len(level):
            first, n = self.first[level], self.size[level]
            owner = np.repeat(np.arange(len(level)), n)
            at = np.arange(len(owner)) + np.repeat(first - np.cumsum(n) + n, n)
            here = counts[self.rows[at]]
            starts = np.cumsum(n) - n
            cut = np.add.reduceat(here, starts, 0, np.int64) // n[:, None]
            above = np.add.reduceat(here > cut[owner], starts, 0, np.int64)
            even = np.minimum(above, n[:, None] - above)
            place = even.argmax(1)
            every = np.arange(len(level))
            split = (n > size) & (even[every, place] > 0)
            high = here[np.arange(len(owner)), place[owner]] > cut[owner, place[owner]]
            self.rows[at] = self.rows[at[np.lexsort((high & split[owner], owner))]]
            level, place, above, cut = level[split], place[split], above[every, place][split], cut[every, place][split]
            low = len(self.place) + 2 * np.arange(len(level))
            self.place[level], self.cut[level], self.child[level] = place, cut, low
            first, n = self.first[level], self.size[level]
            self.first = np.concatenate([self.first, np.stack([first, first + n - above], 1).ravel()])
            self.size = np.concatenate([self.size, np.stack([n - above, above], 1).ravel()])
            self.place, self.cut, self.child = (np.concatenate([x, np.zeros(2 * len(level), np.int64)]) for x in (self.place, self.cut, self.child))
            level = (low[:, None] + [0, 1]).ravel()

    def reached(self, counts: np.ndarray, more: bool = False, fewer: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(row of ``counts``, leaf) for all leaves that can hold the row with one letter ``more``,
        one ``fewer``, or both, the letter lost then coming before the one gained."""
        ask, node = np.arange(len(counts)), np.zeros(len(counts), np.int64)
        gained, lost = np.full((2, len(counts)), -1)
        rows, leaves = [], []
        while len(ask):
            end = self.child[node] == 0
            rows.append(ask[end])
            leaves.append(node[end])
            ask, node, gained, lost = ask[~end], node[~end], gained[~end], lost[~end]
            place, cut, low = self.place[node], self.cut[node], self.child[node]
            n = counts[ask, place].astype(np.int64) + (gained == place) - (lost == place)
            free = (gained != place) & (lost != place)
            up = more & free & (n == cut) & (gained < 0) & (lost < place)
            down = fewer & free & (n == cut + 1) & (lost < 0) & ((gained < 0) | (gained > place))
            ask = np.concatenate([ask, ask[up], ask[down]])
            node = np.concatenate([low + (n > cut), low[up] + 1, low[down]])
            gained, lost = np.concatenate([gained, place[up], gained[down]]), np.concatenate([lost, lost[up], place[down]])
        return (np.concatenate(rows), np.concatenate(leaves)) if rows else (ask, node)


def _pairs(tree: Tree, asking: np.ndarray, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(asking row, point) for all that differ by one letter, replaced or, if points are longer, inserted."""
    longer = points.shape[1] > asking.shape[1]
    for start in range(0, len(asking), STEP):
        part = asking[start:start + STEP]
        row, leaf = tree.reached(letter_counts(part), more=True, fewer=not longer)
        n = tree.size[leaf]
        row = np.repeat(row, n)
        point = tree.rows[np.arange(len(row)) + np.repeat(tree.first[leaf] - np.cumsum(n) + n, n)]
        some = max(1, (1 << 22) // points.shape[1])
        for at in range(0, len(row), some):
            r, p = row[at:at + some], point[at:at + some]
            a, b = part[r], points[p]
            if longer:
                before, after = a == b[:, :-1], a == b[:, 1:]
                # Equal up to the letter inserted, and from there on one place further.
                good = np.where(before.all(1), a.shape[1], before.argmin(1)) >= np.where(after.all(1), 0, a.shape[1] - after[:, ::-1].argmin(1))
            else:
                other = a != b
                good = other.sum(1) == 1
                r, p, a, b, other = r[good], p[good], a[good], b[good], other[good].argmax(1)
                every = np.arange(len(r))
                x, y = a[every, other], b[every, other]
                good = (x % PLACES < y % PLACES) | ((x % PLACES == y % PLACES) & (x < y))
            yield start + r[good], p[good]


def _cells(trees: dict[int, Tree]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send each word to its own cell (``asks`` 0) and to those that may hold a word like it."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = Tree(np.zeros((0, PLACES), np.uint8))
        for batch in batches:
            words, n = np.array(batch["word"].to_pylist(), object), batch["n"].to_numpy()
            lengths = np.array([len(w) for w in words], np.int64)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                counts = letter_counts(letters(list(words[at])))
                for asks, longer, moves in ((0, 0, (False, False)), (1, 0, (True, True)), (1, 1, (True, False))):
                    row, cell = trees.get(length + longer, one).reached(counts, *moves)
                    row = at[row]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(row), length + longer)), pa.array(cell), pa.array(np.full(len(row), asks == 1)), pa.array(words[row], pa.string()),
                         pa.array(n[row])], ["length", "cell", "asks", "word", "n"])
    return send


def _near(cell: pa.Table) -> pa.Table:
    """Both directions of every pair of near words that meet in a cell."""
    words, n = np.array(cell["word"].to_pylist(), object), cell["n"].to_numpy()
    asks, lengths = cell["asks"].to_numpy(), np.array([len(w) for w in words])
    here = np.flatnonzero(~asks)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(here):
        points = letters(list(words[here]))
        tree = Tree(letter_counts(points))
        for length in np.unique(lengths[asks]):
            there = np.flatnonzero(asks & (lengths == length))
            for row, point in _pairs(tree, letters(list(words[there])), points):
                left.append(there[row])
                right.append(here[point])
    a, b = np.concatenate([*left, *right]), np.concatenate([*right, *left])
    return pa.table({"word": pa.array(words[a], pa.string()), "near": pa.array(words[b], pa.string()), "near_n": n[b]})


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of ``counts`` (word, n) that one inserted, deleted or
    replaced code point tells apart, in both directions."""
    sizes = dict(counts.groupBy(F.length("word")).count().collect())
    share = -(-sum(sizes.values()) // SAMPLE) or 1
    large = [length for length, n in sizes.items() if n > CELL]
    sample = counts.where(F.length("word").isin(large) & (F.pmod(F.xxhash64("word"), F.lit(share)) == 0)).select("word").toPandas()["word"]
    trees = {}
    for length, words in sample.groupby(sample.str.len()):
        trees[length] = Tree(letter_counts(letters(list(words))), max(1, CELL * len(words) // sizes[length]))
        trees[length].rows = None
    met = counts.mapInArrow(_cells(trees), "length long, cell long, asks boolean, word string, n long")
    return met.groupBy("length", "cell").applyInArrow(_near, "word string, near string, near_n long")


def forms(counts: DataFrame, ratio: int = 2) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each row of ``counts`` (word, n); words are unique.

    The form of a word is its most frequent near word (ties: the first in code-point order), if
    that is at least ``ratio`` times as frequent; else NULL. ``root`` is where forms of forms end:
    the word itself if it has none.
    """
    counts = saved(counts.select("word", "n"), "words")
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    more = -F.col("best.less") >= ratio * F.col("n")
    found = saved(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(more, F.col("best.near")).alias("form"),
        F.when(more, -F.col("best.less")).alias("form_n")), "forms")
    # Forms grow by the ratio at each step, so paths are short; each round doubles their reach.
    paths = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = paths.join(paths.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        paths = saved(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if paths.where("moved").isEmpty():
            break
        paths = paths.drop("moved")
    return found.join(paths.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
