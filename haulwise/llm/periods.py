"""Stretches of text that repeat a passage at least four times over, and texts without the repeats.

A stretch with period q holds a block of B words, for the power of two B <= q < 2 B, that starts at
a multiple of B and stands again q words later. So at every such scale each block is compared with
all places of the window behind it at once: the sum of squared differences of their words is a
convolution, worked out exactly by number-theoretic transforms. Where it is zero, the distance is
the period of a stretch that is then extended both ways as far as it goes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from haulwise.llm.words import mix, powers, slices

# Shortest stretch, and how often its passage must fit in.
LEAST, TIMES = 6, 4
# A prime one above a multiple of 2 ** 27, and a generator of its units.
PRIME, ROOT = 2013265921, 31
_P = np.uint64(PRIME)
# Numbers transformed at once.
BATCH = 1 << 20


@cache
def _turns(half: int, back: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order 2 ``half``."""
    root = pow(ROOT, (PRIME - 1) // (2 * half) * (-1 if back else 1), PRIME)
    out = np.ones(half, np.uint64)
    done = 1
    while done < half:
        out[done:2 * done] = out[:done] * np.uint64(pow(root, done, PRIME)) % _P
        done *= 2
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, its values in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % _P, (a + _P - b) * _turns(half, False) % _P], 2).reshape(rows.shape)
        half //= 2
    return rows


def restored(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``."""
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _turns(half, True) % _P
        rows = np.stack([(a + b) % _P, (a + _P - b) % _P], 2).reshape(rows.shape)
        half *= 2
    return rows * np.uint64(pow(rows.shape[1], -1, PRIME)) % _P


def differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo the prime, between each block and its window (twice as
    long) from each of the first places on. Equal words give 0; other sums are almost never 0."""
    size = blocks.shape[1]
    turned = np.zeros_like(windows)
    turned[:, 0] = blocks[:, 0]
    turned[:, size + 1:] = blocks[:, :0:-1]
    product = restored(transform(turned) * transform(windows) % _P)[:, :size]
    squares = np.zeros((len(windows), 2 * size + 1), np.uint64)
    np.cumsum(windows * windows % _P, 1, out=squares[:, 1:])
    own = (blocks * blocks % _P).sum(1, keepdims=True)
    return (own + squares[:, size:2 * size] - squares[:, :size] + np.uint64(2) * (_P - product)) % _P


class _Equal:
    """How far a sequence goes on like itself ``d`` places later, by hashes of its prefixes."""

    def __init__(self, ids: np.ndarray):
        self.n = len(ids)
        self.powers = powers(self.n + 1)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(mix(ids.astype(np.uint64) + np.uint64(1)) * self.powers[:self.n], out=self.sums[1:])

    def reach(self, start: np.ndarray, d: np.ndarray, way: int) -> np.ndarray:
        """Words from ``start`` on (way 1) or before it (way -1) that equal those ``d`` later."""
        far = np.zeros(len(start), np.int64)
        most = self.n - d - start if way > 0 else start
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step // 2:
            fits = far + step <= most
            a = np.where(fits, start + way * far, 0)
            b = np.where(fits, a + way * step, 0)
            low, high = np.minimum(a, b), np.maximum(a, b)
            same = (self.sums[high] - self.sums[low]) * self.powers[d] == self.sums[high + fits * d] - self.sums[low + fits * d]
            far += step * (fits & same)
        return far


def runs(ids: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """(start, length, period) of all maximal stretches with smallest period q of at least
    ``LEAST`` and ``TIMES`` * q words, by start and period. ``longest``: no stretch is longer."""
    n, found = len(ids), {}
    if n < LEAST:
        return []
    order = np.argsort(ids, kind="stable")
    again = np.full(n, n)
    same = ids[order[1:]] == ids[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    values, equal = mix(ids.astype(np.uint64) + np.uint64(7)) % _P, None
    size, widest = 1, again
    while TIMES * size <= (longest or n):
        # All words of a block that stands again within reach do so themselves.
        blocks = np.flatnonzero(widest < 2 * size) * size
        step = max(1, BATCH // size // 2)
        for at in range(0, len(blocks), step):
            place = blocks[at:at + step]
            window = place[:, None] + np.arange(size, 3 * size)
            behind = np.where(window < n, values[np.minimum(window, n - 1)], 0)
            block, shift = np.nonzero(differences(values[place[:, None] + np.arange(size)], behind) == 0)
            start, d = place[block], size + shift
            inside = start + d + size <= n
            start, d = start[inside], d[inside]
            if len(start) and found:
                # A multiple of a known period within its stretch tells nothing new.
                known = np.array(sorted((a, b, q) for (a, b), q in found.items()))
                last = np.maximum.accumulate(known[:, 1])
                holder = np.searchsorted(last, last)[np.maximum(np.searchsorted(known[:, 0], start, "right") - 1, 0)]
                a, b, q = known[holder].T
                new = (start < a) | (start + d + size > b) | (d % q != 0)
                start, d = start[new], d[new]
            if not len(start):
                continue
            equal = equal or _Equal(ids)
            low, high = start - equal.reach(start, d, -1), start + d + equal.reach(start, d, 1)
            good = (high - low >= np.maximum(LEAST, TIMES * d)) & (high - start - d >= size)
            for s, a, b, q in set(zip(*(x[good].tolist() for x in (start, low, high, d)))):
                if (a, b) in found:
                    found[a, b] = min(found[a, b], q)
                    continue
                # Hashes may let a stretch go too far; the words decide.
                wrong = np.flatnonzero(ids[a:b - q] != ids[a + q:b]) + a
                if len(wrong):
                    i = np.searchsorted(wrong, s)
                    a, b = (wrong[i - 1] + 1 if i else a), (wrong[i] + q if i < len(wrong) else b)
                    if b - a < max(LEAST, TIMES * q):
                        continue
                found[int(a), int(b)] = min(found.get((int(a), int(b)), q), q)
        even = len(widest) // 2 * 2
        size, widest = 2 * size, np.maximum(widest[0:even:2], widest[1:even:2])
    return sorted((a, b - a, q) for (a, b), q in found.items())


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        for first, texts in slices(batch["text"].to_pylist()):
            split = [text.split() for text in texts]
            number = defaultdict(count().__next__)
            # A number of its own behind each text keeps stretches within it.
            ends = np.cumsum([len(words) + 1 for words in split])
            ids = np.empty(ends[-1], np.int64)
            for words, end in zip(split, ends):
                ids[end - len(words) - 1:end - 1] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
            ids[ends - 1] = len(number) + np.arange(len(ends))
            found = [[] for _ in texts]
            for start, length, period in runs(ids, max(map(len, split))):
                i = int(np.searchsorted(ends, start, "right"))
                found[i].append((start - int(ends[i]) + len(split[i]) + 1, length, period))
            for words, some in zip(split, found):
                if some:
                    drop = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in some:
                        drop[start + period] += 1
                        drop[start + length] -= 1
                    words[:] = [words[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, len(texts)), pa.array([[dict(zip(("start", "length", "period"), r)) for r in some] for some in found], row),
                 pa.array([b" ".join(words).decode() for words in split], pa.string())], ["doc_id", "runs", "text"])


def collapsed(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, text): the stretches of every text that repeat a passage four times or more,
    as (start, length, period) in words, and the text with only the first of the repeats.

    A word is a run of bytes other than ASCII white space; the text returned has single spaces
    between words. NULL and empty texts have no words and give an empty text. Of stretches that
    overlap, each drops its own repeats.
    """
    return docs.select("doc_id", "text").mapInArrow(_collapse, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")
