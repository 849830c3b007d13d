"""Suffix arrays of byte strings by induced sorting, in numpy.

Symbols are handled a bucket at a time: all suffixes that a bucket induces are placed with a
few array operations. The suffixes sorted first are the leftmost-smaller ones (each smaller
than the suffix after it and preceded by a larger one); their substrings are ranked by the same
induction and, where ranks repeat, by pairs of ranks, doubling the length each time.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 257


def _spread(suffixes: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append the suffixes to the buckets of their first symbols, keeping their order."""
    if len(suffixes):
        symbol = text[suffixes]
        order = np.argsort(symbol, kind="stable")
        suffixes, symbol = suffixes[order], symbol[order]
        cuts = np.flatnonzero(np.diff(symbol)) + 1
        for own, first in zip(np.split(suffixes, cuts), symbol[np.concatenate([[0], cuts])]):
            buckets[first].append(own)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in theirs."""
    seeds: list[list[np.ndarray]] = [[] for _ in range(SYMBOLS)]
    _spread(leftmost, text, seeds)
    larger: list[list[np.ndarray]] = [[] for _ in range(SYMBOLS)]
    larger[text[-1]].append(np.array([len(text) - 1]))
    for symbol in range(SYMBOLS):
        wave = _joined(larger[symbol])
        larger[symbol] = [wave]
        while len(wave):
            before = wave[wave > 0] - 1
            before = before[~smaller[before]]
            same = text[before] == symbol
            _spread(before[~same], text, larger)
            wave = before[same]
            larger[symbol].append(wave)
        seed = _joined(seeds[symbol])
        _spread(seed[seed > 0] - 1, text, larger)
    down: list[list[np.ndarray]] = [[] for _ in range(SYMBOLS)]
    for symbol in reversed(range(SYMBOLS)):
        wave = _joined(down[symbol])
        down[symbol] = [wave]
        while len(wave):
            before = wave[wave > 0] - 1
            before = before[smaller[before]]
            same = text[before] == symbol
            _spread(before[~same], text, down)
            wave = before[same]
            down[symbol].append(wave)
        rest = _joined(larger[symbol])[::-1]
        rest = rest[rest > 0] - 1
        _spread(rest[smaller[rest]], text, down)
    return _joined([part for symbol in range(SYMBOLS) for part in (*larger[symbol], _joined(down[symbol])[::-1])])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (symbols 0..256) in ascending order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    # A suffix is smaller than the next one if the next different symbol is larger.
    change = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.zeros(n, bool)
    smaller[:change[-1] + 1 if len(change) else 0] = np.repeat(text[change + 1] > text[change], np.diff(change, prepend=-1))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        order = _induce(text, smaller, leftmost)
        is_left = np.zeros(n, bool)
        is_left[leftmost] = True
        order = order[is_left[order]]
        rank = np.zeros(n, np.int64)
        rank[order] = np.cumsum(_differ(text, order, leftmost))
        rank = rank[leftmost]
        step = 1
        while rank.max() < len(rank):
            pair = rank * (len(rank) + 1)
            pair[:-step] += rank[step:]
            rank = np.unique(pair, return_inverse=True)[1] + 1
            step *= 2
        leftmost = leftmost[np.argsort(rank)]
    return _induce(text, smaller, leftmost)


def _differ(text: np.ndarray, order: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Whether each leftmost-smaller substring differs from the one before it in ``order``. A
    substring runs up to and with the first symbol of the next."""
    end = np.zeros(len(text), np.int64)
    end[leftmost] = np.append(leftmost[1:] + 1, len(text))
    a, b = order[:-1], order[1:]
    size = end[a] - a
    out = np.ones(len(order), bool)
    # The last substring ends with the text and equals no other.
    open_ = np.flatnonzero((size == end[b] - b) & (end[a] < len(text)) & (end[b] < len(text)))
    at = 0
    while len(open_):
        done = size[open_] == at
        out[open_[done] + 1] = False
        open_ = open_[~done]
        open_ = open_[text[a[open_] + at] == text[b[open_] + at]]
        at += 1
    return out


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """By suffix start: the length of the prefix shared with the suffix before it in ``order``.

    Where both suffixes follow the same symbol, the length is one less than that of the suffix
    one to the left; only the others are compared.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    start = np.arange(n)
    own = (before < 1) | (start == 0)
    own[~own] = text[start[~own] - 1] != text[before[~own] - 1]
    first = np.flatnonzero(own)
    length = np.zeros(n, np.int64)
    open_ = first[before[first] >= 0]
    while len(open_):
        a, b = open_ + length[open_], before[open_] + length[open_]
        fits = (a < n) & (b < n)
        open_, a, b = open_[fits], a[fits], b[fits]
        open_ = open_[text[a] == text[b]]
        length[open_] += 1
    source = first[np.searchsorted(first, start, "right") - 1]
    return np.where(before < 0, 0, length[source] - (start - source))
