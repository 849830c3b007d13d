"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a maximal run of bytes other than ASCII white space (0x20, 0x09-0x0D) in the UTF-8
form of a text. Texts are taken in slices of bounded size, so one long document or a large
Arrow batch does not multiply in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

SPACES = b"\t\n\x0b\x0c\r "
SLICE_BYTES = 1 << 21
SMALL_SLICE = 1 << 18

_rng = np.random.default_rng(20011)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BASE = 0x9E3779B97F4A7C15
_powers: dict[bool, np.ndarray] = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), or those of its inverse, modulo 2 ** 64."""
    if len(_powers.get(inverse, ())) < n:
        steps = np.full(-(-n // SMALL_SLICE) * SMALL_SLICE, pow(_BASE, -1 if inverse else 1, 2**64), np.uint64)
        steps[0] = 1
        _powers[inverse] = np.cumprod(steps, dtype=np.uint64)
    return _powers[inverse][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """The words of a slice of texts: ``hashes`` in order, ``first[i]:first[i + 1]`` those of
    text i, and each word's place in ``data``, the joined bytes (``begin[i]``: start of text i)."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    begin: np.ndarray
    total: np.ndarray

    def owner(self) -> np.ndarray:
        """For each word, the number of its text in the slice."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(owner, hash of the first ``size`` bytes) of the words that have so many."""
        long = np.flatnonzero(self.end - self.start >= size)
        at = self.start[long]
        return self.owner()[long], mix((self.total[at + size] - self.total[at]) * powers(len(self.total), inverse=True)[at] + np.uint64(size))


def words(texts: list[bytes], fold: bool = False) -> Words:
    """Hash every word of ``texts``; ``fold`` treats A-Z as a-z."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    begin = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=begin[1:])
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    power = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _BYTE)[data] * power[:-1], out=total[1:])
    # base ** -start makes the hash of a word the same wherever it stands.
    hashes = mix((total[end] - total[start]) * powers(len(data) + 1, inverse=True)[start])
    return Words(hashes, np.searchsorted(start, begin), start, end, data, begin, total)


def slices(texts: Iterable[str | None], size: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(number of the first text, texts as UTF-8) for runs of about ``size`` bytes; NULL is empty."""
    first, run, held = 0, [], 0
    for i, text in enumerate(texts):
        run.append((text or "").encode())
        held += len(run[-1])
        if held >= size:
            yield first, run
            first, run, held = i + 1, [], 0
    if run:
        yield first, run
