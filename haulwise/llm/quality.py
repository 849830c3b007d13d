"""Quality rules: text statistics and the perplexity of a character n-gram model.

Spark counts the 4-grams of all texts per language; a modified Kneser-Ney model made from the
counts is kept as sorted arrays of n-gram codes with their probabilities. A document whose
perplexity lies outside the band of its language is rejected: below it texts repeat themselves,
above it they are not written in the language.

Characters are folded into 64 symbols, which bounds a language's model at 64 ** 4 entries
whatever the size of the corpus; natural text uses about a hundredth of that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm.store import saved, table
from haulwise.llm.words import _IS_SPACE, mix, slices, words

ORDER = 4
BITS = 6
WINDOW = 8
# Bytes of text looked at together: the arrays for it take some hundred times as much.
SLICE = 1 << 18
LOW_SPREADS = 6.0
HIGH_SPREADS = 4.0
LEAST_SPREAD = 1.0

# Symbols: 0 white space, 1-26 a-z, 27-52 A-Z, 53 digits, 54 . and , 55 other sentence marks,
# 56 any other ASCII character, 57-63 all others by code point.
_SYMBOL = np.full(0x110000, 56, np.uint32)
_SYMBOL[128:] = 57 + np.arange(128, 0x110000) % 7
_SYMBOL[[9, 10, 11, 12, 13, 32]] = 0
_SYMBOL[97:123], _SYMBOL[65:91], _SYMBOL[48:58] = np.arange(1, 27), np.arange(27, 53), 53
_SYMBOL[[ord(c) for c in ".,"]], _SYMBOL[[ord(c) for c in "!?;:'\"-()"]] = 54, 55
MARKS = b"#*$%&|<>"
_IS_MARK = np.zeros(256, bool)
_IS_MARK[list(MARKS)] = True


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(codes of the 4-grams at all characters of the joined texts, start of each text)."""
    begin = np.cumsum([0, *(len(t) + ORDER for t in texts)])
    symbols = _SYMBOL[np.frombuffer((" " * ORDER).join([*texts, ""]).encode("utf-32-le", "replace"), "<u4")]
    codes = np.zeros(max(len(symbols) - ORDER + 1, 0), np.uint32)
    for i in range(ORDER):
        codes = codes << np.uint32(BITS) | symbols[i:len(codes) + i]
    return codes, begin


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal keys together: (sorted keys, their totals)."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def is_prose(text: bytes) -> bool:
    """Whether a text has at most one symbol to ten words."""
    return 10 * (len(text) - len(text.translate(None, MARKS))) <= len(text.split())


def count_grams(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) over all prose; NULL languages count as ''.

    Tables and debris are left out, as a model that learns from them comes to expect them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            langs = np.array([x or "" for x in batch["lang"].to_pylist()], object)
            for first, texts in slices((text.as_py() for text in batch["text"]), SLICE):
                own = langs[first:first + len(texts)]
                for lang in set(own):
                    codes, begin = grams([t.decode() for t, x in zip(texts, own) if x == lang and is_prose(t)])
                    inside = np.ones(len(codes) + ORDER, bool)
                    inside[(begin[1:, None] - 1 - np.arange(2 * ORDER - 1)).clip(0)] = False
                    keys, n = np.unique(codes[inside[:len(codes)]], return_counts=True)
                    runs = held.setdefault(lang, [])
                    runs.append((keys.astype(np.int64), n))
                    if len(runs) > 16:
                        held[lang] = [summed(*map(np.concatenate, zip(*runs)))]
        for lang, runs in held.items():
            keys, n = summed(*map(np.concatenate, zip(*runs)))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(n)], ["lang", "gram", "n"])
        pa.default_memory_pool().release_unused()

    return (docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
            .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class Model:
    """Modified Kneser-Ney probabilities from the n-gram counts of one language."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        keys, counts = summed(keys.astype(np.int64), counts.astype(np.int64))
        self.levels = []
        tables = []
        for order in range(ORDER, 0, -1):
            tables.append((order, keys, counts))
            # Lower orders count the different symbols that stand before an n-gram.
            keys, counts = summed(keys & ((1 << BITS * (order - 1)) - 1), np.ones(len(keys), np.int64))
        for order, keys, counts in reversed(tables):
            n1, n2, n3, n4 = (max(int((counts == i).sum()), 1) for i in (1, 2, 3, 4))
            y = n1 / (n1 + 2 * n2)
            # Some of every context's chance is left to n-grams not seen, so none has a chance of 0.
            discount = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])
            taken = discount[np.minimum(counts, 3)]
            contexts, first = np.unique(keys >> BITS, return_index=True)
            total = np.add.reduceat(counts, first) if len(first) else counts
            weight = np.add.reduceat(taken, first) / total if len(first) else taken
            own = np.searchsorted(contexts, keys >> BITS)
            lower = self.find((keys & ((1 << BITS * (order - 1)) - 1)).astype(np.uint32)) if order > 1 else 1 / (1 << BITS)
            self.levels.append((keys.astype(np.uint32), (counts - taken) / total[own] + weight[own] * lower, contexts.astype(np.uint32), weight))

    def find(self, grams_: np.ndarray, order: int | None = None) -> np.ndarray:
        """The probability of the last symbol of each n-gram after those before it."""
        order = len(self.levels) if order is None else order
        if not order:
            return np.full(len(grams_), 1 / (1 << BITS))
        keys, probability, contexts, weight = self.levels[order - 1]
        if not len(keys):
            return np.full(len(grams_), 1 / (1 << BITS))
        at = np.searchsorted(keys, grams_).clip(max=len(keys) - 1)
        out = probability[at]
        new = np.flatnonzero(keys[at] != grams_)
        if len(new):
            context = grams_[new] >> np.uint32(BITS)
            at = np.searchsorted(contexts, context).clip(max=len(contexts) - 1)
            back = np.where(contexts[at] == context, weight[at], 1.0)
            out[new] = back * self.find(grams_[new] & np.uint32((1 << BITS * (order - 1)) - 1), order - 1)
        return out


def text_stats(texts: list[bytes]) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    found = words(texts)
    begin, owner, count = found.begin, found.owner(), len(found.hashes)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[begin[1:]] - total[begin[:-1]]

    starts = np.flatnonzero(owner[WINDOW - 1:] == owner[:max(count - WINDOW + 1, 0)]) if count >= WINDOW else np.zeros(0, np.int64)
    window = mix(owner[starts].astype(np.uint64))
    for i in range(WINDOW):
        window = mix(window + found.hashes[starts + i] * np.uint64(2 * i + 1))
    ordered = np.sort(window)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = starts[np.isin(window, twice)] if len(twice) else starts[:0]
    edge = np.zeros(count + WINDOW + 1, np.int64)
    np.add.at(edge, repeated, 1)
    np.add.at(edge, repeated + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edge)[:count] > 0)])
    lines = []
    for text in texts:
        own = [line for line in text.split(b"\n") if line.strip()]
        lines.append(len(own) - len(set(own)))
    return {"n_words": np.diff(found.first), "word_chars": per_text(~_IS_SPACE[found.data] & (found.data & 0xC0 != 0x80)),
            "n_symbols": per_text(_IS_MARK[found.data]), "n_dup_lines": np.array(lines, np.int64),
            "n_repeat_words": covered[found.first[1:]] - covered[found.first[:-1]]}


STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def scored(docs: DataFrame, models: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(doc_id, lang, bits, *STATS): ``bits`` is the mean surprise per character, the base-2
    logarithm of the perplexity; NULL for texts under four characters or without a model."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: dict[str, Model] = {}
        for batch in batches:
            langs = [x or "" for x in batch["lang"].to_pylist()]
            for first, texts in slices((text.as_py() for text in batch["text"]), SLICE):
                bits = np.full(len(texts), np.nan)
                own = np.array(langs[first:first + len(texts)], object)
                for lang in set(own) & shared.value.keys():
                    if lang not in ready:
                        ready[lang] = Model(*shared.value[lang])
                    rows = np.flatnonzero(own == lang)
                    codes, begin = grams([texts[i].decode() for i in rows])
                    total = np.concatenate([[0], np.cumsum(-np.log2(ready[lang].find(codes))), np.zeros(ORDER)])
                    n = np.diff(begin) - 2 * ORDER + 1
                    some = n > 0
                    bits[rows[some]] = (total[(begin[:-1] + n)[some]] - total[begin[:-1][some]]) / n[some]
                stats = text_stats(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), pa.array(own, pa.string()), pa.array(bits, from_pandas=True),
                     *(pa.array(stats[c], pa.int64()) for c in STATS)], ["doc_id", "lang", "bits", *STATS])
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, lang string, bits double, " + ", ".join(f"{c} long" for c in STATS))


def judged(docs: DataFrame, low_spreads: float = LOW_SPREADS, high_spreads: float = HIGH_SPREADS) -> DataFrame:
    """(doc_id, *STATS, bits, base_failed, kept) for documents (doc_id, text, lang).

    Base rules: under 20 words, or over 30 % of the words in repeated eight-word windows. All else
    is left to the model, which learns from prose: tables and debris surprise it. The band of a
    language lies around the median surprise of its prose. Chance moves the mean of a short text
    more than that of a long one, so the limits are ``low_spreads`` below and ``high_spreads``
    above it, times the usual spread for the text's length, which is taken as ``LEAST_SPREAD`` or
    more, so that texts much alike do not shut out each other. Texts without a score pass the band.
    NULL texts have no words.
    """
    counts = count_grams(docs).toPandas()
    models = {lang: (own["gram"].to_numpy(), own["n"].to_numpy()) for lang, own in counts.groupby("lang")}
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = saved(scored(docs, models).withColumn("base_failed", failed), "text-scores")
    passed = rows.where(~F.col("base_failed") & (10 * F.col("n_symbols") <= F.col("n_words")))
    middle = F.broadcast(passed.groupBy("lang").agg(F.percentile_approx("bits", 0.5, 1000).alias("_middle")))
    drift = (F.col("bits") - F.col("_middle")) * F.sqrt("word_chars")
    spread = passed.join(middle, "lang").groupBy("lang", "_middle").agg(F.percentile_approx(drift, [0.25, 0.75], 1000).alias("_q")).select(
        "lang", "_middle", F.greatest((F.col("_q")[1] - F.col("_q")[0]) / 1.35, F.lit(LEAST_SPREAD)).alias("_spread"))
    inside = drift.between(-low_spreads * F.col("_spread"), high_spreads * F.col("_spread"))
    return rows.join(F.broadcast(spread), "lang", "left").select(
        "doc_id", *STATS, "bits", "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents of a data folder."""
    return judged(table(spark, data_dir, "documents"))
