"""Removing every byte that lies in a string of SPAN bytes found twice.

Each window of SPAN bytes is named by its anchor, the ANCHOR bytes in it with the smallest hash
(the leftmost of equals), so equal windows have equal anchors wherever they stand. Only text around anchors that occur more
than once is looked at further. It is dealt out by anchor, and every shard finds its repeated
windows from a suffix array and the prefixes that neighbours in it share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm.store import saved, table
from haulwise.llm.suffixes import common_prefixes, suffix_array
from haulwise.llm.words import mix, powers, slices, words

SPAN = 200
ANCHOR = 32
SHARD_BYTES = 1 << 20
# Bits that hold a position beside the upper part of a hash; they allow texts of 256 MB.
PLACE_BITS = np.uint64(28)


def anchor_runs(texts: list[bytes], span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, windows, anchor) of the runs of windows with one anchor, in order.

    Each place of an anchor has a run of its own, also where a text repeats itself closely."""
    found = words(texts)
    n = len(found.data)
    if n < span:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashes = mix((found.total[ANCHOR:] - found.total[:-ANCHOR]) * powers(n + 1, inverse=True)[:n - ANCHOR + 1])
    least = hashes >> PLACE_BITS << PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    reach, goal = 1, span - ANCHOR + 1
    while reach < goal:
        step = min(reach, goal - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    window = np.arange(len(least))
    owner = np.searchsorted(found.begin, window, "right") - 1
    inside = window + span <= found.begin[owner + 1] - 1
    window, owner, least = window[inside], owner[inside], least[inside]
    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(least, prepend=~least[:1]) != 0))
    return owner[new], window[new] - found.begin[owner[new]], np.diff(new, append=len(window)), hashes[least[new] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))].view(np.int64)


def ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the runs of set flags."""
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def repeated_windows(pieces: list[bytes], counts: list[int], span: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each piece, runs (start, end) of its windows that occur twice in ``pieces``, where a
    piece stands for ``counts`` equal ones."""
    sizes = np.array([len(p) for p in pieces])
    text = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8).astype(np.uint16) + 1
    begin = np.cumsum(sizes + 1) - sizes - 1
    text[begin + sizes] = 0
    order = suffix_array(text)
    far = common_prefixes(text, order)[order] >= span
    # A window that reaches past its piece only seems equal because the marks between pieces are.
    owner = np.searchsorted(begin, order, "right") - 1
    twice = np.zeros(len(text), bool)
    twice[order] = (far | np.append(far[1:], False) | (np.array(counts)[owner] > 1)) & (order + span <= (begin + sizes)[owner])
    return [ranges(twice[b:b + n]) for b, n in zip(begin, sizes)]


def repeated_ranges(docs: DataFrame, span: int) -> tuple[DataFrame, DataFrame]:
    """(touched, found): documents with the facts of their whole text, and with the text itself
    where an anchor of it occurs elsewhere; (doc_id, start, end) of windows that occur twice."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"].to_pylist()):
                text, _, _, anchor = anchor_runs(texts, span)
                own = np.split(anchor, np.searchsorted(text, np.arange(1, len(texts))))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), pa.array(own, pa.list_(pa.int64()))], ["doc_id", "anchors"])

    runs = saved(docs.mapInArrow(anchors, "doc_id long, anchors array<long>"), "anchors").select("doc_id", F.explode("anchors").alias("anchor"))
    common = saved(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "common-anchors")
    marks = saved(runs.join(common, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "marks")

    known = F.col("anchors").isNotNull()
    touched = saved(docs.join(marks, "doc_id", "left").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.when(known, F.col("text")).alias("text"), "anchors",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha256")), "touched")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"].to_pylist()):
                text, start, n, anchor = anchor_runs(texts, span)
                rows = []
                for i, own in enumerate(np.split(np.arange(len(text)), np.searchsorted(text, np.arange(1, len(texts))))):
                    wanted = batch["anchors"][first + i].values.to_numpy()
                    doc = batch["doc_id"][first + i].as_py()
                    for k in own[np.isin(anchor[own], wanted)].tolist():
                        part = texts[i][start[k]:start[k] + n[k] + span - 1]
                        rows.append((doc, int(start[k]), int(anchor[k]), xxhash.xxh3_128_digest(part), part))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["doc_id", "start", "anchor", "key", "piece"])

    pieces = saved(touched.where("anchors is not null").select("doc_id", "text", "anchors").mapInArrow(
        cut, "doc_id long, start long, anchor long, key binary, piece binary"), "pieces")

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(rows: list[tuple[bytes, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            kinds = [pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["key", "starts", "ends"])

        def searched(own: list[tuple[int, bytes, bytes, int]]) -> pa.RecordBatch:
            runs = repeated_windows([row[2] for row in own], [row[3] for row in own], span)
            return answer([(row[1], *run) for row, run in zip(own, runs) if len(run[0])])

        held: list[tuple[int, bytes, bytes, int]] = []
        equal, size = [], 0
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("anchor", "key", "piece", "n"))))
        for _, own in groupby(rows, itemgetter(0)):
            own = list(own)
            if len(own) == 1:
                # All places of this anchor lie in equal pieces, so every window there is repeated.
                equal.append((own[0][1], [0], [len(own[0][2]) - span + 1]))
            else:
                held += own
                size += sum(len(row[2]) for row in own)
            if size > SHARD_BYTES:
                yield searched(held)
                held, size = [], 0
            if len(equal) > 10_000:
                yield answer(equal)
                equal = []
        yield answer(equal)
        if held:
            yield searched(held)

    different = pieces.groupBy("anchor", "key", "piece").agg(F.count("*").alias("n"))
    windows = saved(different.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "key", "piece", "n").mapInArrow(
        shard, "key binary, starts array<long>, ends array<long>"), "windows")
    found = pieces.select("doc_id", "start", "key").join(windows, "key").select(
        "doc_id", "start", F.explode(F.arrays_zip("starts", "ends")).alias("run")).select(
        "doc_id", (F.col("start") + F.col("run.starts")).alias("start"), (F.col("start") + F.col("run.ends")).alias("end"))
    return touched, found


def without_repeats(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept: the bytes left, kept_sha256).

    ``docs`` holds (doc_id, text); a NULL text is empty. All copies of a repeated string go.
    ``kept`` is NULL for documents that lose nothing. doc_id must be unique.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    touched, found = repeated_ranges(docs, span)
    runs = found.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, starts, ends in zip(*(batch[c] for c in ("doc_id", "text", "starts", "ends"))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                np.add.at(edge, starts.values.to_numpy(), 1)
                np.add.at(edge, ends.values.to_numpy() + span - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                kept = data[~gone].tobytes()
                rows.append((doc.as_py(), int(gone.sum()), len(ranges(gone)[0]), kept, hashlib.sha256(kept).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["doc_id", "n_removed", "n_spans", "kept", "left_sha256"])

    cut = touched.select("doc_id", "text").join(runs, "doc_id").mapInArrow(
        remove, "doc_id long, n_removed long, n_spans long, kept binary, left_sha256 string")
    return touched.select("doc_id", "n_bytes", "sha256").join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        "kept", F.coalesce("left_sha256", "sha256").alias("kept_sha256"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated strings of 200 bytes from all documents of a data folder."""
    return without_repeats(table(spark, data_dir, "documents")).drop("kept")
