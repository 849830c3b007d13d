"""Packing documents into training sequences of a fixed capacity.

Lengths are whole numbers up to the capacity, so the plan is made on the count of pieces per
length (one row per length, whatever the number of documents): pieces above a third of the
capacity meet at most one other such piece per sequence, matched greedily from the longest
down with the longest that fits; shorter pieces go into the tightest gap that takes them. The
plan is a list of rules "pieces r to s of this length go to sequences from b on, at offset o";
Spark numbers the pieces of each length and looks up their rule.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwise.llm.store import saved, table
from haulwise.llm.tokens import encoded, tokenizer_path

CAPACITY = 4096


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Rules (length, first rank, first sequence, pieces per sequence, offset) for all pieces.

    A rule holds up to the next first rank of the same length.
    """
    left = {size: n for size, n in counts.items() if n}
    done = dict.fromkeys(left, 0)
    rules: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []  # gaps in ascending order
    bins = 0

    def put(size: int, n: int, first: int, each: int, offset: int) -> None:
        rules.append((size, done[size], first, each, offset))
        done[size] += n
        left[size] -= n

    def free(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                bisect.insort(sizes, gap)
                gaps[gap] = []
            gaps[gap].append((first, n))

    large = sorted(size for size in left if 3 * size > capacity)
    for size in reversed(large):
        while left[size]:
            fits = large[:bisect.bisect_right(large, capacity - size)]
            mate = next((x for x in reversed(fits) if left[x] and (x != size or left[x] > 1)), None)
            n = left[size] if mate is None else left[size] // 2 if mate == size else min(left[size], left[mate])
            put(size, n, bins, 1, 0)
            if mate is not None:
                put(mate, n, bins, 1, size)
            free(capacity - size - (mate or 0), bins, n)
            bins += n
    for size in sorted((size for size in left if 0 < 3 * size <= capacity), reverse=True):
        while left[size]:
            at = bisect.bisect_left(sizes, size)
            if at == len(sizes):
                each = capacity // size
                free(capacity, bins, -(-left[size] // each))
                bins += -(-left[size] // each)
                continue
            gap = sizes[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            each = gap // size
            full = min(n, left[size] // each)
            if full:
                put(size, full * each, first, each, capacity - gap)
                free(gap - size * each, first, full)
            if full < n:
                rest = left[size] if left[size] < each else 0
                if rest:
                    put(size, rest, first + full, rest, capacity - gap)
                    free(gap - size * rest, first + full, 1)
                free(gap, first + full + bool(rest), n - full - bool(rest))
    return rules


def cut(docs: DataFrame, path: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): texts as token ids, cut every ``capacity`` ids.

    The ids themselves stay where they are made."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encoded(batches, path, end_id):
            rows = [(doc, i, at // 4, len(part) // 4, zlib.crc32(part))
                    for doc, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist())
                    for i, at in enumerate(range(0, len(ids), 4 * capacity)) for part in [ids[at:at + 4 * capacity]]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        split, "doc_id long, piece long, start long, length long, ids_crc32 long").withColumn("piece", F.col("piece").cast("int"))


def ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 (``rank``). A length that many pieces share is
    numbered in as many shares as Spark has shuffle partitions, each after those before it."""
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("length", "_share").agg(F.count("*").alias("_n")).select(
        "length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("length", "_share").orderBy("doc_id", "piece"))
    return (pieces.withColumn("_own", own).join(starts, ["length", "_share"])
            .withColumn("rank", F.col("_before") + F.col("_own") - 1).drop("_own", "_before", "_share"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece (doc_id, piece, length, ...) its sequence_id and offset.

    ``pieces`` is read twice, so it should be a stored table. Lengths must lie in 1..capacity.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie in 1..{capacity}")
    rules = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 5)
    # Ranks of one length stay below 2 ** 48, so (length, rank) is one sortable number.
    keys = (rules[:, 0] << 48) + rules[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy().astype(np.int64) for c in ("length", "rank"))
            _, first, bin_, each, offset = rules[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            sequence, slot = np.divmod(rank - first, each)
            keep = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(bin_ + sequence), pa.array(offset + slot * length)],
                                             [*keep, "sequence_id", "offset"])

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return ranked(pieces).select(*pieces.columns, "rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Encode, cut and pack documents: one row per piece with its ids' checksum and place.

    A NULL or empty text is a piece of its end id alone; no rows give no rows.
    """
    return pack(saved(cut(docs, tokenizer or tokenizer_path("word_bpe_49k.json"), end_id, capacity), "pieces"), capacity)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents of a data folder into sequences of 4096 ids."""
    return packed_sequences(table(spark, data_dir, "documents"))
