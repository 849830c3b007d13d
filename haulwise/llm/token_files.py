"""Token ids on disk: canonical length-limited Huffman code, one block per document.

The counts of all ids give one code for the whole data set. Every document is a block of its
own, so any document can be decoded alone; after every ``STEP`` ids the block notes the bit it
has come to, and the decoder works from all those checkpoints at once with one table lookup per
id. Blocks lie in ascending doc_id order across and within the files.

Layout below a folder: ``code`` (token_id, bits: length of its code) and ``blocks`` (doc_id,
n_tokens, part, payload, checkpoints). Both are Parquet, so a lost executor leaves no half file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwise.llm.store import folder, saved, table
from haulwise.llm.tokens import SLICE_TEXTS, tokenizer_path, with_ids

MAX_BITS = 20
STEP = 128
PART_IDS = 1 << 22


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` (package-merge); 0 for ids never seen."""
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids do not fit codes of {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(leaves))
        merged = merged[order][:len(order) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:take].sum())
        lengths[used[:own]] += 1
        take = 2 * (take - own)
    return lengths


class Code:
    """Canonical code words from code lengths, with the table that decodes them."""

    def __init__(self, lengths: np.ndarray):
        self.bits = lengths.astype(np.uint64)
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        self.width = int(lengths.max(initial=1))
        span = np.int64(1) << (self.width - lengths[order])
        begin = np.cumsum(span) - span
        self.words = np.zeros(len(lengths), np.uint64)
        self.words[order] = begin >> (self.width - lengths[order])
        # An entry holds an id and, in the last five bits, the length of its code.
        self.table = np.zeros(1 << self.width, np.uint32)
        self.table[:span.sum()] = np.repeat(order << 5 | lengths[order], span)

    def encode(self, blocks: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
        """(payload, bit offsets of every STEP-th id) of each block of ids."""
        ids = np.concatenate(blocks)
        n = np.array([len(block) for block in blocks], np.int64)
        last = np.cumsum(n)
        first = last - n
        bits = self.bits[ids]
        total = np.zeros(len(ids) + 1, np.uint64)
        np.cumsum(bits, out=total[1:])
        # Every block begins with a 64-bit cell of its own.
        sizes = total[last] - total[first]
        cells = (sizes + np.uint64(63)) >> np.uint64(6)
        base = np.cumsum(cells) - cells
        starts = total[:-1] + np.repeat((base << np.uint64(6)) - total[first], n)
        cell, room = (starts >> np.uint64(6)).astype(np.int64), np.uint64(64) - (starts & np.uint64(63))
        over = np.where(bits > room, bits - room, 0).astype(np.uint64)
        head = (self.words[ids] >> over) << (room - (bits - over))
        out = np.zeros(int(cells.sum()), np.uint64)
        new = np.flatnonzero(np.diff(cell, prepend=-1))
        if len(new):
            out[cell[new]] = np.bitwise_or.reduceat(head, new)
        split = np.flatnonzero(over)
        out[cell[split] + 1] |= self.words[ids[split]] << (np.uint64(64) - over[split])
        data = out.astype(">u8").tobytes()
        return [(data[8 * at:8 * at + (size + 7) // 8], (total[i:j:STEP] - total[i]).astype("<u4").tobytes())
                for at, size, i, j in zip(base.tolist(), sizes.tolist(), first.tolist(), last.tolist())]

    def decode(self, payloads: list[bytes], checkpoints: list[bytes], counts: list[int]) -> list[np.ndarray]:
        """The ids of many blocks, decoded from all their checkpoints side by side."""
        n = np.array(counts, np.int64)
        marks = -(-n // STEP)
        sizes = np.array([len(p) for p in payloads], np.int64)
        data = np.frombuffer(b"".join([*payloads, bytes(8)]), np.uint8)
        at = np.frombuffer(b"".join(checkpoints), "<u4").astype(np.int64) + 8 * np.repeat(np.cumsum(sizes) - sizes, marks)
        first = np.cumsum(marks) - marks
        number = np.arange(marks.sum()) - np.repeat(first, marks)
        left = np.minimum(STEP, np.repeat(n, marks) - number * STEP)
        goal = np.repeat(np.cumsum(n) - n, marks) + number * STEP
        out = np.zeros(n.sum(), np.uint32)
        window = data[:-3].astype(np.uint32)  # the 32 bits from each byte on
        for i in range(1, 4):
            window = window << np.uint32(8) | data[i:len(data) - 3 + i]
        for step in range(STEP):
            live = left > step
            if not live.all():
                at, goal, left = at[live], goal[live], left[live]
            if not len(at):
                break
            found = self.table[(window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.width)]
            out[goal + step] = found >> np.uint32(5)
            at = at + (found & np.uint32(31))
        return np.split(out, np.cumsum(n)[:-1]) if len(n) else []


def count_ids(tokens: DataFrame) -> DataFrame:
    """(token_id, n): how often each id occurs in the ``ids`` column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, len(batch), SLICE_TEXTS):
                ids = b"".join(batch["ids"].slice(at, SLICE_TEXTS).to_pylist())
                own = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
                own[:len(total)] += total
                total = own
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["token_id", "n"])

    return tokens.select("ids").mapInArrow(count, "token_id long, n long").groupBy("token_id").agg(F.sum("n").alias("n"))


def write_ids(tokens: DataFrame, path: str) -> None:
    """Write (doc_id, ids: little-endian unsigned 32-bit) below ``path``, in doc_id order.

    The code table has a row per vocabulary id, which bounds what the driver handles. Documents
    are dealt to files by quantiles of doc_id, about PART_IDS ids to each, so that every block is
    made once.
    """
    spark = tokens.sparkSession
    found = count_ids(tokens).toPandas()
    counts = np.zeros(int(found["token_id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["token_id"].to_numpy(np.int64)] = found["n"]
    lengths = code_lengths(counts)
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "token_id long, bits int").coalesce(1).write.parquet(f"{path}/code")

    parts = int(counts.sum()) // PART_IDS + 1
    quantiles = tokens.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = np.array(quantiles, np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for at in range(0, len(batch), SLICE_TEXTS):
                part = batch.slice(at, SLICE_TEXTS)
                ids = [np.frombuffer(x, "<u4") for x in part["ids"].to_pylist()]
                payloads, checkpoints = zip(*code.encode(ids))
                docs = part["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(x) for x in ids], pa.int64()), pa.array(payloads, pa.binary()), pa.array(checkpoints, pa.binary()),
                     pa.array(np.searchsorted(bounds, docs, "right").astype(np.int32))],
                    ["doc_id", "n_tokens", "payload", "checkpoints", "part"])

    blocks = tokens.select("doc_id", "ids").mapInArrow(encode, "doc_id long, n_tokens long, payload binary, checkpoints binary, part int")
    (blocks.repartitionById(parts, "part").sortWithinPartitions("doc_id")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, part, n_tokens, ids) of files that ``write_ids`` made."""
    table_rows = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(table_rows["token_id"].max()) + 1 if len(table_rows) else 1, np.int64)
    lengths[table_rows["token_id"].to_numpy(np.int64)] = table_rows["bits"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                ids = code.decode(batch["payload"].to_pylist(), batch["checkpoints"].to_pylist(), batch["n_tokens"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["part"], batch["n_tokens"], pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())],
                    ["doc_id", "part", "n_tokens", "ids"])

    return spark.read.parquet(f"{path}/blocks").select("doc_id", "part", "n_tokens", "payload", "checkpoints").mapInArrow(
        decode, "doc_id long, part int, n_tokens long, ids binary")


def with_starts(tokens: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before each one: sums within a part, plus the
    totals of the parts before it (one row per part)."""
    before = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    return (tokens.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).join(parts, "part")
            .withColumn("start", F.col("start") + F.col("_earlier")).drop("_earlier", "part"))


def token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents, each closed by id 0, read them back and return per
    document its place in the id stream, its length and a checksum of its ids."""
    path = folder(spark, "token-files")
    docs = table(spark, data_dir, "documents")
    write_ids(saved(with_ids(docs, tokenizer or tokenizer_path("byte_bpe_50k.json"), 0), "token-ids"), path)
    read = read_ids(spark, path).select("doc_id", "part", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return with_starts(saved(read, "token-digests")).select("doc_id", "start", "n_tokens", "ids_crc32")
