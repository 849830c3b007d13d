"""Removing runs of lines that documents share.

Every two neighbouring lines of a text are looked up among those of all texts. Where their bytes
occur again anywhere, all copies but the first are removed. Shared pairs overlap along a longer
shared passage, so a passage of two lines or more goes whole, whatever stands around it. The
first copy of every line stays. White space between two lines belongs to the pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulwise.llm.store import saved, table

SLICE_TEXTS = 256


def pairs(lines: list[str]) -> Iterator[tuple[int, int, int]]:
    """(hash, first, last) of each two lines with nothing but empty lines between them."""
    full = [i for i, line in enumerate(lines) if line.strip()]
    for first, last in zip(full, full[1:]):
        yield xxhash.xxh3_64_intdigest("\n".join(lines[first:last + 1])) - (1 << 63), first, last


def without_repeats(lines: list[str], own: set[int], other: set[int]) -> list[str]:
    """``lines`` without the pairs in ``other`` and without all but the first copy of those in
    ``own``. Where only white space would be left, nothing is."""
    gone, met = set(), {}
    for key, first, last in pairs(lines):
        if key in other:
            gone.update(range(first, last + 1))
        elif key in own:
            gone.update(range(max(first, met.setdefault(key, last) + 1), last + 1))
    left = [line for i, line in enumerate(lines) if i not in gone]
    return left if not gone or any(map(str.strip, left)) else []


def shared_pairs(docs: DataFrame) -> DataFrame:
    """(hash, owner): pairs of lines that occur more than once, and the smallest doc_id with them.

    Different pairs with one hash would show as unequal bytes; they are left alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_TEXTS):
                part = batch.slice(at, SLICE_TEXTS)
                rows = [(doc, key, "\n".join(lines[first:last + 1])) for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist())
                        for lines in [(text or "").split("\n")] for key, first, last in pairs(lines)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["doc_id", "hash", "lines"])
        pa.default_memory_pool().release_unused()

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, "doc_id long, hash long, lines string")
    return (found.groupBy("hash").agg(F.count("*").alias("n"), F.min("doc_id").alias("owner"), F.min("lines").alias("low"), F.max("lines").alias("high"))
            .where("n > 1 and low = high").select("hash", "owner"))


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, repeated runs of lines cut from ``text``, and n_lines, n_removed.

    The document with the smallest doc_id keeps its first copy of two lines. A NULL text stays
    NULL with no lines; a text cut away whole becomes empty. Of rows that repeat a doc_id, each
    keeps what the document keeps.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_TEXTS):
                part = batch.slice(at, SLICE_TEXTS)
                found = [{key for key, _, _ in pairs((text or "").split("\n"))} for text in part["text"].to_pylist()]
                rows = [(doc, key) for doc, own in zip(part["doc_id"].to_pylist(), found) for key in own]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["_doc", "hash"])
        pa.default_memory_pool().release_unused()

    shared = saved(shared_pairs(docs), "shared-lines")
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(keys, "_doc long, hash long")
    mine = F.col("owner") == F.col("_doc")
    marks = saved(found.join(shared, "hash").groupBy("_doc").agg(
        F.collect_set(F.when(mine, F.col("hash"))).alias("_own"), F.collect_set(F.when(~mine, F.col("hash"))).alias("_other")), "repeated-lines")

    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_TEXTS):
                part = batch.slice(at, SLICE_TEXTS)
                rows = []
                for text, keep_first, drop in zip(*(part[c].to_pylist() for c in ("text", "_own", "_other"))):
                    lines = [] if text is None else text.split("\n")
                    left = lines if keep_first is None else without_repeats(lines, set(keep_first), set(drop))
                    rows.append((None if text is None else "\n".join(left), len(lines), len(lines) - len(left)))
                texts, n_lines, n_removed = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(texts, part[c].type) if c == "text" else part[c] for c in kept), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64())],
                    [*kept, "n_lines", "n_removed"])
        pa.default_memory_pool().release_unused()

    # A map over batches, unlike a function in a column, runs once even where the result is filtered.
    joined = docs.join(marks, docs["doc_id"].cast("long") == marks["_doc"], "left").withColumn("text", F.col("text").cast("string")).select(
        *kept, "_own", "_other")
    schema = StructType([joined.schema[c] for c in kept]).add("n_lines", "long").add("n_removed", "long")
    return joined.mapInArrow(rest, schema)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of a data folder: its lines, those removed, and a digest of the text left."""
    return without_shared_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
