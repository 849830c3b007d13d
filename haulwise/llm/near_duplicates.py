"""Near duplicates by MinHash with sequential Bayesian verification.

Documents with equal shingle sets are taken together first. Bands of MinHash values then name
candidates, in two steps so that a large group of copies never turns into all its pairs:

1. In every band bucket each document is compared with the smallest one. Its most similar
   partner is verified and the links are joined into components.
2. Only buckets that still hold several components are searched for links between them, in
   chunks of bounded size.

Signatures are compared a batch of hashes at a time. A pair is dropped as soon as it is too
unlikely to reach the similarity, given its matches so far; over all batches this drops a pair
at the similarity sought with a chance of MISS at most. Pairs that last to the end are verified
on their full shingle sets. At the similarity sought, a pair shares no band
with probability (1 - 0.8 ** ROWS) ** BANDS, about one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm.components import components
from haulwise.llm.store import saved, table
from haulwise.llm.words import SMALL_SLICE, mix, slices, words

ROWS, BANDS = 6, 45
HASHES = ROWS * BANDS
BATCH = 30
MISS = 1e-3
CHUNK = 256
SHINGLE = 5
SIMILARITY = 0.8

_rng = np.random.default_rng(7)
_FACTOR = _rng.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as hashes. A text of fewer words than
    ``size`` is one shingle; one without words has none."""
    found = words(texts, fold=True)
    for begin, end in zip(found.first[:-1], found.first[1:]):
        own = found.hashes[begin:end]
        n = min(size, len(own))
        total = np.full(max(len(own) - n + 1, 0) if n else 0, n, np.uint64)
        for i in range(n):
            total = mix(total + own[i:i + len(total)])
        yield np.unique(total)


def minhashes(shingles: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(out, (low[at:at + 4096, None] * _FACTOR + _SHIFT).min(0), out=out)
    return out


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, signature: one byte per hash)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            for first, texts in slices((text.as_py() for text in batch["text"]), SMALL_SLICE):
                sets = list(shingle_sets(texts, size))
                values = np.stack([minhashes(own) for own in sets])
                keys = np.tile(band, (len(texts), 1))
                for i in range(ROWS):
                    keys = mix(keys * np.uint64(3) + values[:, i::ROWS])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), pa.array([len(own) for own in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(own.tobytes()) for own in sets]),
                     pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())), pa.array([v.astype(np.uint8).tobytes() for v in values])],
                    ["doc_id", "n_shingles", "set_key", "bands", "signature"])
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary")


def fewest_matches(similarity: float) -> list[int]:
    """After each batch, the fewest matches with which a pair may still reach ``similarity``:
    its similarity has a flat prior, and unequal values agree in one byte of 256."""
    grid = (np.arange(2000) + 0.5) / 2000
    chance = grid + (1 - grid) / 256
    reaches = []
    for seen in range(BATCH, HASHES + 1, BATCH):
        k = np.arange(seen + 1)[:, None]
        log = k * np.log(chance) + (seen - k) * np.log1p(-chance)
        posterior = np.exp(log - log.max(1, keepdims=True))
        reaches.append(posterior[:, grid >= similarity].sum(1) / posterior.sum(1))
    least = MISS
    while True:
        limits = [int(np.argmax(own >= least)) for own in reaches]
        if chance_to_miss(limits, similarity) <= MISS:
            return limits
        least /= 2


def chance_to_miss(limits: list[int], similarity: float) -> float:
    """The chance that any batch drops a pair of exactly this similarity."""
    one = similarity + (1 - similarity) / 256
    alive = np.ones(1)
    for least in limits:
        for _ in range(BATCH):
            alive = np.convolve(alive, [1 - one, one])
        alive[:least] = 0
    return 1 - alive.sum()


def compare(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray, limits: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """(number, matches) of the pairs left[i], right[j] that no batch rules out."""
    alive, matches = np.arange(len(i)), np.zeros(len(i), np.int64)
    for number, least in enumerate(limits):
        part = slice(number * BATCH, (number + 1) * BATCH)
        matches = matches + (left[i[alive], part] == right[j[alive], part]).sum(1)
        keep = matches >= least
        alive, matches = alive[keep], matches[keep]
    return alive, matches


def matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, HASHES)


def likely(pairs: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """(a, b, matches): the pairs (a, b) that survive the comparison of signatures."""
    limits = fewest_matches(similarity)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = np.arange(len(batch))
            if len(batch):
                kept, matches = compare(matrix(batch["x"].to_pylist()), matrix(batch["y"].to_pylist()), index, index, limits)
                yield pa.RecordBatch.from_arrays([batch["a"].take(pa.array(kept)), batch["b"].take(pa.array(kept)), pa.array(matches)], ["a", "b", "matches"])

    both = (pairs.join(signed.select(F.col("doc_id").alias("a"), F.col("signature").alias("x")), "a")
            .join(signed.select(F.col("doc_id").alias("b"), F.col("signature").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(check, "a long, b long, matches long")


def reaches(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of their union."""
    union = len(np.union1d(x, y))
    return 100 * (len(x) + len(y) - union) >= percent * union


def verified(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    percent = round(similarity * 100)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                own: dict[str, np.ndarray] = {}
                for column in ("x", "y"):
                    new = [t for t in dict.fromkeys(part[column].to_pylist()) if t not in own]
                    for first, some in slices(new, SMALL_SLICE):
                        own.update(zip(new[first:first + len(some)], shingle_sets(some, size)))
                good = [reaches(own[x], own[y], percent) for x, y in zip(part["x"].to_pylist(), part["y"].to_pylist())]
                yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))
        pa.default_memory_pool().release_unused()

    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def between_components(rows: DataFrame, near: DataFrame, size: int, similarity: float) -> DataFrame:
    """(a, b): links between components among bucket rows (bucket, doc_id, component), verified
    on the full sets of ``near`` (doc_id, bands, signature, text).

    A bucket is cut into chunks of about CHUNK documents that meet pair by pair; the documents
    of its largest component are not compared with each other. Texts travel with their chunk,
    not with every pair.
    """
    limits, percent = fewest_matches(similarity), round(similarity * 100)
    held = rows.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.sum("n").alias("size"), F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("top"))
    held = saved(held.where("parts > 1").select("bucket", "size", F.col("top.component").alias("largest")), "open-buckets")
    open_rows = rows.join(held, "bucket").select(
        "bucket", "doc_id", "component", (F.col("component") == F.col("largest")).alias("large"),
        F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / CHUNK)).alias("chunk"))
    chunks = saved(open_rows.join(near, "doc_id").groupBy("bucket", "chunk").agg(
        F.collect_list(F.struct("doc_id", "component", "large", "signature", "text", "bands")).alias("docs")), "chunks")
    pairs = chunks.join(chunks.select("bucket", F.col("chunk").alias("other"), F.col("docs").alias("others")), "bucket").where("chunk <= other")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                sides = [batch[c][row].values.flatten() for c in ("docs", "others")]
                (ids, part, large, left), (ids2, part2, large2, right) = [
                    (s[0].to_numpy(), s[1].to_numpy(), s[2].to_numpy(zero_copy_only=False), matrix(s[3].to_pylist())) for s in sides]
                i, j = np.nonzero((part[:, None] != part2) & ~(large[:, None] & large2) & ((ids[:, None] < ids2) | (batch["chunk"][row] != batch["other"][row])))
                kept, _ = compare(left, right, i, j, limits)
                i, j = i[kept], j[kept]
                # A pair that shares several bands is looked at in the first of them only.
                keys, keys2 = (s[5].flatten().to_numpy().reshape(-1, BANDS) for s in sides)
                first = (keys[i] == keys2[j]).argmax(1) == batch["band"][row].as_py()
                i, j = i[first], j[first]
                sets = []
                for side, wanted in zip(sides, (i, j)):
                    wanted = np.unique(wanted)
                    texts = [text.encode() for text in side[4].take(pa.array(wanted)).to_pylist()]
                    sets.append(dict(zip(wanted.tolist(), shingle_sets(texts, size) if texts else ())))
                good = [reaches(sets[0][x], sets[1][y], percent) for x, y in zip(i.tolist(), j.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(ids2[j])], ["a", "b"]).filter(pa.array(good, pa.bool_()))
        pa.default_memory_pool().release_unused()

    return pairs.withColumn("band", F.col("bucket.band")).select("band", "chunk", "other", "docs", "others").mapInArrow(check, "a long, b long")


def groups(docs: DataFrame, size: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for documents (doc_id, text).

    Documents are linked when their sets of ``size``-word shingles have a Jaccard similarity of
    at least ``similarity``; ``component_id`` is the smallest doc_id reachable over links, and
    that document is kept. A NULL text, or one without words, has no shingles and no links.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = saved(signatures(docs, size), "signatures")
    sets = saved(signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first")), "sets")
    members = signed.select("doc_id", "n_shingles", "set_key").join(sets, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("first"))
    firsts = signed.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    rows = firsts.select("doc_id", F.posexplode("bands").alias("band", "key")).select("doc_id", F.struct("band", "key").alias("bucket"))
    lowest = rows.groupBy("bucket").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = saved(rows.join(saved(lowest, "buckets"), "bucket"), "shared-buckets")
    wanted = firsts.select("doc_id", "bands", "signature").join(shared.select("doc_id").distinct(), "doc_id")
    near = saved(docs.join(wanted, "doc_id"), "candidates")

    pairs = shared.where("doc_id != pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct()
    best = likely(pairs, near, similarity).groupBy("a").agg(F.max(F.struct("matches", "b")).alias("best")).select("a", "best.b")
    links = saved(verified(best, near, size, similarity), "links")
    parts = saved(components(links), "components")
    rows = shared.select("bucket", "doc_id").join(parts, shared["doc_id"] == parts["node"], "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    more = saved(between_components(rows, near, size, similarity), "more-links")
    parts = saved(components(links.unionByName(more)), "components")
    component = F.coalesce("component", "first")
    return members.join(parts, members["first"] == parts["node"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents of a data folder by the likeness of their word pairs."""
    return groups(table(spark, data_dir, "documents"), size=2)
