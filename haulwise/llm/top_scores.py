"""The k vectors with the highest inner product for each of many queries, exactly.

Vectors are compared as whole numbers, so scores are exact and equal on every machine. All scores
are worked out, but never stored: queries and candidates meet in blocks of bounded size, and each
pass adds up a histogram of every query's scores. The bin that holds a query's k-th highest score
becomes the range of its next, finer histogram, until the k-th score is known. A last pass keeps
what reaches that score. Ties go to the smaller id.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from haulwise.llm.store import saved, table

# Vectors of each kind that meet in one task, and bits of a score that one histogram resolves.
BLOCK = 2048
BITS = 11


def fixed_point(vector: str, scale: int = 1024) -> Column:
    """The components of a vector times ``scale``, rounded down; NULL if one is NULL or not finite."""
    broken = F.exists(vector, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    return F.when(~broken, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    flat = vectors.combine_chunks()
    lengths = flat.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(flat), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat.flatten().to_numpy()
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows, exact. No partial sum exceeds the product of the norms, which
    tells the fastest type that holds it; beyond a long, scores stop at its ends."""
    norm = [np.sqrt((x.astype(float) ** 2).sum(1).max(initial=0)) for x in (a, b)]
    for limit, kind in ((2**24, np.float32), (2**53, np.float64), (2**62, np.int64)):
        if norm[0] * norm[1] < limit:
            return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, -(2**63), 2**63 - 1).astype(np.int64)


def _met(block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """(queries, candidates' ids, scores, which of them count) of one block. A query never finds its own id."""
    width = max(block["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False), default=0)
    asks = block["asks"].to_numpy()
    queries, others = block.filter(pa.array(asks)), block.filter(pa.array(~asks))
    ids = others["id"].to_numpy()
    scores = _scores(_matrix(queries["vector"], width), _matrix(others["vector"], width))
    return queries, ids, scores, queries["id"].to_numpy()[:, None] != ids


def _histogram(shift: int):
    """Counts of scores by bin, from the highest bin down to where a block alone has enough."""
    def count(block: pa.Table) -> pa.Table:
        queries, _, scores, valid = _met(block)
        # Scores below the range wrap around to the largest numbers and fall out as well.
        bins = (scores - queries["low"].to_numpy()[:, None]).view(np.uint64) >> np.uint64(shift)
        row, at = np.nonzero(valid & (bins < 1 << BITS))
        counts = np.bincount((row << BITS) + bins[row, at].astype(np.int64), minlength=len(queries) << BITS).reshape(-1, 1 << BITS)
        higher = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
        row, at = np.nonzero((counts > 0) & (higher < queries["wanted"].to_numpy()[:, None]))
        return pa.table({"id": queries["id"].to_numpy()[row], "bin": at, "n": counts[row, at]})
    return count


def _reaching(k: int):
    """The pairs that reach a query's k-th score: of one block, k at most."""
    def keep(block: pa.Table) -> pa.Table:
        queries, ids, scores, valid = _met(block)
        row, at = np.nonzero(valid & (scores >= queries["low"].to_numpy()[:, None]))
        order = np.lexsort((ids[at], ~scores[row, at], row))
        row, at = row[order], at[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, at = row[kept], at[kept]
        return pa.table({"query_id": queries["id"].to_numpy()[row], "vec_id": ids[at], "score": scores[row, at]})
    return keep


def top_scores(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` best candidates, or all if fewer.

    Both tables hold (id, vector) with whole-number components; rows without a vector take no part,
    and missing components count as 0. A candidate with the query's id is the query itself. Rows
    that repeat an id are candidates of their own; of queries that do, the greatest vector asks.
    """
    queries = saved(queries.where("vector is not null").groupBy("id").agg(F.max("vector").alias("vector")), "queries")
    candidates = saved(candidates.where("vector is not null").select("id", "vector"), "candidates")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n, longest = candidates.agg(F.count("*"), F.max(square)).first()
    asking, widest = queries.agg(F.count("*"), F.max(square)).first()
    across, down = -(-asking // BLOCK) or 1, -(-n // BLOCK) or 1

    def blocks(asked: DataFrame) -> GroupedData:
        """Each query beside each block of candidates, and the other way round."""
        here = candidates.select(F.pmod(F.xxhash64("id", "vector"), F.lit(down)).alias("down"),
                                 F.explode(F.expr(f"sequence(0L, {across - 1}L)")).alias("across"),
                                 F.lit(False).alias("asks"), "id", "vector", F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("wanted"))
        there = asked.select(F.explode(F.expr(f"sequence(0L, {down - 1}L)")).alias("down"),
                             F.pmod(F.xxhash64("id"), F.lit(across)).alias("across"), F.lit(True).alias("asks"), "id", "vector", "low", "wanted")
        return here.unionByName(there).groupBy("down", "across")

    # No score lies outside the product of the largest norms.
    reach = min(63, int(np.ceil(np.log2(max((longest or 0) * (widest or 0), 1)) / 2)) + 1)
    shift = max(0, reach + 1 - BITS)
    open_, done = queries.withColumns({"low": F.lit(-(2**reach)).cast("long"), "wanted": F.lit(k).cast("long")}), []
    while True:
        higher = Window.partitionBy("id").orderBy(F.desc("bin"))
        counts = blocks(open_).applyInArrow(_histogram(shift), "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        kth = (counts.withColumn("reached", F.sum("n").over(higher)).join(open_.select("id", "wanted"), "id")
               .where("reached >= wanted and reached - n < wanted")
               .select("id", "bin", "reached", (F.col("reached") - F.col("n")).alias("before")))
        # Queries with fewer than k candidates have no k-th score: their range stays open below.
        found = saved(open_.join(kth, "id", "left").select(
            "id", "vector", (F.col("low") + F.coalesce("bin", F.lit(0)).cast("decimal(20,0)") * F.lit(Decimal(1 << shift))).cast("long").alias("low"),
            (F.col("wanted") - F.coalesce("before", F.lit(0))).alias("wanted"),
            (F.coalesce(F.col("reached") == F.col("wanted"), F.lit(True)) | F.lit(shift == 0)).alias("known")), "kth-scores")
        done.append(found.where("known"))
        open_ = found.where("not known")
        if shift == 0 or open_.isEmpty():
            break
        shift = max(0, shift - BITS)
    limits = done[0]
    for more in done[1:]:
        limits = limits.unionByName(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    pairs = blocks(limits).applyInArrow(_reaching(k), "query_id long, vec_id long, score long")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 100) -> DataFrame:
    """The ten best matches among all embeddings for those whose id ``every`` divides."""
    vectors = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), fixed_point("embedding").alias("vector"))
    return top_scores(vectors.where(F.col("id") % every == 0), vectors)
