"""Nearest neighbours by cosine, through binary codes indexed in several parts.

Vectors are scaled to length one and turned by a rotation learned on a sample so
that their signs keep as much of the vector as possible (iterative quantization,
Gong and Lazebnik). The signs are the code. Codes are split into substrings of
eight bits, and each shard of the table has one index per substring. If two codes
differ in at most r bits, some substring differs in at most r / parts of them, so
looking up all values that near finds every code within r bits. What is found is
checked for its full distance and ranked by cosine on the original vectors.

The radius is learned too: the sample's true neighbours within it make up the
wanted share. Where neighbours are hardly nearer than other vectors it is wide,
and much of a shard is looked at. A shard with fewer vectors in the radius than
asked for ranks all it has, so no query is left short.

Vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part, as query or as neighbour. Equal vectors are
ranked by id. Repeated rows count once, and of different vectors with one id the
nearest counts. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Vectors that rotation and radius are learned on.
SAMPLE = 4_000
#: Queries that visit a shard together.
QUERY_BLOCK = 50_000
#: Vectors of a shard.
SHARD = 100_000

POPCOUNT = np.bitwise_count(np.arange(256, dtype=np.uint8))
#: For each number of bits, the byte masks with at most that many set.
MASKS = [np.flatnonzero(POPCOUNT <= n) for n in range(9)]


def learn_rotation(x: np.ndarray, steps: int = 30, seed: int = 0) -> np.ndarray:
    """The rotation whose signs lie closest to the rotated vectors, one bit per dimension."""
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(x.shape[1], x.shape[1])))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(x @ rotation >= 0, 1.0, -1.0).T @ x)
        rotation = (left @ right).T
    return rotation


def codes_of(x: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """One row of bytes per vector; missing bits of the last byte are zero."""
    return np.packbits(x @ rotation >= 0, axis=1)


def learn_radius(x: np.ndarray, codes: np.ndarray, k: int, share: float) -> int:
    """The code distance within which `share` of the sample's true k nearest neighbours lie."""
    far = []
    for at in range(0, min(len(x), 500), 100):
        cosine = x[at:at + 100] @ x.T
        cosine[np.arange(len(cosine)), at + np.arange(len(cosine))] = -2
        near = np.argsort(-cosine, axis=1)[:, :k]
        far.append(POPCOUNT[codes[at:at + 100, None] ^ codes[near]].sum(2).ravel())
    return int(np.quantile(np.concatenate(far), share, method="higher")) if far else 0


class SubstringIndex:
    """Where each value of each byte of the codes occurs."""

    def __init__(self, codes: np.ndarray):
        self.bytes = np.ascontiguousarray(codes.T)
        # Rows by byte and value: those of byte b and value v are the next `counts[256 * b + v]` from `starts[256 * b + v]`.
        self.order = np.argsort(self.bytes, axis=1, kind="stable").ravel()
        self.counts = np.concatenate([np.bincount(b, minlength=256) for b in self.bytes])
        self.starts = np.cumsum(self.counts) - self.counts

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from `code` in at most `radius` bits."""
        values = MASKS[min(8, radius // len(code))] ^ code[:, None]
        places = (values + 256 * np.arange(len(code))[:, None]).ravel()
        n = self.counts[places]
        # The rows of all these places in one go: `starts` and the positions after it, as far as `n`.
        at = np.repeat(self.starts[places] - np.cumsum(n) + n, n) + np.arange(n.sum())
        seen = np.zeros(self.bytes.shape[1], dtype=bool)
        seen[self.order[at]] = True
        found = np.flatnonzero(seen)
        return found[np.bitwise_count(self.bytes.take(found, axis=1) ^ code[:, None]).sum(0) <= radius]


def largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Where the `k` largest scores are, largest first and equal ones in their order."""
    if len(scores) <= k:
        return np.argsort(-scores, kind="stable")
    # Only what reaches the k-th score is sorted; the comparison leaves NaN in, which is sorted last.
    near = np.flatnonzero(~(-scores > np.partition(-scores, k - 1)[k - 1]))
    return near[np.argsort(-scores[near], kind="stable")[:k]]


def usable(vector: str) -> Column:
    """Whether a vector can be compared: filled, finite and not zero."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, share: float = 0.97) -> DataFrame:
    """The `k` nearest other vectors of each vector chosen by `is_query`.

    `vectors` has `vec_id` and `embedding`. Returns `query_id`, `rank` (from 1),
    `vec_id` and `score` (cosine in double precision), nearest first.
    """
    spark = vectors.sparkSession
    table = vectors.filter(usable("embedding")).select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("v"), is_query.alias("query"))
    schema = "query_id long, vec_id long, score double"
    by_width = table.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if by_width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, n = by_width
    table = table.filter(F.size("v") == width)
    sample = table.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("v").toPandas()["v"]
    x = np.stack(sample.to_numpy()).astype(np.float64)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    rotation = learn_rotation(x)
    radius = learn_radius(x, codes_of(x, rotation), k, share)

    n_shards = max(1, -(-n // SHARD), min(n // 1000, spark.sparkContext.defaultParallelism))
    n_blocks = max(1, -(-table.filter("query").count() // QUERY_BLOCK))
    # A block of queries meets a shard of the table in one task. Every pair of them does, once.
    shards = table.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)))
    asked = table.filter("query").withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_blocks)))
    left = asked.select("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long"))).alias("shard"), "vec_id", "v")
    right = shards.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"), "shard", "vec_id", "v")

    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(queries) and len(members):
            members = members.sort_by("vec_id")
            q, m = (np.stack([np.asarray(v, dtype=np.float64) for v in t["v"].to_numpy()]) for t in (queries, members))
            ids, lengths = members["vec_id"].to_numpy(), np.sqrt((m * m).sum(1))
            index = SubstringIndex(codes_of(m / lengths[:, None], rotation))
            most = int(np.unique(ids, return_counts=True)[1].max())  # rows with one id
            for query_id, v, code in zip(queries["vec_id"].to_numpy(), q, codes_of(q, rotation), strict=True):
                near = index.within(code, radius)
                near = near[ids[near] != query_id]
                if len(near) < k * most:
                    near = np.flatnonzero(ids != query_id)
                score = (m.take(near, axis=0) * v).sum(1) / (lengths[near] * np.sqrt((v * v).sum()))
                best = largest(score, k * most)
                out[0].append(np.full(len(best), query_id))
                out[1].append(ids[near[best]])
                out[2].append(score[best])
        columns = [np.concatenate(c) if c else [] for c in out]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInArrow(search, schema)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
