"""Approximate nearest neighbours with a forest of sorted hash strings.

Every tree hashes each vector to a string of bits, one per random hyperplane,
and keeps the strings sorted, so that all vectors sharing a prefix with a query
lie side by side. A query finds its longest matches in all trees and then
shortens the prefix in all trees at once until it has enough candidates, whose
true distances decide.

Vectors are dealt at random over shards of a bounded size, each with a forest
of its own. Queries visit the shards in blocks, and their best from all shards
are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 32
TREES = 40
SHARD_ROWS = 10_000
BLOCK_QUERIES = 5_000
# Share of a shard that must turn up as candidates. Clustered vectors do well
# with a hundredth; vectors spread evenly in many dimensions need about this much.
CANDIDATE_SHARE = 0.5


def hash_strings(vectors: np.ndarray, trees: int) -> np.ndarray:
    """``(trees, rows)`` strings of ``BITS`` bits, the first hyperplane's bit in front."""
    planes = np.random.default_rng(7).standard_normal((vectors.shape[1], trees * BITS))
    sides = (vectors @ planes > 0).reshape(len(vectors), trees, BITS)
    return np.packbits(sides, axis=2).view(">u4")[:, :, 0].T.astype(np.uint64)


def search(vectors: np.ndarray, queries: np.ndarray, trees: int, wanted: int) -> list[np.ndarray]:
    """For each query, the positions of at least ``wanted`` of ``vectors``, or all if there are fewer."""
    strings = hash_strings(vectors, trees)
    order = np.argsort(strings, axis=1, kind="stable")
    strings = np.take_along_axis(strings, order, axis=1)
    asked = hash_strings(queries, trees)
    bounds = np.empty((BITS + 1, 2, trees, len(queries)), dtype=np.int64)
    for prefix in range(BITS + 1):
        first = asked >> np.uint64(BITS - prefix) << np.uint64(BITS - prefix)
        for tree in range(trees):
            bounds[prefix, 0, tree] = np.searchsorted(strings[tree], first[tree])
            bounds[prefix, 1, tree] = np.searchsorted(strings[tree], first[tree] + np.uint64(1 << (BITS - prefix)))
    sizes = (bounds[:, 1] - bounds[:, 0]).sum(axis=1)
    found = []
    for query in range(len(queries)):
        prefix = int(np.flatnonzero(sizes[:, query] >= min(wanted, len(vectors)))[-1])
        while True:
            met = np.zeros(len(vectors), dtype=bool)
            for tree, (low, high) in enumerate(bounds[prefix, :, :, query].T):
                met[order[tree, low:high]] = True
            if prefix == 0 or met.sum() >= wanted:
                break
            prefix -= 1
        found.append(np.flatnonzero(met))
    return found


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    trees: int = TREES,
    candidate_share: float = CANDIDATE_SHARE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``, by Euclidean distance.

    Both tables have ``id_col`` and ``vector_col``. Returns ``query_id``,
    ``rank`` from 1, ``id_col`` and ``score``, the distance in double
    precision; ties go to the smaller id. A query is no neighbour of its own
    id. Vectors that are null, all zero, or hold null or non-finite components
    take no part, and vectors of different lengths never meet. Other columns
    are ignored.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(finite & F.exists("vector", lambda x: x != 0)).withColumn("length", F.size("vector"))

    rows, asked = usable(vectors), usable(queries)
    shards = rows.count() // SHARD_ROWS + 1
    blocks = asked.count() // BLOCK_QUERIES + 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    part = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    dealt = rows.withColumn("shard", part(shards)).withColumn("block", every(blocks))
    visits = asked.withColumn("block", part(blocks)).withColumn("shard", every(shards))

    def search_shard(held: pa.Table, visiting: pa.Table) -> pa.Table:
        best: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if held.num_rows and visiting.num_rows:
            ids = held.column("id").to_numpy()
            table, wanted = (np.stack(t.column("vector").to_numpy()) for t in (held, visiting))
            least = max(int(candidate_share * len(table)), 100 * k)
            for query, vector, met in zip(visiting.column("id").to_pylist(), wanted, search(table, wanted, trees, least)):
                met = met[ids[met] != query]
                distance = np.sqrt(((table[met] - vector) ** 2).sum(axis=1))
                first = np.lexsort((ids[met], distance))[:k]
                best["query_id"] += [query] * len(first)
                best["id"] += ids[met[first]].tolist()
                best["score"] += distance[first].tolist()
        return pa.table({"query_id": pa.array(best["query_id"], pa.int64()), "id": pa.array(best["id"], pa.int64()), "score": pa.array(best["score"], pa.float64())})

    keys = ["length", "shard", "block"]
    found = dealt.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(search_shard, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
