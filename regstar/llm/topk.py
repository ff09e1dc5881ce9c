"""Exact search for the highest inner products, with a ball tree per shard."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARD_ROWS = 8_192
QUERY_BLOCK = 1_024
LEAF_ROWS = 256
# Shards are searched in at most so many groups; queries visit every group.
MAX_GROUPS = 1_000
NO_ID = np.iinfo(np.int64).max


def ball_tree(ids: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order ``points`` so that every node of a ball tree is a slice of them.

    Returns the order, and each node's ``start, end, left child`` (0 for a leaf,
    the right child follows the left), in which parents come first.  A node is
    cut at the median along the line between two points far apart.
    """
    order, nodes = np.arange(len(ids)), [[0, len(ids), 0]]
    for node in nodes:
        start, end, _ = node
        if end - start <= LEAF_ROWS:
            continue
        own = points[order[start:end]]
        far = own[np.argmax(((own - own[0]) ** 2).sum(axis=1))]
        across = own @ (own[np.argmax(((own - far) ** 2).sum(axis=1))] - far)
        # Equal points fall into id order, so that ties are met early.
        order[start:end] = order[start:end][np.lexsort((ids[order[start:end]], across))]
        node[2] = len(nodes)
        middle = (start + end) // 2
        nodes += [[start, middle, 0], [middle, end, 0]]
    return order, np.array(nodes, dtype=np.int64)


class Shard:
    """A ball tree over one shard's integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray):
        self.ids, self.vectors, self.nodes = ids, vectors, nodes
        self.points = vectors.astype(np.float64)
        slices = [slice(a, b) for a, b, _ in nodes.tolist()]
        self.centres = np.array([self.points[s].mean(axis=0) for s in slices])
        self.radii = np.array([((self.points[s] - c) ** 2).sum(axis=1).max() ** 0.5 for s, c in zip(slices, self.centres)])
        self.least_ids = np.array([ids[s].min() for s in slices])
        self.largest = int(np.abs(self.points).max(initial=0))


class Best:
    """The highest scores so far of a block of queries, shared by all shards it visits."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.points = vectors.astype(np.float64)
        self.lengths = np.sqrt((self.points**2).sum(axis=1))
        self.largest = int(np.abs(self.points).max(initial=0))
        self.scores = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.found = np.full((len(ids), k), NO_ID)

    def visit(self, shard: Shard) -> None:
        """Search one shard: highest upper bounds first, whole balls left out
        for the queries whose k-th score they can't reach."""
        reach = self.points @ shard.centres.T + np.outer(self.lengths, shard.radii)
        # Rounding of the bounds mustn't hide a score.
        reach = np.clip(np.floor(reach + 1e-6 + 1e-9 * np.abs(reach)), -(2.0**63), 2.0**63)
        # Below 2**53, sums of products are exact in floating point.
        exact = self.largest * shard.largest * max(1, self.points.shape[1]) < 1 << 53
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            kth, kth_id = self.scores[:, -1], self.found[:, -1]
            hopeful = (reach[:, node] > kth) | ((reach[:, node] == kth) & (shard.least_ids[node] < kth_id))
            hopeful = np.flatnonzero(hopeful | (kth_id == NO_ID))
            start, end, left = shard.nodes[node].tolist()
            if not len(hopeful):
                continue
            if left:
                open_nodes += sorted((left, left + 1), key=lambda n: reach[hopeful, n].sum())
                continue
            if exact:
                scores = (self.points[hopeful] @ shard.points[start:end].T).astype(np.int64)
            else:
                products = self.vectors[hopeful].astype(object) @ shard.vectors[start:end].astype(object).T
                scores = np.clip(products, -(1 << 63) + 1, (1 << 63) - 1).astype(np.int64)
            self._add(hopeful, scores, shard.ids[start:end])

    def _add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        kth, kth_id = self.scores[rows, -1][:, None], self.found[rows, -1][:, None]
        better = (scores > kth) | ((scores == kth) & (ids < kth_id)) | (kth_id == NO_ID)
        row, column = np.nonzero(better & (ids != self.ids[rows][:, None]))
        changed = np.unique(row)
        # The changed queries' old and new scores in one list, best first.
        row = np.concatenate([row, np.repeat(changed, self.k)])
        score = np.concatenate([scores[row[: len(column)], column], self.scores[rows[changed]].ravel()])
        vec = np.concatenate([ids[column], self.found[rows[changed]].ravel()])
        order = np.lexsort((vec, ~score, row))
        starts = np.searchsorted(row[order], changed)
        top = order[starts[:, None] + np.arange(self.k)]
        self.scores[rows[changed]], self.found[rows[changed]] = score[top], vec[top]


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vector_col`` holds arrays of long, ``id_col`` unique longs.  ``is_query``
    picks the queries; every vector is a candidate for each of them but itself.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id.  Rows
    with a null id, vector or component take no part, and only vectors of equal
    length are compared.  Scores beyond the range of a long count
    as its end.

    Vectors are dealt over shards by a hash of their id, so equal vectors spread
    evenly.  Blocks of queries visit the shards of a group one after another and
    take their k-th scores along, which rule out more of each next tree.
    """
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("dims"), is_query.alias("asks")
    ).filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = 1 + n // SHARD_ROWS, 1 + asking // QUERY_BLOCK
    # As many groups as shards in each, so that both tasks and shared scores grow with the table.
    groups = min(math.isqrt(shards), MAX_GROUPS)

    def matrix(column: pd.Series) -> np.ndarray:
        return np.stack(column.to_list()).astype(np.int64)

    def planted(part: pd.DataFrame) -> pd.DataFrame:
        ids, found = part["id"].to_numpy(), matrix(part["vector"])
        order, nodes = ball_tree(ids, found.astype(np.float64))
        packed = (x.tobytes() for x in (ids[order], found[order], nodes))
        return pd.DataFrame([[part["dims"].iloc[0], part["shard"].iloc[0] % groups, *packed]])

    def blocked(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[part["dims"].iloc[0], part["block"].iloc[0], part["id"].to_numpy().tobytes(), matrix(part["vector"]).tobytes()]])

    deal = F.xxhash64("id")
    trees = rows.drop("asks").withColumn("shard", F.pmod(deal, F.lit(shards))).groupBy("dims", "shard").applyInPandas(
        planted, "dims int, shards int, ids binary, vectors binary, nodes binary"
    )
    asked = rows.filter("asks").drop("asks").withColumn("block", F.pmod(deal, F.lit(blocks))).groupBy("dims", "block").applyInPandas(
        blocked, "dims int, block int, asking binary, queries binary"
    ).withColumn("shards", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, best = None, None
        for batch in batches:
            for dims, group, block, asking, queries, ids, found, nodes in zip(*batch.columns):
                key = dims.as_py(), group.as_py(), block.as_py()
                if key != now:
                    if best:
                        yield listed(best)
                    own = np.frombuffer(asking.as_buffer(), dtype=np.int64)
                    now, best = key, Best(own, np.frombuffer(queries.as_buffer(), dtype=np.int64).reshape(len(own), -1), k)
                there = np.frombuffer(ids.as_buffer(), dtype=np.int64)
                best.visit(Shard(
                    there, np.frombuffer(found.as_buffer(), dtype=np.int64).reshape(len(there), -1),
                    np.frombuffer(nodes.as_buffer(), dtype=np.int64).reshape(-1, 3),
                ))
        if best:
            yield listed(best)

    def listed(best: Best) -> pa.RecordBatch:
        real = best.found.ravel() != NO_ID
        columns = np.repeat(best.ids, k), best.found.ravel(), best.scores.ravel()
        return pa.RecordBatch.from_arrays([pa.array(c[real]) for c in columns], ["query_id", "vec_id", "score"])

    found = asked.join(trees, ["dims", "shards"]).select(
        "dims", "shards", "block", "asking", "queries", "ids", "vectors", "nodes"
    ).mapInArrow(searched, "query_id bigint, vec_id bigint, score bigint")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
