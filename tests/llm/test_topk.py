"""Exact top-k search against a full comparison in plain integers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from regstar.llm import queries, topk


def clipped(x):
    return max(-(2**63) + 1, min(2**63 - 1, x))


def brute(rows, asks, k):
    kept = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    found = []
    for q, a in kept:
        if asks(q):
            scores = sorted((-clipped(sum(x * y for x, y in zip(a, b))), i) for i, b in kept if i != q and len(a) == len(b))
            found += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("leaf_rows", [4, 256])
def test_equal_to_brute_force(spark, monkeypatch, leaf_rows):
    for name, value in (("SHARD_ROWS", 100), ("QUERY_BLOCK", 7), ("LEAF_ROWS", leaf_rows), ("MAX_GROUPS", 3)):
        monkeypatch.setattr(topk, name, value)
    draw = np.random.default_rng(1)
    rows = [(i, draw.integers(-40, 40, 5).tolist()) for i in range(500)]
    rows += [(i, [7, 7, 7, 7, 7]) for i in range(500, 800)]  # many ties
    # Made-up odd rows: nulls, other lengths, numbers near the end of their range.
    rows += [(None, [1, 2, 3, 4, 5]), (900, None), (910, [1, None, 3, 4, 5]), (920, []), (930, [1, 2]), (940, [3, 4])]
    rows += [(1000, [2**62, -5, 1]), (1010, [2**62, 2**61, 9]), (1020, [-(2**40), 2**35, 1]), (1030, [2**33, 1, 2**30])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, vector array<long>, score int")
    got = topk.exact_top_k(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows, lambda i: i % 10 == 0, 10)


def test_ball_tree_covers_every_point_once():
    draw = np.random.default_rng(2)
    order, nodes = topk.ball_tree(np.arange(3000), draw.normal(size=(3000, 8)))
    assert sorted(order) == list(range(3000))
    leaves = sorted((a, b) for a, b, left in nodes.tolist() if not left)
    assert [a for a, _ in leaves] == [0, *(b for _, b in leaves[:-1])] and leaves[-1][1] == 3000


def test_whole_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    ints = [(r.vec_id, [int(np.floor(1024 * float(x))) for x in r.embedding]) for r in rows]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, small_dir).collect())) == brute(ints, lambda i: i % 100 == 0, 10)


def test_empty_table(spark):
    assert topk.exact_top_k(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True)).count() == 0


def test_scores_carried_from_shard_to_shard_rule_out_more():
    class Counting(topk.Best):
        compared = 0

        def _add(self, rows, scores, ids):
            Counting.compared += scores.size
            super()._add(rows, scores, ids)

    draw = np.random.default_rng(3)
    points = (draw.normal(size=(8_000, 4)) * 1_000).astype(np.int64)
    shards = []
    for part in np.array_split(np.arange(len(points)), 8):
        order, nodes = topk.ball_tree(part, points[part].astype(np.float64))
        shards.append(topk.Shard(part[order], points[part[order]], nodes))
    asked = np.arange(20)

    def compared(searches):
        Counting.compared, found = 0, []
        for visited in searches:
            best = Counting(asked, points[asked], 10)
            for shard in visited:
                best.visit(shard)
            found.append(best.scores)
        return Counting.compared, np.sort(np.concatenate(found, axis=1))[:, -10:]

    (together, one), (apart, other) = compared([shards]), compared([[s] for s in shards])
    assert together < 0.95 * apart and (one == other).all()
