"""Merkle trees over a dataset: one digest for all rows, and a proof for each.

Rows are leaves.  Each group of rows has a tree of its own, and the roots of the
groups are the leaves of a last tree.  A change in any row changes the root, and a
row's proof (the digests beside its way up) shows that it belongs to a root without
any other row at hand.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstar.llm.positions import numbered
from regstar.llm.staging import staged
from regstar.operators.joins import lookup_join

# Nodes that share a parent.
FANOUT = 16


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def _field(value: Column | str) -> Column:
    """A value with its length before it, so that no two rows read alike; ``-`` if null."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*fields: Column | str) -> Column:
    """The SHA-256 of a row's fields, in hexadecimal digits."""
    return F.sha2(F.concat(*map(_field, fields)), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along a row's ``path``."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """The SHA-256 of all digests on a row's ``path``, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes of one level with the joined digests ``before`` and ``after`` them in their run.

    Every node computes its siblings' places and sends its digest there.  Sent
    digests and nodes meet in an equijoin on the place, so no key is ever hot.
    """
    place = F.col("place")
    first = place - place % FANOUT
    run = F.sequence(first, F.least(first + (FANOUT - 1), F.col("size") - 1))
    sent = nodes.select("tree", F.explode(F.filter(run, lambda p: p != place)).alias("to"), place.alias("from"), F.col("digest").alias("sent"))
    sent = sent.select("tree", F.col("to").alias("place"), F.struct("from", "sent").alias("sibling"))
    kept = [c for c in nodes.columns if c not in ("tree", "place")]
    met = nodes.join(sent, ["tree", "place"], "left").groupBy("tree", "place").agg(
        *(F.first(c).alias(c) for c in kept), F.sort_array(F.collect_list("sibling")).alias("siblings")
    )

    def joined(side: Column) -> Column:
        return F.unhex(F.array_join(F.transform(side, lambda s: F.hex(s["sent"])), ""))

    return met.select(
        "tree", "place", *kept,
        joined(F.filter("siblings", lambda s: s["from"] < place)).alias("before"),
        joined(F.filter("siblings", lambda s: s["from"] > place)).alias("after"),
    )


def _climbed(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels under the roots, and each tree's root with the ``level`` it stands on.

    ``nodes`` are leaves: ``tree``, ``place`` (from 0), ``size`` (leaves of the tree) and ``digest``.
    """
    levels: list[DataFrame] = []
    roots = []
    most = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        roots.append(nodes.filter("size = 1").select("tree", F.lit(len(levels)).alias("level"), "digest"))
        if most <= 1:
            return levels, staged(reduce(DataFrame.union, roots), "tree-roots")
        level = staged(_with_siblings(nodes.filter("size > 1")), "tree-level")
        levels.append(level)
        # The first node of each run speaks for all of it.
        nodes = level.filter(F.col("place") % FANOUT == 0).select(
            "tree", F.expr(f"place div {FANOUT}").alias("place"), F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"),
            F.unhex(F.sha2(F.concat(_hex(F.col("before")), _hex(F.col("digest")), _hex(F.col("after"))), 256)).alias("digest"),
        )
        most = -(-most // FANOUT)


def _proved(levels: list[DataFrame], roots: DataFrame, leaves: DataFrame, *kept: str) -> DataFrame:
    """Every leaf's ``leaf`` and ``path``, leaf first, with the columns ``kept`` of its tree's root.

    ``roots`` holds ``tree, level``, the root's own ``path`` and those columns.  Each
    level takes its parents' paths, so a long path is only put together for leaves.
    """
    found = leaves.filter("size = 1").join(roots.filter("level = 0"), "tree").select("leaf", "path", *kept)
    above = None
    for k in reversed(range(len(levels))):
        tops = roots.filter(F.col("level") == k + 1).select("tree", F.lit(0).cast("bigint").alias("parent"), "path", *kept)
        above = tops if above is None else above.unionByName(tops)
        step = F.array(F.struct(_hex(F.col("before")).alias("before"), _hex(F.col("after")).alias("after")))
        below = levels[k].withColumn("parent", F.expr(f"place div {FANOUT}")).join(above, ["tree", "parent"])
        below = below.withColumn("path", F.concat(step, "path"))
        if k == 0:
            return found.unionByName(below.select("leaf", "path", *kept))
        above = below.select("tree", F.col("place").alias("parent"), "path", *kept)
    return found


def manifest(
    rows: DataFrame, id_col: str, group_col: str, fields: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """The leaf, root and proof of every row.

    A row's leaf covers ``fields``.  Leaves of a group ascend by id; groups ascend
    too, null first.  Where several nodes remain, every sixteen in a row become one,
    so a group of one row has that leaf as its root.  Returns the id column, the
    columns ``carried`` (none of them named like a result), ``leaf``, ``subroot`` (of
    the group), ``root`` and ``path``: for each level from the leaf up, the digests
    ``before`` and ``after`` it in its run.  Other columns, whatever their names, play no part.

    Rows of equal id follow each other by their digest; equal rows each get a
    place.  Null ids come first in their group.  An empty table gives no rows.
    """
    given = rows.select(
        _field(group_col).alias("key"), F.col(group_col).alias("group"), F.col(id_col).alias("id"),
        F.unhex(leaf_digest(*fields)).alias("digest"), F.struct(F.lit(0), *carried).alias("carried"),
    )
    given = staged(given, "tree-leaves")
    placed = numbered(given, F.asc_nulls_first("group"), F.asc_nulls_first("id"), "digest", job="tree-order")
    groups = staged(placed.groupBy("key").agg(F.min("position").alias("tree"), F.count("*").alias("size")), "tree-groups")
    leaves = lookup_join(placed, groups, "key").select(
        "tree", (F.col("position") - F.col("tree")).alias("place"), "size", "digest", F.struct("id", "digest", "carried").alias("leaf")
    )
    levels, subroots = _climbed(leaves)
    ordered = numbered(subroots, "tree", job="tree-order").withColumnRenamed("tree", "group_tree")
    tops = ordered.select(
        F.lit(0).cast("bigint").alias("tree"), F.col("position").alias("place"), F.lit(subroots.count()).alias("size"), "digest",
        F.struct("group_tree", "level", F.col("digest").alias("subroot")).alias("leaf"),
    )
    top_levels, root = _climbed(tops)
    last = root.first()
    end = F.array().cast("array<struct<before:string,after:string>>").alias("path")
    roots = staged(_proved(top_levels, root.select("tree", "level", end), tops).select(F.col("leaf.group_tree").alias("tree"), "leaf.level", "leaf.subroot", "path"), "tree-tops")
    return _proved(levels, roots, leaves, "subroot").select(
        F.col("leaf.id").alias(id_col), *(F.col("leaf.carried")[c].alias(c) for c in carried), _hex(F.col("leaf.digest")).alias("leaf"),
        _hex(F.col("subroot")).alias("subroot"), F.lit(bytes(last["digest"]).hex() if last else None).alias("root"), "path",
    )
