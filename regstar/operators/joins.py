"""Joins of many rows to lookup tables: size-checked broadcasts, and hot keys spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest size that a lookup side may have to be broadcast, in rows and in bytes of text.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 64 << 20


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str] | str,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join ``big`` to a lookup side, broadcasting it only when proven small.

    The lookup side's rows and bytes are measured first, which runs a job.
    Within both bounds it is broadcast, so ``big`` is not shuffled; beyond
    them, the join falls back to a shuffle join that adaptive execution may
    still re-plan or split on skew.
    """
    cells = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in small.columns]
    size = small.agg(F.count(F.lit(1)).alias("rows"), F.sum(sum(cells, F.lit(0))).alias("bytes")).first()
    is_small = size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes
    return big.join(F.broadcast(small) if is_small else small, on, how)


def spread_join(big: DataFrame, small: DataFrame, key: str, counted: DataFrame | None = None) -> DataFrame:
    """Left-join ``big`` to a lookup side of one row per ``key``, with hot keys spread over tasks.

    A key is hot if it alone fills more than half of an even share of a task.  Its rows
    are dealt over as many pieces as it fills such halves, and its one lookup row is
    copied to each.  There are fewer hot keys than twice the shuffle partitions, so they
    are broadcast whatever the size of the tables.  Keys are counted in ``counted``,
    where a table cheaper than ``big`` has about the same shares of keys.
    """
    parts = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (big if counted is None else counted).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    half = counts.agg(F.sum("_n") / (2 * parts)).scalar()
    hot = F.broadcast(counts.where(F.col("_n") > half).select(key, F.ceil(F.col("_n") / half).cast("int").alias("_pieces")))
    dealt = F.when(F.col("_pieces").isNotNull(), F.pmod(F.xxhash64(*big.columns), F.col("_pieces"))).otherwise(0)
    spread = big.join(hot, key, "left").withColumn("_piece", dealt.cast("int")).drop("_pieces")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1)).alias("_piece")
    copied = small.join(hot, key, "left").select(*small.columns, copies)
    return spread.join(copied, [key, "_piece"], "left").drop("_piece")
