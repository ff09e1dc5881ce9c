"""How texts are dealt over shards."""

from __future__ import annotations

from pyspark.sql import functions as F

from regstar.llm import shards


def test_many_small_rows_are_spread(spark):
    text = F.when(F.col("id") % 3 == 0, "").when(F.col("id") % 3 == 1, "short")
    rows = spark.range(30_000).select("id", F.col("id").alias("row"), text.alias("text"))
    sizes = [r["count"] for r in shards.dealt(rows, 1 << 20).groupBy("shard").count().collect()]
    assert sum(sizes) == 30_000 and max(sizes) < 5_000
