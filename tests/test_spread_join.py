"""Hot keys are spread over tasks, and every row keeps its one match."""

from __future__ import annotations

from pyspark.sql import functions as F

from regstar.operators.joins import spread_join


def test_every_row_meets_its_one_lookup_row(spark):
    big = spark.range(2_000).select(
        "id", F.when(F.col("id") < 900, "hot").when(F.col("id") < 910, None).otherwise(F.concat(F.lit("k"), F.col("id") % 300)).alias("key")
    )
    small = big.where("key is not null and key <> 'k7'").select("key", F.upper("key").alias("name")).distinct()
    found = spread_join(big, small, "key").collect()
    assert sorted(r.id for r in found) == list(range(2_000))
    assert all(r.name == (None if r.key in (None, "k7") else r.key.upper()) for r in found)


def test_no_task_gets_most_of_a_hot_key(spark):
    big = spark.range(40_000).select("id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), "id")).alias("key"))
    small = big.select("key").distinct().withColumn("name", F.lit("x"))
    before = {c: spark.conf.get(c) for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    for c, value in zip(before, ("-1", "false")):
        spark.conf.set(c, value)
    try:
        joined = spread_join(big, small, "key").groupBy(F.spark_partition_id().alias("task"))
        sizes = sorted(r["count"] for r in joined.count().collect())
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)
    assert len(sizes) == 8 and sizes[-1] <= 3 * sizes[4]
