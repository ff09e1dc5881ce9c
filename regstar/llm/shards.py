"""Deal documents over shards in which similar texts mostly meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstar.llm.staging import staged
from regstar.operators.joins import lookup_join

# What a row takes besides its text, in bytes.
ROW_BYTES = 1_000


def dealt(rows: DataFrame, shard_bytes: int) -> DataFrame:
    """Deal rows of ``id, row, text`` and any other columns over shards of about
    ``shard_bytes``: texts that share a sentence mostly share a shard.

    A text goes by the smallest hash of its sentences.  Where more text than a
    shard should hold goes by the same one, it is spread over several shards.
    Every row counts ``ROW_BYTES`` besides its text, so many null, empty or short
    texts are spread as well.
    """
    columns = rows.columns
    sentences = F.transform(F.array_remove(F.split(F.col("text").cast("string"), "[.]"), ""), lambda s: F.xxhash64(s))
    rows = rows.withColumn("sentence", F.coalesce(F.array_min(sentences), F.lit(0)))
    sizes = rows.groupBy("sentence").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    large = sizes.filter(F.col("size") > shard_bytes // 2).select("sentence", F.ceil(F.col("size") / (shard_bytes // 2)).alias("pieces"))
    piece = F.pmod(F.xxhash64("id", "row"), F.coalesce("pieces", F.lit(1)))
    return lookup_join(rows, staged(large, "large-shards"), "sentence", "left").select(
        *columns, F.pmod(F.xxhash64("sentence", piece), F.lit(1 + total // shard_bytes)).cast("int").alias("shard")
    )
