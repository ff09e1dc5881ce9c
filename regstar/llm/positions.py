"""Number the rows of a table in order, without a window over all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regstar.llm.staging import staged

# Rows that one task sorts, until there are so many ranges that these grow instead.
ROWS_PER_PART = 50_000
MAX_PARTS = 4_096
# ``monotonically_increasing_id`` keeps the place within a partition in its lower bits.
PLACE_BITS = 33


def numbered(rows: DataFrame, *order: Column | str, job: str = "numbered") -> DataFrame:
    """Add ``position``: each row's place, from 0, in the whole table's ``order``.

    Rows are cut into ranges of that order, so a value that very many rows share is
    spread over several tasks if ``order`` tells these rows apart.  ``rows`` is read
    more than once and should be a stored table.
    """
    parts = max(1, min(MAX_PARTS, -(-rows.count() // ROWS_PER_PART)))
    ranged = staged(
        rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), job
    )
    part = F.shiftright("_at", PLACE_BITS).alias("_part")
    sizes = ranged.groupBy(part).agg(F.count("*").alias("n"))
    # One row for each range, so this window and the broadcast stay small.
    before = F.coalesce(F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("_part", before.alias("_before")))
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << PLACE_BITS) - 1)
    return ranged.withColumn("_part", part).join(starts, "_part").select(*rows.columns, place.alias("position"))
