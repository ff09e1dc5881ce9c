"""Read delimited text files whose quoted fields may span lines, many tasks to a file.

Spark cuts a large text file into chunks at line ends, but a line end inside quotes
doesn't end a record.  Whether a line starts inside quotes depends on all lines
before it.  So each line is first read for both cases, which takes no knowledge of
its neighbours, and the cases are then chained: line by line within a chunk, and
chunk by chunk within a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regstar.functions.csvline import decode_cp1257
from regstar.operators.joins import lookup_join

# A line that, read from the start of a field, ends within quotes.
_LEFT_OPEN = '^(?:(?:"(?:[^"]++|"")*+"[^{sep}]*+|(?!")[^{sep}]*+){sep})*+"(?:[^"]++|"")*+\\z'


def _chained(steps: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add ``after_out`` and ``after_in``: whether the text before each step ends within
    quotes, for a group that starts outside and inside them.

    Steps have the columns ``out`` and ``in``: 1 if they end within quotes when entered
    outside and inside them.  A step that ends alike either way settles the state, and
    one that swaps both flips it, so a state is the last settled one with the flips since.
    """
    ordered = Window.partitionBy(*group).orderBy(order)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    flips = F.sum(F.when(F.col("out") > F.col("in"), 1).otherwise(0))
    counted = steps.withColumns({
        "_flips": flips.over(ordered.rowsBetween(Window.unboundedPreceding, 0)), "_flipped": F.coalesce(flips.over(before), F.lit(0)),
    })
    # Settled states are kept as if no flip had come before them.
    settled = F.when(F.col("out") == F.col("in"), (F.col("out") + F.col("_flips")) % 2)
    found = counted.withColumn("_settled", settled).withColumn("_settled", F.last("_settled", ignorenulls=True).over(before))
    return found.withColumns({
        name: (F.coalesce("_settled", F.lit(start)) + F.col("_flipped")) % 2 for name, start in (("after_out", 0), ("after_in", 1))
    }).drop("_flips", "_flipped", "_settled")


def _lines(spark: SparkSession, path: str, sep: str, encoding: str) -> DataFrame:
    text = spark.read.option("lineSep", "\n").text(path)
    name = F.col("source_file") if "source_file" in text.columns else F.col("_metadata.file_name")
    one_byte = encoding.lower() in ("windows-1257", "cp1257")
    value = F.col("value").cast("binary")
    line = decode_cp1257(value) if one_byte else F.decode(value, encoding)
    lines = text.select(
        name.alias("file_name"), F.col("_metadata.file_block_start").alias("chunk"), F.monotonically_increasing_id().alias("at"), line.alias("line")
    )

    def ends_open(text: Column) -> Column:
        return text.rlike(_LEFT_OPEN.format(sep=sep)).cast("int")

    return lines.withColumns({"out": ends_open(F.col("line")), "in": ends_open(F.concat(F.lit('"'), "line"))})


def read_records(spark: SparkSession, path: str, store: str, sep: str = ";", encoding: str = "windows-1257") -> DataFrame:
    """Every record of the files under ``path`` as text: ``file_name, line_no, line``.

    A record ends only at a line feed outside quotes; a carriage return before that is
    dropped.  ``line_no`` counts records from 1, the header.  Fields keep their quotes; split
    them with :func:`regstar.functions.csvline.split_fields`.  In a folder partitioned by
    ``source_file``, that is the file's name.  Lines are kept under ``store``, a new folder,
    so that every step sees the same chunks.
    """
    chunk = ["file_name", "chunk"]
    so_far = Window.partitionBy(*chunk).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # Chaining sorts every line, so it runs once, for both ways to enter a chunk.
    _chained(_lines(spark, path, sep, encoding), chunk, "at").withColumns({
        f"records_{way}": F.count_if(F.col(f"after_{way}") == 0).over(so_far) for way in ("out", "in")
    }).write.parquet(f"{store}/lines")
    lines = spark.read.parquet(f"{store}/lines")

    def at_end(way: str) -> Column:
        return F.max_by(F.when(F.col(f"after_{way}") == 0, F.col("out")).otherwise(F.col("in")), "at").alias(way)

    chunks = lines.groupBy(*chunk).agg(at_end("out"), at_end("in"), F.max("records_out").alias("records_out"), F.max("records_in").alias("records_in"))
    entered = _chained(chunks, ["file_name"], "chunk").select(
        *chunk, F.col("after_out").alias("entered"),
        F.when(F.col("after_out") == 0, F.col("records_out")).otherwise(F.col("records_in")).alias("records"),
    )
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    entered.select(*chunk, "entered", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("records_before")).write.parquet(f"{store}/chunks")
    known = lookup_join(lines, spark.read.parquet(f"{store}/chunks"), chunk)
    # Lines at the head of a chunk that go on with a record get the number of the last one before.
    number = F.col("records_before") + F.when(F.col("entered") == 0, F.col("records_out")).otherwise(F.col("records_in"))
    pieces = F.array_sort(F.collect_list(F.struct("chunk", "at", "line")))
    return known.select("file_name", "chunk", "at", "line", number.alias("line_no")).groupBy("file_name", "line_no").agg(
        F.regexp_replace(F.array_join(pieces["line"], "\n"), "\r\\z", "").alias("line")
    )
