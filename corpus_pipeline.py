"""Turn a table of raw documents into packed training sequences.

Each stage takes the documents that its predecessor kept, applies one operator of
``regstar.llm`` and returns what goes on.  Stages hand over stored tables, so a lost
executor costs only the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstar.llm import language, packing, phrases, simhash
from regstar.llm.staging import staged
from regstar.llm.tokens import tokenizer_path
from regstar.session import read_table

# A text less like every learned language than this is in none of them.  Texts in
# other scripts reach about 0.08 by chance, held-out texts of a few words at least 0.14.
MIN_LIKENESS = 0.1


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts that resemble no learned language."""
    return language.in_learned_language(docs, language.prototypes(docs), MIN_LIKENESS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that of smallest id."""
    return simhash.one_per_group(docs).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop what is empty then.

    Documents without such a passage keep their text as it is.
    """
    found = phrases.without_repeats(docs, whole=True).filter("n_removed = 0 or kept <> ''")
    length = F.when(F.col("n_removed") == 0, F.col("others.n_chars")).otherwise(F.length("kept").cast("long"))
    changed = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": length}
    return found.select(*(changed.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
