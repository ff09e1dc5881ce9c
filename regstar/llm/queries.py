"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each function takes the session and the folder, applies one operator to the
whole of its table and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstar.llm import language, licenses, packing, phrases, pieces, simhash, suffixes, topk
from regstar.llm.tokens import tokenizer_path
from regstar.session import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language as its text alone tells it.

    A quarter of the documents, ``held_out``, teaches nothing, so the share of
    right answers there is the accuracy to expect.
    """
    docs = read_table(spark, data_dir, "documents")
    kept_apart = language.held_out()
    learned = language.prototypes(docs.filter(~kept_apart))
    return language.predict_languages(docs, learned).select("doc_id", kept_apart.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of 2,048 tokens."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others.

    Components are scaled by 1,024 and rounded down, so scores are whole numbers.
    Vectors that are null or hold a null, infinite or undefined component are left out.
    """
    vectors = read_table(spark, data_dir, "embeddings").withColumn("embedding", F.col("embedding").cast("array<double>"))
    whole = vectors.filter(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    scaled = whole.select("vec_id", F.transform("embedding", lambda x: F.floor(x * 1024)).alias("vector"))
    return topk.exact_top_k(scaled, F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier documents already hold, in runs of 20 words."""
    return phrases.without_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether these give its text back."""
    docs, model = read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model")
    return pieces.encode(docs, model).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "same_text")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in strings of 400 bytes that occur twice or more."""
    return suffixes.without_repeated_strings(read_table(spark, data_dir, "documents")).drop("kept")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which license notices each document holds, and where their set phrases stand."""
    found = licenses.find_notices(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
        F.array_join("phrases", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
