"""From raw documents to packed training sequences, in stages that each write their result.

Documents have a ``doc_id`` and a ``text``; most have ``lang``, from which languages are learned.
Every stage but the last returns the columns of the documents it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.llm.decontamination import find_benchmark_passages
from coinlake.llm.exact_dedup import mark_exact_copies
from coinlake.llm.frames import stored
from coinlake.llm.language import UNKNOWN, identify_language, train_language_model
from coinlake.llm.near_duplicates import mark_near_duplicates
from coinlake.llm.packing import pack_sequences


def narrow(docs: DataFrame) -> DataFrame:
    """The id and text of each document; its other columns become one, so that no stage's own columns clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("here"), *others).alias("others"))


def widened(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``narrow`` with the columns of ``docs`` again."""
    return found.select(*[F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`").alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language: null texts and those without a letter."""
    found = identify_language(narrow(docs), train_language_model(docs))
    return widened(found.where(F.col("lang_pred") != UNKNOWN), docs)


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest id."""
    return widened(mark_exact_copies(narrow(docs)).where("kept"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that resemble each other, keep the one with the smallest id."""
    return widened(mark_near_duplicates(narrow(docs)).where("representative"), docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts; documents with nothing else go.

    What the search finds is stored before documents are chosen by it: Spark would otherwise
    search each text once to choose and once more to cut. A column ``n_chars`` follows the text.
    """
    found = find_benchmark_passages(narrow(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    others = F.col("others")
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_hit") > 0, F.length("clean_text")).otherwise(F.col("others.n_chars"))
        others = others.withField("n_chars", length.cast(docs.schema["n_chars"].dataType))
    searched = stored(found.select("doc_id", F.col("clean_text").alias("text"), others.alias("others"), "n_words", "n_hit"), "benchmark_search")
    return widened(searched.where("n_hit = 0 or n_hit < n_words"), docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", keep_one_of_each_text),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
