"""Ready-made corpus jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.llm.decontamination import find_benchmark_passages
from coinlake.llm.exact_dedup import mark_exact_copies
from coinlake.llm.hard_negatives import mine_hard_negatives
from coinlake.llm.html_text import extract_main_text
from coinlake.llm.language import fold, identify_language, train_language_model
from coinlake.llm.lexical_search import rank_documents
from coinlake.llm.lm_scoring import score_texts, train_text_model
from coinlake.llm.near_duplicates import mark_near_duplicates
from coinlake.llm.packing import pack_sequences
from coinlake.llm.substring_dedup import remove_repeated_passages
from coinlake.llm.suffix_dedup import remove_repeated_strings
from coinlake.llm.toxicity import score_toxicity, train_toxicity_model
from coinlake.llm.urls import ALLOW, BLOCK, count_words, judge_urls

#: Which parts of the web to take, as (verdict, domain and start of the path).
URL_RULES = ((ALLOW, "org/"), (BLOCK, "example.org/es/"), (BLOCK, "example.org/en/1"), (ALLOW, "com/fr/"), (BLOCK, "com/de/"))


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_benchmark_passages(table(spark, data_dir, "documents", "doc_id", "text"), table(spark, data_dir, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another, and which of each group stays."""
    marked = mark_exact_copies(table(spark, data_dir, "documents", "doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    cut = remove_repeated_passages(table(spark, data_dir, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    cut = remove_repeated_strings(table(spark, data_dir, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = pack_sequences(table(spark, data_dir, "documents", "doc_id", "text"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of those that name one."""
    docs = table(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    labels = table(spark, data_dir, "labels", "doc_id", "toxic").where(~held_out)
    model = train_toxicity_model(docs, labels)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and how many documents it resembles."""
    marked = mark_near_duplicates(table(spark, data_dir, "documents", "doc_id", "text"))
    return marked.select("doc_id", "class_id", "n_links", "representative")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each page, by the rules or by the words of its address."""
    words = count_words(table(spark, data_dir, "pages", "url", "html"))
    pages = table(spark, data_dir, "pages", "page_id", "url")
    return judge_urls(pages, URL_RULES, words).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    texts = extract_main_text(table(spark, data_dir, "pages", "page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a language model finds each document, learned from six sevenths of them."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False))
    model, counts = train_text_model(docs.where(~held_out))
    scored = score_texts(docs, model, counts)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return rank_documents(table(spark, data_dir, "documents", "doc_id", "text"), table(spark, data_dir, "benchmark", "item_id", "text"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, near ones of its label, each with near ones of other labels.

    A seventh of all labels is moved on by one, so that clusters hold vectors of other labels.
    """
    vectors = table(spark, data_dir, "embeddings", "vec_id", "embedding", "label")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)
