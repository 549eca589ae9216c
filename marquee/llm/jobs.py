"""One job for each operator, over the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import (
    embedding_dedup,
    fingerprints,
    jaccard_join,
    line_dedup,
    ngram_lm,
    piece_codec,
    quality_crf,
    ranked_search,
    source_mix,
    substring_dedup,
    token_counts,
    url_filter,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return url_filter.page_verdicts(table(spark, data_dir, "pages"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are nearly the same."""
    return jaccard_join.link_texts(table(spark, data_dir, "documents"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document."""
    return quality_crf.held_out_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from every document for a mix with set source weights."""
    return source_mix.mix_report(table(spark, data_dir, "documents"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, and measure how far an edit moves it."""
    return fingerprints.edit_report(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut byte strings out of documents that occur earlier in the corpus."""
    return substring_dedup.removal_report(table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the SentencePiece model."""
    return piece_codec.token_digests(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the corpus."""
    return ngram_lm.held_out_scores(table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that point nearly the same way."""
    return embedding_dedup.link_embeddings(table(spark, data_dir, "embeddings"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of lines that occur earlier in the corpus."""
    return line_dedup.drop_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and whether it fits into one sequence."""
    return token_counts.count_report(table(spark, data_dir, "documents"))
