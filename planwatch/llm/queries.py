"""The corpus operators with their standard parameters over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planwatch.llm.alignment import alignment_report
from planwatch.llm.decontamination import benchmark_passages
from planwatch.llm.language import learn_languages, predict_languages
from planwatch.llm.licences import licence_notices
from planwatch.llm.likelihood import score_texts
from planwatch.llm.line_dedup import line_report
from planwatch.llm.mixing import mix_report
from planwatch.llm.near_dedup import near_duplicates
from planwatch.llm.packing import pack_documents
from planwatch.llm.quality import quality_report
from planwatch.llm.token_counts import token_counts
from planwatch.llm.vector_codes import compress_vectors


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _held_out(folds: int) -> Column:
    """One fold of the documents, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 2


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_passages(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    return quality_report(_documents(spark, folder))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of them."""
    docs = _documents(spark, folder).withColumn("held_out", _held_out(4))
    found = predict_languages(docs, learn_languages(docs.where("NOT held_out")))
    return found.select("doc_id", _held_out(4).alias("held_out"), "lang_pred", "score")


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and its group of near copies."""
    return near_duplicates(_documents(spark, folder), shingle=4, max_distance=4)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its lines repeat an earlier document and a digest of the rest."""
    return line_report(_documents(spark, folder))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document, learnt from six sevenths of them."""
    return score_texts(_documents(spark, folder), ~_held_out(7))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of subword tokens in every document."""
    return token_counts(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mix_report(_documents(spark, folder))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licence_notices(_documents(spark, folder))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code of every embedding, and how far it is from the vector."""
    return compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment_report(_documents(spark, folder))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1,024 tokens."""
    return pack_documents(_documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
