"""A training corpus from raw documents, in five stages.

Every stage takes ``(spark, docs, sf_dir)``, the documents that the stage
before it kept and the folder of the input tables, and returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planwatch.llm.decontamination import drop_contaminated
from planwatch.llm.line_dedup import drop_repeated_lines
from planwatch.llm.mixing import mix_sources
from planwatch.llm.near_dedup import drop_near_duplicates
from planwatch.llm.quality import clean_documents
from planwatch.llm.tables import store


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that are no prose, and documents that fail the quality rules."""
    return clean_documents(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps a line that several documents share only in the first of them."""
    return drop_repeated_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with how often each is read in a column ``copies``."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("near-duplicate removal", near_copies),
    ("benchmark decontamination", benchmark_leaks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder, each result stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
