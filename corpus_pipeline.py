"""Cleaning and mixing a corpus of documents, stage by stage.

Every stage takes the documents that the one before it kept, in the columns of
the stored table, and its decisions take effect: rejected documents and lines
are gone for the next stage. The last stage returns the mix itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.llm import decontamination, line_dedup, mixing, simhash, toxicity
from tweetscope.llm.texts import stored, with_own_columns


def _with_length(documents: DataFrame) -> DataFrame:
    """Correct ``n_chars`` after a stage that changes texts."""
    return documents.withColumn("n_chars", F.char_length("text").cast("bigint"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return toxicity.drop_toxic(docs, tables_dir)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines found in several documents stay only in the last of them."""
    return _with_length(with_own_columns(docs, line_dedup.drop_shared_lines))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return with_own_columns(docs, simhash.keep_one_of_each_group)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a passage of a benchmark item go."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return with_own_columns(docs, lambda own: decontamination.find_passages(own, benchmark).where("n_hit = 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, one row for each copy, cut where a source's target is reached."""
    return _with_length(mixing.mixed_texts(mixing.take_words(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read back."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
