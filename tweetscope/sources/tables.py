"""Schemas and readers of the stored tables.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``: ``geotweets`` (typed messages), ``tweet_lines`` (raw
delivered TSV lines), ``query_texts`` (texts to classify) and ``stop_words``.
Readers select only the columns a job needs so Parquet scans stay narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 13 message fields in the order of a delivered TSV line.
TWEET_FIELDS = [
    ("utc_time", LongType()),
    ("country_name", StringType()),
    ("country_code", StringType()),
    ("place_type", StringType()),
    ("place_name", StringType()),
    ("language", StringType()),
    ("username", StringType()),
    ("user_screen_name", StringType()),
    ("timezone_offset", IntegerType()),
    ("number_of_friends", IntegerType()),
    ("tweet_text", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
]
TWEET_COLUMNS = [name for name, _ in TWEET_FIELDS]
TWEET_SCHEMA = StructType([StructField(n, t, True) for n, t in TWEET_FIELDS])

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("line", StringType(), True),
    ]
)
QUERY_SCHEMA = StructType(
    [
        StructField("query_id", LongType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("text", StringType(), True),
    ]
)
STOP_WORD_SCHEMA = StructType([StructField("word", StringType(), True)])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed 13-column message table, columns in delivery order."""
    return read_table(spark, tables_dir, "geotweets").select(*TWEET_COLUMNS)


def read_tweet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweet_lines").select("file_name", "line_no", "line")


def read_query_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "query_texts").select("query_id", "line_no", "text")


def read_stop_word_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words").select("word")


def distinct_stop_words(stop_words: DataFrame) -> DataFrame:
    """One row per distinct entry, kept verbatim (no trimming or case folding)."""
    return stop_words.select("word").where(F.col("word").isNotNull()).distinct()


def read_stop_words_text(spark: SparkSession, path: str) -> DataFrame:
    """Stop words from a text file, one verbatim entry per line."""
    return spark.read.text(path, wholetext=False).select(F.col("value").alias("word"))


def read_query_text_file(spark: SparkSession, path: str, query_id: int = 0) -> DataFrame:
    """A plain text file as one query: every line belongs to ``query_id``.

    Line numbers are not needed to classify (lines are pooled), so the text
    is read in parallel without ordering.
    """
    return spark.read.text(path).select(
        F.lit(query_id).cast("long").alias("query_id"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("text"),
    )


def register_tweets(tweets: DataFrame, name: str = "tweets") -> str:
    """Expose the typed table to SQL under ``name`` and return the name."""
    tweets.createOrReplaceTempView(name)
    return name
