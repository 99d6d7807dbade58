"""Whole-table statistics of the message table.

Every statistic of one report is one ``agg`` so the table is scanned once;
Catalyst plans the distinct counts together (an ``Expand`` feeding partial
aggregates), so each executor ships only its distinct values, never rows.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.functions.sql_text import tokens_sql, utf16_length_sql
from tweetscope.functions.text import tokens, utf16_length
from tweetscope.operators.dedupe import row_digest
from tweetscope.sources.tables import register_tweets

PROFILE_COLUMNS = [
    "tweet_count",
    "user_count",
    "country_count",
    "place_count",
    "language_count",
    "min_latitude",
    "min_longitude",
    "max_latitude",
    "max_longitude",
    "avg_chars",
    "avg_words",
]

# Sketch size of the approximate distinct counts: 2**14 buckets keep small
# counts exact and the standard error below 1% beyond.
HLL_LG_K = 14


def approx_distinct(c: Column | str) -> Column:
    """Mergeable HyperLogLog estimate of the distinct non-null values."""
    col = F.col(c) if isinstance(c, str) else c
    # The sketch ignores empty strings, so every value gets a first character.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), col.cast("string")), HLL_LG_K))


def _profile(tweets: DataFrame, distinct) -> DataFrame:
    return tweets.agg(
        F.count(F.lit(1)).alias("tweet_count"),
        distinct("username").alias("user_count"),
        distinct("country_name").alias("country_count"),
        distinct("place_name").alias("place_count"),
        distinct("language").alias("language_count"),
        F.min("latitude").alias("min_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("latitude").alias("max_latitude"),
        F.max("longitude").alias("max_longitude"),
        F.avg(utf16_length("tweet_text")).cast("double").alias("avg_chars"),
        F.avg(F.size(tokens("tweet_text"))).cast("double").alias("avg_words"),
    )


def corpus_profile(tweets: DataFrame) -> DataFrame:
    """Eleven statistics in one row (see ``PROFILE_COLUMNS``).

    Distinct counts are exact and case-sensitive, the empty string counts as
    a value and nulls do not. Lengths are UTF-16 units and word counts follow
    the single-space token rule. On an empty table counts are 0, the rest null.
    """
    return _profile(tweets, lambda c: F.count_distinct(F.col(c)))


def approx_corpus_profile(tweets: DataFrame) -> DataFrame:
    """``corpus_profile`` with sketch-based distinct counts for huge tables.

    Each partition builds fixed-size sketches, so memory does not grow with
    the number of distinct users, places or languages.
    """
    return _profile(tweets, approx_distinct).select(
        F.col("tweet_count"),
        *[F.col(c).cast("bigint").alias(c) for c in ("user_count", "country_count", "place_count", "language_count")],
        *PROFILE_COLUMNS[5:],
    )


SQL_PROFILE_QUERY = """
SELECT count(*)                     AS tweetCount,
       count(DISTINCT username)     AS userCount,
       count(DISTINCT country_name) AS countryCount,
       count(DISTINCT place_name)   AS placeCount,
       count(DISTINCT language)     AS languageCount,
       min(latitude)                AS minLat,
       min(longitude)               AS minLong,
       max(latitude)                AS maxLat,
       max(longitude)               AS maxLong
FROM {view}
"""


def sql_profile(spark: SparkSession, tweets: DataFrame, view: str = "tweets") -> DataFrame:
    """The first nine profile statistics through a SQL view named ``view``."""
    register_tweets(tweets, view)
    return spark.sql(SQL_PROFILE_QUERY.format(view=view))


def text_length_histogram(tweets: DataFrame) -> DataFrame:
    """``length`` (UTF-16 units of tweet_text) -> ``tweet_count``."""
    return tweets.groupBy(utf16_length("tweet_text").alias("length")).agg(F.count(F.lit(1)).alias("tweet_count"))


def words_per_tweet_histogram(tweets: DataFrame) -> DataFrame:
    """``word_count`` (single-space tokens) -> ``tweet_count``."""
    return tweets.groupBy(F.size(tokens("tweet_text")).cast("int").alias("word_count")).agg(
        F.count(F.lit(1)).alias("tweet_count")
    )


def _row_checks() -> dict[str, Column]:
    text = F.col("tweet_text")
    return {
        "null_language": F.col("language").isNull(),
        "null_timezone_offset": F.col("timezone_offset").isNull(),
        "empty_text": text == "",
        "blank_text": (text != "") & (F.rtrim(text) == ""),
        "empty_username": F.col("username") == "",
        "null_island": (F.col("latitude") == 0) & (F.col("longitude") == 0),
        "latitude_out_of_range": F.abs("latitude") > 90,
        "longitude_out_of_range": F.abs("longitude") > 180,
    }


def tweet_quality_checks(tweets: DataFrame) -> DataFrame:
    """Rows failing each data-quality check, one row per check (all nine).

    One scan: every row becomes its digest and one bit for each check it
    fails. Copies share both, so counting rows per digest also finds the
    repeated ones, and texts are never shuffled.
    """
    checks = _row_checks()
    bits = [F.when(failed, F.lit(1 << i)).otherwise(0) for i, failed in enumerate(checks.values())]
    groups = (
        tweets.select(row_digest().alias("_row"), reduce(add, bits).alias("_failed"))
        .groupBy("_row", "_failed")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")

    counts = groups.agg(
        *[total(F.when(F.col("_failed").bitwiseAND(1 << i) != 0, F.col("_copies"))).alias(name)
          for i, name in enumerate(checks)],
        total(F.col("_copies") - 1).alias("repeated_rows"),
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in counts.columns)
    return counts.select(F.expr(f"stack({len(counts.columns)}, {stack}) as (check, failing)"))


# SQL statements (DuckDB dialect, tables as views under their names) stating
# what each statistic query returns; tests compare the Spark jobs with them.
CORPUS_PROFILE_SQL = f"""
SELECT count(*) AS tweet_count,
       count(DISTINCT username) AS user_count,
       count(DISTINCT country_name) AS country_count,
       count(DISTINCT place_name) AS place_count,
       count(DISTINCT language) AS language_count,
       min(latitude) AS min_latitude, min(longitude) AS min_longitude,
       max(latitude) AS max_latitude, max(longitude) AS max_longitude,
       avg({utf16_length_sql('tweet_text')}) AS avg_chars,
       avg(len({tokens_sql('tweet_text')})) AS avg_words
FROM geotweets
"""

SQL_PROFILE_SQL = SQL_PROFILE_QUERY.format(view="geotweets")

TEXT_LENGTH_HISTOGRAM_SQL = f"""
SELECT CAST({utf16_length_sql('tweet_text')} AS INTEGER) AS length, count(*) AS tweet_count
FROM geotweets GROUP BY 1
"""

WORDS_PER_TWEET_HISTOGRAM_SQL = f"""
SELECT CAST(len({tokens_sql('tweet_text')}) AS INTEGER) AS word_count, count(*) AS tweet_count
FROM geotweets GROUP BY 1
"""

TWEET_QUALITY_CHECKS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE language IS NULL) AS null_language,
         count(*) FILTER (WHERE timezone_offset IS NULL) AS null_timezone_offset,
         count(*) FILTER (WHERE tweet_text = '') AS empty_text,
         count(*) FILTER (WHERE tweet_text <> '' AND rtrim(tweet_text, ' ') = '') AS blank_text,
         count(*) FILTER (WHERE username = '') AS empty_username,
         count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS null_island,
         count(*) FILTER (WHERE abs(latitude) > 90) AS latitude_out_of_range,
         count(*) FILTER (WHERE abs(longitude) > 180) AS longitude_out_of_range,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geotweets)) AS repeated_rows
  FROM geotweets)
SELECT 'null_language' AS "check", null_language AS failing FROM c
UNION ALL SELECT 'null_timezone_offset', null_timezone_offset FROM c
UNION ALL SELECT 'empty_text', empty_text FROM c
UNION ALL SELECT 'blank_text', blank_text FROM c
UNION ALL SELECT 'empty_username', empty_username FROM c
UNION ALL SELECT 'null_island', null_island FROM c
UNION ALL SELECT 'latitude_out_of_range', latitude_out_of_range FROM c
UNION ALL SELECT 'longitude_out_of_range', longitude_out_of_range FROM c
UNION ALL SELECT 'repeated_rows', repeated_rows FROM c
"""
