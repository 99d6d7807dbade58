"""Repeated deliveries: reporting, removing and merging without copies.

Two rows are copies when all 13 columns are equal, nulls equal to nulls and
strings compared exactly. Grouping on all 13 columns hashes whole rows, so
the shuffle spreads evenly unless rows are literal copies of each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetscope.sources.tables import TWEET_COLUMNS


def row_digest() -> Column:
    """128-bit digest of all 13 columns, equal for copies (nulls equal nulls, 0.0 equals -0.0)."""
    values = [(F.col(c) + F.lit(0.0)).alias(c) if c in ("latitude", "longitude") else F.col(c) for c in TWEET_COLUMNS]
    return F.unhex(F.md5(F.to_json(F.struct(*values), {"ignoreNullFields": "false"})))


def duplicate_tweet_report(tweets: DataFrame) -> DataFrame:
    """The 13 columns and ``copies`` of every group with more than one row."""
    return (
        tweets.groupBy(*TWEET_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def dedupe_tweets(tweets: DataFrame) -> DataFrame:
    """Each distinct row once, columns unchanged."""
    return tweets.select(*TWEET_COLUMNS).distinct()


def _null_safe_on(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in TWEET_COLUMNS])


def new_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct rows of ``source`` that ``target`` does not hold yet."""
    src = source.select(*TWEET_COLUMNS).distinct()
    tgt = target.select(*TWEET_COLUMNS)
    return src.join(tgt, _null_safe_on(src, tgt), "left_anti")


def merge_tweets(target: DataFrame, source: DataFrame, target_is_distinct: bool = False) -> DataFrame:
    """Upsert: every distinct row of target and source exactly once.

    When the stored target is already free of copies (it is after its first
    merge) only the source is de-duplicated and anti-joined against it, so
    a merge shuffles the new rows plus one hash pass of the target instead of
    re-grouping the whole table. Merging the same source twice adds nothing.
    """
    base = target.select(*TWEET_COLUMNS)
    if not target_is_distinct:
        base = base.distinct()
    return base.unionByName(new_rows(source, base))


# SQL statements (DuckDB dialect): what the copy report and the
# de-duplicated table hold.
DUPLICATE_TWEET_REPORT_SQL = """
SELECT *, count(*) AS copies FROM geotweets GROUP BY ALL HAVING count(*) > 1
"""

DEDUPE_TWEETS_SQL = """
SELECT DISTINCT * FROM geotweets
"""
