"""Sets of hashtags that are often used together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetscope.functions.text import hashtag_tokens, lower_tokens
from tweetscope.operators.dedupe import dedupe_tweets
from tweetscope.sources.store import write_parquet

# A set is frequent from two messages and one in so many of all messages on.
MESSAGES_PER_USE = 10_000


def hashtag_sets(tweets: DataFrame, work_dir: str, messages_per_use: int = MESSAGES_PER_USE) -> DataFrame:
    """``hashtags, hashtag_count, tweet_count`` of every frequent set of two or more hashtags.

    Repeated deliveries are one message, and messages with the same hashtags are
    counted once together. Sets grow by one hashtag in each round: two frequent
    sets of a message that differ in their last hashtag make a larger one, so a
    message never lists sets with a rare part. Rounds are stored under ``work_dir``.
    """
    tags = F.array_sort(F.array_distinct(hashtag_tokens(lower_tokens("tweet_text")))).alias("tags")
    used = write_parquet(dedupe_tweets(tweets).select(tags).groupBy("tags").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "id", F.monotonically_increasing_id()), f"{work_dir}/used")
    messages = used.agg(F.sum("n")).first()[0] or 0
    least = max(2, -(-messages // messages_per_use))

    def frequent(sets: DataFrame, size: int) -> DataFrame:
        """Sets of each message that enough messages hold, with their count."""
        sets = write_parquet(sets, f"{work_dir}/tried-{size}")
        counts = sets.groupBy("start", "last").agg(F.sum("n").alias("tweet_count")).where(F.col("tweet_count") >= least)
        return write_parquet(sets.join(counts, ["start", "last"]), f"{work_dir}/sets-{size}")

    single = used.where(F.size("tags") > 1).select("id", "n", F.array().cast("array<string>").alias("start"), F.explode("tags").alias("last"))
    sets, size, found = frequent(single, 1), 1, None
    while not sets.isEmpty():
        if size > 1:
            rows = sets.select(F.concat_ws(" ", "start", "last").alias("hashtags"), F.lit(size).alias("hashtag_count"), "tweet_count").distinct()
            found = rows if found is None else found.unionByName(rows)
        other = sets.select("id", "start", F.col("last").alias("next"))
        larger = sets.join(other, ["id", "start"]).where("last < next").select(
            "id", "n", F.concat("start", F.array("last")).alias("start"), F.col("next").alias("last"))
        size += 1
        sets = frequent(larger, size)
    if found is None:
        return tweets.sparkSession.createDataFrame([], "hashtags string, hashtag_count int, tweet_count bigint")
    return found
