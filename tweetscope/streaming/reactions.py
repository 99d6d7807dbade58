"""When a mentioned poster next wrote, kept over the message stream.

Each batch stores its distinct mentions and posts. Both sides wait there for as
long as it takes, so a reaction may arrive before its mention or long after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetscope.functions.text import tokens
from tweetscope.sources.store import (
    BASE_MARKER,
    COMPACT_AFTER,
    commit_version,
    is_committed,
    new_run_dir,
    read_deltas,
    since_base,
    touch,
    version_dir,
    write_parquet,
)
from tweetscope.sources.tables import TWEET_SCHEMA
from tweetscope.streaming.common import run_until_caught_up, table_stream

# A reaction comes within a day.
WITHIN_MS = 86_400_000

_PARTS = {
    "mentions": "username string, mentioned string, utc_time bigint",
    "posts": "username string, utc_time bigint",
}


def mentions(tweets: DataFrame) -> DataFrame:
    """Distinct ``username, mentioned, utc_time`` of tokens that name another poster behind an ``@``."""
    words = tweets.where("username <> ''").select("username", "utc_time", F.explode(tokens("tweet_text")).alias("word"))
    named = words.where(F.col("word").startswith("@") & (F.length("word") > 1))
    return named.select("username", F.expr("substring(word, 2)").alias("mentioned"), "utc_time").where(
        "mentioned <> username").distinct()


def posts(tweets: DataFrame) -> DataFrame:
    """Distinct ``username, utc_time`` of all messages with both."""
    return tweets.where("username <> '' AND utc_time IS NOT NULL").select("username", "utc_time").distinct()


def reactions(mentioned: DataFrame, posted: DataFrame, within: int = WITHIN_MS) -> DataFrame:
    """Every mention with ``reaction_time``, the mentioned poster's next message within ``within`` ms, or null.

    Time is cut into spans of that length. A post can answer mentions of its own
    span and the one before, so it goes to both, and each poster's spans are
    scanned apart from each other, from the latest message to the earliest.
    """
    span = F.floor(F.col("utc_time") / within)
    asked = mentioned.select(F.col("mentioned").alias("poster"), span.alias("span"), "utc_time",
                             F.col("username").alias("by"), F.lit(None).cast("bigint").alias("posted"))
    answers = posted.select(F.col("username").alias("poster"), F.explode(F.array(span, span - 1)).alias("span"), "utc_time",
                            F.lit(None).cast("string").alias("by"), F.col("utc_time").alias("posted"))
    # A mention sorts before posts of the same time, which don't answer it.
    latest_first = Window.partitionBy("poster", "span").orderBy(F.desc("utc_time"), F.col("posted").asc_nulls_first())
    following = F.last("posted", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = asked.unionByName(answers).withColumn("next", following).where("by IS NOT NULL")
    return found.select(F.col("by").alias("username"), F.col("poster").alias("mentioned"), "utc_time",
                        F.when(F.col("next") - F.col("utc_time") <= within, F.col("next")).alias("reaction_time"))


def reactions_stream(tweets: DataFrame, root: str) -> None:
    """Store the mentions and posts of each batch; every ``COMPACT_AFTER`` batches one stores all of them.

    A replayed batch finds its version committed and is skipped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, root, batch_id + 1):
            return
        version, paths = version_dir(root, batch_id + 1), since_base(spark, root)
        compact = len(paths) >= COMPACT_AFTER
        for part, rows in (("mentions", mentions(batch)), ("posts", posts(batch))):
            if compact:
                rows = read_deltas(spark, paths, part, _PARTS[part]).unionByName(rows).distinct()
            write_parquet(rows, f"{version}/{part}")
        if compact:
            touch(spark, f"{version}/{BASE_MARKER}")
        commit_version(spark, version)

    query = (
        tweets.select("username", "utc_time", "tweet_text")
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def read_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Every mention and its reaction as of the last batch."""
    stored = {part: read_deltas(spark, since_base(spark, root), part, schema).distinct() for part, schema in _PARTS.items()}
    return reactions(stored["mentions"], stored["posts"])


def mention_reactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      state_dir: str | None = None) -> DataFrame:
    """For every mention of a poster, when that poster next wrote within a day."""
    root = state_dir or new_run_dir(spark, "mention_reactions", out_dir)
    reactions_stream(table_stream(spark, tables_dir, "geotweets", TWEET_SCHEMA), root)
    return read_reactions(spark, root)


# SQL statement (DuckDB dialect) of all mentions and their reactions.
MENTION_REACTIONS_SQL = f"""
WITH w AS (SELECT username, utc_time, unnest(string_split(tweet_text, ' ')) AS word FROM geotweets WHERE username <> ''),
m AS (SELECT DISTINCT username, substr(word, 2) AS mentioned, utc_time FROM w
      WHERE starts_with(word, '@') AND length(word) > 1 AND substr(word, 2) <> username)
SELECT m.username, m.mentioned, m.utc_time, min(g.utc_time) AS reaction_time
FROM m LEFT JOIN geotweets g
  ON g.username = m.mentioned AND g.utc_time > m.utc_time AND g.utc_time <= m.utc_time + {WITHIN_MS}
GROUP BY ALL
"""
