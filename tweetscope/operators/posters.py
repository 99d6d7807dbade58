"""What follows from the order of each poster's messages: offsets, visits and display names.

An account that writes a large share of all messages would put them all into one
sorted group. So every rule here works in two steps: first within each poster's
days, which spread over tasks, then over the few rows left of each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetscope.functions.time import MS_PER_DAY
from tweetscope.sources.tables import TWEET_COLUMNS

QUIET_MINUTES = 30


def _day() -> Column:
    return F.floor(F.col("utc_time") / MS_PER_DAY)


def fill_offsets(tweets: DataFrame) -> DataFrame:
    """The message table with missing offsets taken from the poster's latest earlier message.

    A null ``timezone_offset`` becomes that of the poster's latest row before it
    that has one (smaller ``utc_time``; of several at that time the smallest
    offset), whatever the order of delivery. ``offset_filled`` marks the rows
    changed. Rows without such an earlier row and rows of the empty username,
    which is no known poster, stay as they are.

    Only rows that lack an offset are shuffled as a whole; of all others just
    poster, time and offset take part.
    """
    rows = tweets.select(*TWEET_COLUMNS)
    lacking = F.col("timezone_offset").isNull() & (F.col("username") != "") & F.col("utc_time").isNotNull()
    lacking = F.coalesce(lacking, F.lit(False))
    # The largest entry is the latest one and, at equal times, has the smallest offset.
    known = F.when(F.col("timezone_offset").isNotNull(), F.struct("utc_time", (-F.col("timezone_offset").cast("bigint")).alias("offset")))
    times = rows.where("username <> '' AND utc_time IS NOT NULL").groupBy("username", _day().alias("day"), "utc_time").agg(
        F.max(known).alias("known"), F.max(lacking).alias("asks"))
    earlier_today = Window.partitionBy("username", "day").orderBy("utc_time").rangeBetween(Window.unboundedPreceding, -1)
    answers = times.withColumn("latest", F.max("known").over(earlier_today)).where("asks")
    earlier_days = Window.partitionBy("username").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = times.groupBy("username", "day").agg(F.max("known").alias("known")).select(
        "username", "day", F.max("known").over(earlier_days).alias("carried"))
    answers = answers.join(carried, ["username", "day"]).select(
        F.col("username").alias("_user"), F.col("utc_time").alias("_time"),
        (-F.coalesce("latest", "carried")["offset"]).cast("int").alias("_offset"))
    filled = rows.where(lacking).join(answers, (F.col("username") == F.col("_user")) & (F.col("utc_time") == F.col("_time")), "left")
    filled = filled.withColumns({"timezone_offset": F.col("_offset"), "offset_filled": F.col("_offset").isNotNull()})
    return rows.where(~lacking).withColumn("offset_filled", F.lit(False)).unionByName(filled.select(*TWEET_COLUMNS, "offset_filled"))


def session_pieces(tweets: DataFrame, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """Runs of each poster's messages within a UTC day, with the places they name.

    ``username, session_start, session_end, tweet_count, places``. Runs end where
    ``quiet_minutes`` or more pass without a message. Pieces of any parts of a
    table put together give the sessions of the whole (``merge_sessions``).
    """
    timed = tweets.where("username <> '' AND utc_time IS NOT NULL").select(
        "username", "place_name", "utc_time", _day().alias("day"), F.timestamp_millis("utc_time").alias("at"))
    # Spark joins windows that touch, so a gap of exactly ``quiet_minutes`` has to leave one millisecond between them.
    return timed.groupBy("username", "day", F.session_window("at", f"{quiet_minutes * 60_000 - 1} milliseconds")).agg(
        F.min("utc_time").alias("session_start"), F.max("utc_time").alias("session_end"),
        F.count(F.lit(1)).alias("tweet_count"), F.collect_set("place_name").alias("places"),
    ).select("username", "session_start", "session_end", "tweet_count", "places")


def merge_sessions(pieces: DataFrame, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """Join pieces of sessions less than ``quiet_minutes`` apart or overlapping; same columns."""
    order = Window.partitionBy("username").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("session_start") - reached >= quiet_minutes * 60_000).cast("int"), F.lit(1))
    numbered = pieces.withColumn("_opens", opens).withColumn(
        "_session", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("username", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("tweet_count").alias("tweet_count"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
    ).drop("_session")


def sessions(pieces: DataFrame, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """``username, session_start, session_end, tweet_count, place_count`` of every session."""
    return merge_sessions(pieces, quiet_minutes).select(
        "username", "session_start", "session_end", "tweet_count", F.size("places").cast("bigint").alias("place_count"))


def names_seen(tweets: DataFrame) -> DataFrame:
    """``username, utc_time, user_screen_name``: the smallest name shown at each time a poster wrote."""
    return tweets.where("username <> '' AND utc_time IS NOT NULL AND user_screen_name IS NOT NULL").groupBy(
        "username", "utc_time").agg(F.min("user_screen_name").alias("user_screen_name"))


def name_history(seen: DataFrame) -> DataFrame:
    """``username, user_screen_name, valid_from, valid_to`` of every run of one name.

    ``seen`` holds one row for each poster and time. A run is valid until the
    next one starts, the latest has no end, and a name used again has a further run.
    """
    def changes(rows: DataFrame, *keys: str) -> DataFrame:
        before = F.lag("user_screen_name").over(Window.partitionBy(*keys).orderBy("utc_time"))
        return rows.withColumn("_before", before).where("_before IS NULL OR _before <> user_screen_name").drop("_before")

    starts = changes(changes(seen.withColumn("day", _day()), "username", "day"), "username")
    following = F.lead("utc_time").over(Window.partitionBy("username").orderBy("utc_time"))
    return starts.select("username", "user_screen_name", F.col("utc_time").alias("valid_from"), following.alias("valid_to"))


# SQL statements (DuckDB dialect) of what the jobs return.

OFFSETS_FILLED_SQL = """
WITH k AS (
  SELECT username, utc_time, min(timezone_offset) AS found FROM geotweets
  WHERE username <> '' AND timezone_offset IS NOT NULL GROUP BY ALL)
SELECT t.* REPLACE (coalesce(t.timezone_offset, k.found) AS timezone_offset),
       t.timezone_offset IS NULL AND k.found IS NOT NULL AS offset_filled
FROM geotweets t ASOF LEFT JOIN k ON t.username = k.username AND t.utc_time > k.utc_time
"""

POSTER_SESSIONS_SQL = """
WITH o AS (
  SELECT username, utc_time, place_name,
         coalesce(utc_time - lag(utc_time) OVER (PARTITION BY username ORDER BY utc_time) >= 1800000, true) AS opens
  FROM geotweets WHERE username <> ''),
s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY username ORDER BY utc_time) AS session FROM o)
SELECT username, min(utc_time) AS session_start, max(utc_time) AS session_end, count(*) AS tweet_count,
       count(DISTINCT place_name) AS place_count
FROM s GROUP BY username, session
"""

# {rows}: a table of messages.
NAME_HISTORY_SQL = """
WITH n AS (
  SELECT username, utc_time, min(user_screen_name) AS user_screen_name FROM {rows}
  WHERE username <> '' GROUP BY ALL),
c AS (SELECT *, lag(user_screen_name) OVER (PARTITION BY username ORDER BY utc_time) AS before FROM n)
SELECT username, user_screen_name, utc_time AS valid_from,
       lead(utc_time) OVER (PARTITION BY username ORDER BY utc_time) AS valid_to
FROM c WHERE before IS NULL OR before <> user_screen_name
"""
