"""Hours in which a country writes far more or less than it usually does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetscope.functions.time import MS_PER_HOUR

HOURS_PER_WEEK = 168


def unusual_hours(tweets: DataFrame, spreads: int = 3) -> DataFrame:
    """``country_code, hour_start, tweet_count, usual_low, usual_high`` of outlying UTC hours.

    An hour of a country is compared with all of its hours of the same hour of
    week, itself included. The usual range reaches from the count that a quarter of
    them don't exceed to the one that three quarters don't exceed; an hour lies
    outside by more than ``spreads`` times the range's width (at least 1).
    Every hour in which any country wrote counts, with 0 for silent countries.
    Such zeros are never made into rows: their number follows from the hours of
    the whole table, and only countries for which silence is unusual look them up.
    """
    hour = F.floor(F.col("utc_time") / MS_PER_HOUR).alias("hour")
    week_hour = F.pmod("hour", F.lit(HOURS_PER_WEEK)).alias("week_hour")
    counts = tweets.where("utc_time IS NOT NULL").groupBy("country_code", hour).agg(
        F.count(F.lit(1)).alias("tweet_count")).select("*", week_hour)
    hours = counts.select("hour", "week_hour").distinct()
    weeks = hours.groupBy("week_hour").agg(F.count(F.lit(1)).alias("weeks"))
    # One list for each country and hour of week, as long as there are weeks.
    usual = counts.groupBy("country_code", "week_hour").agg(F.sort_array(F.collect_list("tweet_count")).alias("found")).join(weeks, "week_hour")

    def quantile(quarters: int):
        at = F.ceil(F.col("weeks") * quarters / 4) - (F.col("weeks") - F.size("found"))
        return F.when(at > 0, F.element_at("found", F.greatest(at, F.lit(1)).cast("int"))).otherwise(0).cast("bigint")

    usual = usual.select("country_code", "week_hour", quantile(1).alias("usual_low"), quantile(3).alias("usual_high"))
    spread = F.greatest(F.col("usual_high") - F.col("usual_low"), F.lit(1)) * spreads
    silent = usual.where(F.col("usual_low") > spread).join(hours, "week_hour").join(
        counts.select("country_code", "hour"), ["country_code", "hour"], "left_anti").withColumn("tweet_count", F.lit(0).cast("bigint"))
    columns = ["country_code", (F.col("hour") * MS_PER_HOUR).alias("hour_start"), "tweet_count", "usual_low", "usual_high"]
    outside = (F.col("tweet_count") > F.col("usual_high") + spread) | (F.col("tweet_count") < F.col("usual_low") - spread)
    return counts.join(usual, ["country_code", "week_hour"]).where(outside).select(*columns).unionByName(silent.select(*columns))


# SQL statement (DuckDB dialect) that makes a row for every country and hour.
UNUSUAL_HOURS_SQL = """
WITH t AS (SELECT country_code, CAST(floor(utc_time / 3600000) AS BIGINT) AS hour FROM geotweets),
n AS (
  SELECT c.country_code, h.hour, count(t.hour) AS tweet_count
  FROM (SELECT DISTINCT country_code FROM t) c CROSS JOIN (SELECT DISTINCT hour FROM t) h
  LEFT JOIN t ON t.country_code = c.country_code AND t.hour = h.hour GROUP BY ALL),
u AS (
  SELECT country_code, hour % 168 AS week_hour, quantile_disc(tweet_count, 0.25) AS usual_low,
         quantile_disc(tweet_count, 0.75) AS usual_high
  FROM n GROUP BY ALL)
SELECT n.country_code, n.hour * 3600000 AS hour_start, tweet_count, usual_low, usual_high
FROM n JOIN u ON n.country_code = u.country_code AND n.hour % 168 = u.week_hour
WHERE tweet_count > usual_high + 3 * greatest(usual_high - usual_low, 1)
   OR tweet_count < usual_low - 3 * greatest(usual_high - usual_low, 1)
"""
