"""Country, place, user and time activity of the message table.

All groupings are exact string matches. Every report is a grouped count or
mean with map-side partial aggregation, so a dominant country, city or bot
account only ever ships one partial row per executor, never its rows.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetscope.functions.sql_text import local_hour_sql, tokens_sql, utf16_length_sql
from tweetscope.functions.text import tokens, utf16_length
from tweetscope.functions.time import local_hour, utc_day
from tweetscope.operators.profile import approx_distinct


def _n() -> Column:
    return F.count(F.lit(1))


def tweets_per_country(tweets: DataFrame) -> DataFrame:
    """``country_name, tweet_count``; count descending, then name."""
    return (
        tweets.groupBy("country_name")
        .agg(_n().alias("tweet_count"))
        .orderBy(F.desc("tweet_count"), F.asc("country_name"))
    )


def country_centroids(tweets: DataFrame, more_than: int = 10) -> DataFrame:
    """Plain mean coordinates of country names with more than ``more_than`` rows."""
    return (
        tweets.groupBy("country_name")
        .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"), _n().alias("_n"))
        .where(F.col("_n") > more_than)
        .select("country_name", "latitude", "longitude")
    )


def country_code_centroids(tweets: DataFrame, more_than: int = 10) -> DataFrame:
    """Mean coordinates per country code, so localized names fall together."""
    return (
        tweets.groupBy("country_code")
        .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"), _n().alias("tweet_count"))
        .where(F.col("tweet_count") > more_than)
    )


def _hour_counts(tweets: DataFrame, key: str) -> DataFrame:
    return (
        tweets.where(F.col("timezone_offset").isNotNull())
        .groupBy(key, local_hour("utc_time", "timezone_offset").alias("hour"))
        .agg(_n().alias("tweet_count"))
    )


def busiest_hours(hour_counts: DataFrame, key: str, with_total: bool = False) -> DataFrame:
    """``key, hour, tweet_count`` of the hour with most rows, ties to the smallest, from counts per hour."""
    # Arg-max as an ordinary hash aggregate: count * 24 + (23 - hour) is
    # largest for the busiest hour, ties going to the earliest, and both
    # parts decode exactly. No window and no sort of the group.
    code = F.col("tweet_count") * 24 + (F.lit(23) - F.col("hour"))
    aggs = [F.max(code).alias("_best")]
    if with_total:
        aggs.append(F.sum("tweet_count").alias("total_count"))
    out = hour_counts.groupBy(key).agg(*aggs)
    cols = [
        key,
        (F.lit(23) - F.pmod(F.col("_best"), F.lit(24))).cast("int").alias("hour"),
        F.floor(F.col("_best") / 24).cast("bigint").alias("tweet_count"),
    ]
    if with_total:
        cols.append(F.col("total_count").cast("bigint").alias("total_count"))
    return out.select(*cols)


def country_hour_counts(tweets: DataFrame) -> DataFrame:
    """``country_name, hour, tweet_count`` over rows with a known offset."""
    return _hour_counts(tweets, "country_name")


def peak_local_hour(tweets: DataFrame) -> DataFrame:
    """Busiest local hour per country name, ties to the smallest hour."""
    return busiest_hours(_hour_counts(tweets, "country_name"), "country_name").orderBy("country_name")


def map_density_levels(tweets: DataFrame, levels: int = 11) -> DataFrame:
    """``level, cell_x, cell_y, tweet_count, user_count`` of a map grid at ever finer levels.

    Cells of level ``z`` are ``180 / 2^z`` degrees wide and high, counted from
    the south-west corner; the far edges belong to the last cells. Rows outside
    the map are left out.

    Messages are counted once, per poster and cell of the finest level. Each
    coarser cell holds four finer ones, so its number is the finer one halved
    and all levels follow from those counts. A poster's cells are sorted along a
    Z-order curve, which keeps those of every coarser cell together. So a poster
    is new to a cell of any level exactly where the cell before lies outside it,
    and posters are counted without a list of them for each level.
    """
    finest = levels - 1
    size = 180 / 2**finest

    def cell(degrees: str, edge: int) -> Column:
        last = 2 * edge // 180 * 2**finest - 1
        return F.least(F.floor((F.col(degrees) + edge) / size), F.lit(last)).cast("int")

    on_map = tweets.where((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180))
    posters = on_map.groupBy(cell("longitude", 180).alias("x"), cell("latitude", 90).alias("y"), "username").agg(
        _n().alias("n"))
    on_curve = posters.withColumn("place", _z_order("x", "y", levels))
    steps = on_curve.withColumn("last", F.lag("place").over(Window.partitionBy("username").orderBy("place"))).select(
        "x", "y", "n", "place", "last", F.col("username").isNotNull().alias("named"))
    cells = steps.select("*", F.explode(F.sequence(F.lit(0), F.lit(finest))).alias("level")).selectExpr(
        "level", f"shiftright(x, {finest} - level) AS cell_x", f"shiftright(y, {finest} - level) AS cell_y", "n",
        f"named AND NOT shiftright(place, 2 * ({finest} - level)) <=> shiftright(last, 2 * ({finest} - level)) AS is_new")
    return cells.groupBy("level", "cell_x", "cell_y").agg(
        F.sum("n").alias("tweet_count"), F.count_if("is_new").alias("user_count"))


def _z_order(x: str, y: str, bits: int) -> Column:
    """Place of a cell on a Z-order curve: the binary digits of ``x`` and ``y`` in turn."""
    def digit(c: str, i: int) -> Column:
        return F.col(c).cast("bigint").bitwiseAND(F.lit(1 << i))

    return reduce(add, [F.shiftleft(digit(x, i), i + 1) + F.shiftleft(digit(y, i), i) for i in range(bits)])


def country_hour_sums(tweets: DataFrame) -> DataFrame:
    """Counts and coordinate sums per country name and local hour (null if the offset is).

    A few rows per country, from which ``country_reports`` follow without
    reading the messages again.
    """
    return tweets.groupBy("country_name", local_hour("utc_time", "timezone_offset").alias("hour")).agg(
        _n().alias("tweet_count"),
        *[f(c).alias(f"{c}_{part}") for c in ("latitude", "longitude") for part, f in (("sum", F.sum), ("n", F.count))],
    )


def country_reports(sums: DataFrame, more_than: int = 10) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``tweets_per_country``, ``country_centroids`` and ``peak_local_hour`` from ``country_hour_sums``."""
    mean = [F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(c) for c in ("latitude", "longitude")]
    countries = sums.groupBy("country_name").agg(F.sum("tweet_count").alias("tweet_count"), *mean)
    return (
        countries.select("country_name", "tweet_count"),
        countries.where(F.col("tweet_count") > more_than).select("country_name", "latitude", "longitude"),
        busiest_hours(sums.where(F.col("hour").isNotNull()), "country_name"),
    )


def _cities(tweets: DataFrame, country_code: str, place_type: str) -> DataFrame:
    return tweets.where((F.col("country_code") == country_code) & (F.col("place_type") == place_type))


def tweets_per_city(tweets: DataFrame, country_code: str = "US", place_type: str = "city") -> DataFrame:
    """``place_name, tweet_count`` of one country's cities, busiest first."""
    return (
        _cities(tweets, country_code, place_type)
        .groupBy("place_name")
        .agg(_n().alias("tweet_count"))
        .orderBy(F.desc("tweet_count"), F.asc("place_name"))
    )


def top_cities(tweets: DataFrame, country_code: str = "US", place_type: str = "city", n: int = 5,
               counts: DataFrame | None = None) -> DataFrame:
    """First ``n`` rows of ``tweets_per_city`` with ``city_rank`` 1..n.

    ``counts`` is the result of ``tweets_per_city`` where it is stored already;
    the messages are not read again then.
    """
    if counts is None:
        counts = tweets_per_city(tweets, country_code, place_type)
    ranked = counts.orderBy(F.desc("tweet_count"), F.asc("place_name")).limit(n)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("tweet_count"), F.asc("place_name"))).alias("city_rank"),
        "place_name",
        "tweet_count",
    )


def city_peak_local_hour(tweets: DataFrame, country_code: str = "US", place_type: str = "city") -> DataFrame:
    """Busiest local hour per city, with the hour's and the city's row counts."""
    cities = _cities(tweets, country_code, place_type)
    return busiest_hours(_hour_counts(cities, "place_name"), "place_name", with_total=True)


def country_user_counts(tweets: DataFrame) -> DataFrame:
    """Rows, distinct posters and distinct country names per country code."""
    return tweets.groupBy("country_code").agg(
        _n().alias("tweet_count"),
        F.count_distinct("username").alias("user_count"),
        F.count_distinct("country_name").alias("name_count"),
    )


def approx_country_user_counts(tweets: DataFrame) -> DataFrame:
    """Rows and sketch-estimated distinct posters per country code."""
    return tweets.groupBy("country_code").agg(
        _n().alias("tweet_count"), approx_distinct("username").cast("bigint").alias("user_count")
    )


def country_bounding_boxes(tweets: DataFrame) -> DataFrame:
    """Independent coordinate extremes per country code."""
    return tweets.groupBy("country_code").agg(
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
        _n().alias("tweet_count"),
    )


def country_text_stats(tweets: DataFrame) -> DataFrame:
    """Rows, mean UTF-16 length and mean token count per country code."""
    return tweets.groupBy("country_code").agg(
        _n().alias("tweet_count"),
        F.avg(utf16_length("tweet_text")).cast("double").alias("avg_chars"),
        F.avg(F.size(tokens("tweet_text"))).cast("double").alias("avg_words"),
    )


def tweets_per_language(tweets: DataFrame) -> DataFrame:
    """Rows and distinct posters per language (null is its own group)."""
    return (
        tweets.groupBy("language")
        .agg(_n().alias("tweet_count"), F.count_distinct("username").alias("user_count"))
        .orderBy(F.desc("tweet_count"), F.asc_nulls_last("language"))
    )


def tweets_per_place_type(tweets: DataFrame) -> DataFrame:
    """Rows and distinct place names per (country code, place type)."""
    return tweets.groupBy("country_code", "place_type").agg(
        _n().alias("tweet_count"), F.count_distinct("place_name").alias("place_count")
    )


def place_activity(tweets: DataFrame) -> DataFrame:
    """Catalog of places: rows, posters, first and last post time."""
    return tweets.groupBy("country_code", "place_type", "place_name").agg(
        _n().alias("tweet_count"),
        F.count_distinct("username").alias("user_count"),
        F.min("utc_time").alias("first_utc_time"),
        F.max("utc_time").alias("last_utc_time"),
    )


def top_cities_per_country(tweets: DataFrame, place_type: str = "city", k: int = 5) -> DataFrame:
    """The ``k`` busiest city names of every country code.

    The window runs over (country, city) counts, not rows, and Spark pushes
    the rank limit below the shuffle, so each task sends at most ``k``
    rows per country.
    """
    counts = (
        tweets.where(F.col("place_type") == place_type)
        .groupBy("country_code", "place_name")
        .agg(_n().alias("tweet_count"))
    )
    w = Window.partitionBy("country_code").orderBy(F.desc("tweet_count"), F.asc("place_name"))
    return (
        counts.withColumn("city_rank", F.row_number().over(w))
        .where(F.col("city_rank") <= k)
        .select("country_code", "city_rank", "place_name", "tweet_count")
    )


def top_users(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posters with most rows, with their country and place spread."""
    per_user = tweets.groupBy("username").agg(
        _n().alias("tweet_count"),
        F.count_distinct("country_code").alias("country_count"),
        F.count_distinct("place_name").alias("place_count"),
    )
    top = per_user.orderBy(F.desc("tweet_count"), F.asc("username")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("tweet_count"), F.asc("username"))).alias("rank"),
        "username",
        "tweet_count",
        "country_count",
        "place_count",
    )


def daily_country_counts(tweets: DataFrame) -> DataFrame:
    """Rows and distinct posters per country code and UTC calendar day."""
    return tweets.groupBy("country_code", utc_day("utc_time").alias("day")).agg(
        _n().alias("tweet_count"), F.count_distinct("username").alias("user_count")
    )


def place_name_collisions(tweets: DataFrame) -> DataFrame:
    """Place names used in more than one country code or place type."""
    return (
        tweets.groupBy("place_name")
        .agg(
            F.count_distinct("country_code").alias("country_count"),
            F.count_distinct("place_type").alias("place_type_count"),
            _n().alias("tweet_count"),
        )
        .where((F.col("country_count") > 1) | (F.col("place_type_count") > 1))
    )


# SQL statements (DuckDB dialect, tables as views under their names) stating
# what each query returns; tests compare the Spark jobs with them.
ROWS_PER_COUNTRY_CODE_SQL = """
SELECT country_code, count(*) AS tweet_count FROM geotweets GROUP BY 1
"""

TWEETS_PER_COUNTRY_SQL = """
SELECT country_name, count(*) AS tweet_count FROM geotweets GROUP BY 1 ORDER BY 2 DESC, 1
"""

COUNTRY_CENTROIDS_SQL = """
SELECT country_name, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM geotweets GROUP BY 1 HAVING count(*) > 10
"""

COUNTRY_CODE_CENTROIDS_SQL = """
SELECT country_code, avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS tweet_count
FROM geotweets GROUP BY 1 HAVING count(*) > 10
"""

COUNTRY_HOUR_COUNTS_SQL = f"""
SELECT country_name, {local_hour_sql('utc_time', 'timezone_offset')} AS hour, count(*) AS tweet_count
FROM geotweets WHERE timezone_offset IS NOT NULL GROUP BY 1, 2
"""

PEAK_LOCAL_HOUR_SQL = f"""
WITH h AS ({COUNTRY_HOUR_COUNTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY tweet_count DESC, hour) AS rn FROM h)
SELECT country_name, hour, tweet_count FROM r WHERE rn = 1 ORDER BY country_name
"""

TWEETS_PER_CITY_SQL = """
SELECT place_name, count(*) AS tweet_count FROM geotweets
WHERE country_code = 'US' AND place_type = 'city' GROUP BY 1 ORDER BY 2 DESC, 1
"""

CITY_PEAK_LOCAL_HOUR_SQL = f"""
WITH h AS (
  SELECT place_name, {local_hour_sql('utc_time', 'timezone_offset')} AS hour, count(*) AS tweet_count
  FROM geotweets
  WHERE country_code = 'US' AND place_type = 'city' AND timezone_offset IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY place_name ORDER BY tweet_count DESC, hour) AS rn,
             sum(tweet_count) OVER (PARTITION BY place_name) AS total FROM h)
SELECT place_name, hour, tweet_count, CAST(total AS BIGINT) AS total_count FROM r WHERE rn = 1
"""

COUNTRY_USER_COUNTS_SQL = """
SELECT country_code, count(*) AS tweet_count, count(DISTINCT username) AS user_count,
       count(DISTINCT country_name) AS name_count
FROM geotweets GROUP BY 1
"""

COUNTRY_BOUNDING_BOXES_SQL = """
SELECT country_code, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude, count(*) AS tweet_count
FROM geotweets GROUP BY 1
"""

COUNTRY_TEXT_STATS_SQL = f"""
SELECT country_code, count(*) AS tweet_count, avg({utf16_length_sql('tweet_text')}) AS avg_chars,
       avg(len({tokens_sql('tweet_text')})) AS avg_words
FROM geotweets GROUP BY 1
"""

TWEETS_PER_LANGUAGE_SQL = """
SELECT language, count(*) AS tweet_count, count(DISTINCT username) AS user_count
FROM geotweets GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""

TWEETS_PER_PLACE_TYPE_SQL = """
SELECT country_code, place_type, count(*) AS tweet_count, count(DISTINCT place_name) AS place_count
FROM geotweets GROUP BY 1, 2
"""

PLACE_ACTIVITY_SQL = """
SELECT country_code, place_type, place_name, count(*) AS tweet_count,
       count(DISTINCT username) AS user_count, min(utc_time) AS first_utc_time, max(utc_time) AS last_utc_time
FROM geotweets GROUP BY 1, 2, 3
"""

TOP_CITIES_PER_COUNTRY_SQL = """
WITH c AS (SELECT country_code, place_name, count(*) AS tweet_count FROM geotweets
           WHERE place_type = 'city' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country_code ORDER BY tweet_count DESC, place_name)
             AS INTEGER) AS city_rank FROM c)
SELECT country_code, city_rank, place_name, tweet_count FROM r WHERE city_rank <= 5
"""

TOP_USERS_SQL = """
WITH u AS (SELECT username, count(*) AS tweet_count, count(DISTINCT country_code) AS country_count,
                  count(DISTINCT place_name) AS place_count FROM geotweets GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY tweet_count DESC, username) AS INTEGER) AS rank, *
FROM u ORDER BY tweet_count DESC, username LIMIT 10
"""

DAILY_COUNTRY_COUNTS_SQL = """
SELECT country_code, CAST(DATE '1970-01-01' + CAST(floor(utc_time / 86400000) AS INTEGER) AS DATE) AS day,
       count(*) AS tweet_count, count(DISTINCT username) AS user_count
FROM geotweets GROUP BY 1, 2
"""

PLACE_NAME_COLLISIONS_SQL = """
SELECT place_name, count(DISTINCT country_code) AS country_count,
       count(DISTINCT place_type) AS place_type_count, count(*) AS tweet_count
FROM geotweets GROUP BY 1
HAVING count(DISTINCT country_code) > 1 OR count(DISTINCT place_type) > 1
"""


def country_name_aliases(tweets: DataFrame) -> DataFrame:
    """Every country_name spelling used with each country code, with its rows.

    ``country_code, country_name, tweet_count, name_rank`` where rank 1 is
    the most used spelling (ties to the smaller name): a lookup for folding
    localized names into one label.
    """
    counts = tweets.groupBy("country_code", "country_name").agg(_n().alias("tweet_count"))
    w = Window.partitionBy("country_code").orderBy(F.desc("tweet_count"), F.asc("country_name"))
    return counts.withColumn("name_rank", F.row_number().over(w))


COUNTRY_NAME_ALIASES_SQL = """
SELECT country_code, country_name, count(*) AS tweet_count,
       CAST(row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, country_name) AS INTEGER) AS name_rank
FROM geotweets GROUP BY 1, 2
"""


def place_flows(tweets: DataFrame) -> DataFrame:
    """Moves of posters between places: ``from_place, to_place, moves, user_count``.

    A move is a poster's next message (by time, then place) from another place.
    Rows without a poster, place or time are left out. Moves are found within
    each poster's days and then between the days, so that a poster with a large
    share of all rows is spread over many tasks.
    """
    known = tweets.where("username != '' AND place_name IS NOT NULL AND utc_time IS NOT NULL").select(
        "username", utc_day("utc_time").alias("day"), "utc_time", "place_name")
    in_day = Window.partitionBy("username", "day").orderBy("utc_time", "place_name")
    within = known.select("username", F.lag("place_name").over(in_day).alias("from_place"), F.col("place_name").alias("to_place"))
    order = F.struct("utc_time", "place_name")
    days = known.groupBy("username", "day").agg(F.min(order)["place_name"].alias("to_place"), F.max(order)["place_name"].alias("last"))
    between = days.select(
        "username", F.lag("last").over(Window.partitionBy("username").orderBy("day")).alias("from_place"), "to_place")
    moves = within.unionByName(between).where("from_place != to_place").groupBy("from_place", "to_place", "username").agg(_n().alias("n"))
    return moves.groupBy("from_place", "to_place").agg(F.sum("n").alias("moves"), _n().alias("user_count"))


PLACE_FLOWS_SQL = """
WITH m AS (
  SELECT username, place_name AS to_place,
         lag(place_name) OVER (PARTITION BY username ORDER BY utc_time, place_name) AS from_place
  FROM geotweets WHERE username <> '' AND place_name IS NOT NULL AND utc_time IS NOT NULL)
SELECT from_place, to_place, count(*) AS moves, count(DISTINCT username) AS user_count
FROM m WHERE from_place <> to_place GROUP BY 1, 2
"""

MAP_DENSITY_LEVELS_SQL = """
WITH c AS (
  SELECT CAST(z AS INTEGER) AS level, username,
         CAST(least(floor((longitude + 180) / (180 / pow(2, z))), 2 * pow(2, z) - 1) AS INTEGER) AS cell_x,
         CAST(least(floor((latitude + 90) / (180 / pow(2, z))), pow(2, z) - 1) AS INTEGER) AS cell_y
  FROM geotweets, range(11) AS levels(z)
  WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
SELECT level, cell_x, cell_y, count(*) AS tweet_count, count(DISTINCT username) AS user_count
FROM c GROUP BY ALL
"""
