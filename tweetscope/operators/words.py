"""Word counts and top-word lists.

Word rule for the reports: split the text at single spaces (trailing empty
pieces dropped), keep tokens of at least ``min_length`` UTF-16 units measured
before lower-casing, lower-case them, and drop every occurrence equal to a
stop-word entry taken verbatim (an entry ``The`` or `` the`` matches nothing,
because words are lower-cased and hold no space). Every occurrence counts.

Counts are grouped aggregates with map-side combining, so a very common word
or a dominant country costs one partial row per task. Top-k lists are either
a global ``orderBy().limit()`` (a single top-k pass) or a ranked window over
already aggregated (key, word) counts, whose rank limit Spark applies before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tweetscope.functions.sql_text import filtered_words_sql, lower_sql, tokens_sql, utf16_length_sql
from tweetscope.functions.text import hashtag_tokens, lower_tokens, tokens, utf16_length
from tweetscope.functions.time import utc_day
from tweetscope.sources.tables import distinct_stop_words

# Items tracked per partition by the bounded-memory top-k sketch. The count
# error stays below about 3.5 / 16384 of all occurrences.
TOP_K_ITEMS_TRACKED = 10_000


def filtered_tokens(tweets: DataFrame, keys: tuple[str, ...] = (), min_length: int = 2) -> DataFrame:
    """``(*keys, word)``: one row per kept, lower-cased token occurrence."""
    exploded = tweets.select(*keys, F.explode(tokens("tweet_text")).alias("_tok"))
    return exploded.where(utf16_length("_tok") >= min_length).select(*keys, F.lower("_tok").alias("word"))


def drop_stop_words(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove every occurrence equal to a stop-word entry; keep repeats of others."""
    return words.join(distinct_stop_words(stop_words), "word", "left_anti")


def word_counts(tweets: DataFrame, stop_words: DataFrame, keys: tuple[str, ...] = (), min_length: int = 2) -> DataFrame:
    """``(*keys, word, frequency)`` after the length and stop-word filters."""
    words = drop_stop_words(filtered_tokens(tweets, keys, min_length), stop_words)
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("frequency"))


def _top_k(counts: DataFrame, k: int) -> DataFrame:
    top = counts.orderBy(F.desc("frequency"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("frequency"), F.asc("word")))
    return top.select(rank.alias("word_rank"), "word", "frequency")


def _top_k_per(counts: DataFrame, key: str, k: int, rank_name: str = "word_rank") -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.desc("frequency"), F.asc("word"))
    return counts.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def word_counts_of_country(tweets: DataFrame, stop_words: DataFrame, country_code: str = "US",
                           min_length: int = 2) -> DataFrame:
    """``word, frequency`` of one country."""
    return word_counts(tweets.where(F.col("country_code") == country_code), stop_words, (), min_length)


def top_words(tweets: DataFrame, stop_words: DataFrame, country_code: str = "US", k: int = 10,
              min_length: int = 2, counts: DataFrame | None = None) -> DataFrame:
    """``word_rank, word, frequency``: the ``k`` commonest words of one country.

    ``counts`` is the result of ``word_counts_of_country`` where it is known
    already; the messages are not read again then.
    """
    if counts is None:
        counts = word_counts_of_country(tweets, stop_words, country_code, min_length)
    return _top_k(counts, k)


def country_word_counts(tweets: DataFrame, stop_words: DataFrame, min_length: int = 2) -> DataFrame:
    """``country_code, word, frequency`` for every country code."""
    return word_counts(tweets, stop_words, ("country_code",), min_length)


def top_words_per_country(tweets: DataFrame, stop_words: DataFrame, k: int = 10, min_length: int = 2) -> DataFrame:
    """``country_code, word_rank, word, frequency``: top ``k`` words per code."""
    ranked = _top_k_per(country_word_counts(tweets, stop_words, min_length), "country_code", k)
    return ranked.select("country_code", "word_rank", "word", "frequency")


def place_word_frequencies(tweets: DataFrame, stop_words: DataFrame, min_length: int = 2) -> DataFrame:
    """``place_name, word, frequency`` grouped by place name alone."""
    return word_counts(tweets, stop_words, ("place_name",), min_length)


def top_words_per_city(tweets: DataFrame, stop_words: DataFrame, country_code: str = "US",
                       place_type: str = "city", n_cities: int = 5, k: int = 10, min_length: int = 2,
                       city_counts: DataFrame | None = None) -> DataFrame:
    """Top ``k`` words of each of the ``n_cities`` busiest cities of a country.

    Cities are ranked on rows of that country and place type, but their words
    come from every row carrying the city's name, whatever its country or
    place type. A city without a surviving word has no rows.
    ``city_rank, place_name, word_rank, word, frequency``. ``city_counts`` is the
    result of ``tweets_per_city`` where it is stored already.
    """
    from tweetscope.operators.geo import top_cities

    cities = top_cities(tweets, country_code, place_type, n_cities, city_counts).select("city_rank", "place_name")
    # At most n_cities rows: a proven bound, so the list rides to every task.
    city_rows = tweets.join(F.broadcast(cities), "place_name")
    counts = word_counts(city_rows, stop_words, ("city_rank", "place_name"), min_length)
    ranked = _top_k_per(counts, "city_rank", k)
    return ranked.select("city_rank", "place_name", "word_rank", "word", "frequency")


def word_frequencies(tweets: DataFrame) -> DataFrame:
    """``word, frequency`` of every lower-cased token, no filter at all."""
    return (
        tweets.select(F.explode(lower_tokens("tweet_text")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def stop_word_matches(tweets: DataFrame, stop_words: DataFrame, country_code: str = "US",
                      min_length: int = 2) -> DataFrame:
    """``word, removed``: occurrences each distinct stop-word entry removes."""
    entries = distinct_stop_words(stop_words)
    country = tweets.where(F.col("country_code") == country_code)
    hits = (
        filtered_tokens(country, (), min_length)
        .join(entries, "word", "left_semi")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("removed"))
    )
    return entries.join(hits, "word", "left").select("word", F.coalesce("removed", F.lit(0)).alias("removed"))


def top_hashtags(tweets: DataFrame, k: int = 20) -> DataFrame:
    """``rank, hashtag, frequency, tweet_count``: the ``k`` commonest hashtags."""
    tags = tweets.select(hashtag_tokens(lower_tokens("tweet_text")).alias("_tags")).where(F.size("_tags") > 0)
    per_row = tags.select(
        F.explode(F.array_distinct("_tags")).alias("hashtag"), "_tags"
    ).select("hashtag", F.size(F.filter("_tags", lambda x: x == F.col("hashtag"))).alias("_occ"))
    counts = per_row.groupBy("hashtag").agg(
        F.sum("_occ").cast("bigint").alias("frequency"), F.count(F.lit(1)).alias("tweet_count")
    )
    top = counts.orderBy(F.desc("frequency"), F.asc("hashtag")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("frequency"), F.asc("hashtag")))
    return top.select(rank.alias("rank"), "hashtag", "frequency", "tweet_count")


def trending_hashtags(tweets: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """Per UTC day the ``k`` hashtags whose use rose most above the ``days`` before.

    ``day, rank, hashtag, frequency, previous_frequency, rise`` with rise =
    days * frequency - previous_frequency, above 0.
    """
    tags = tweets.select(utc_day("utc_time").alias("day"), F.explode(hashtag_tokens(lower_tokens("tweet_text"))).alias("hashtag"))
    counts = tags.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("frequency"))
    before = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    risen = counts.withColumn("previous_frequency", F.coalesce(F.sum("frequency").over(before), F.lit(0))).withColumn(
        "rise", days * F.col("frequency") - F.col("previous_frequency")).where("rise > 0")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), F.asc("hashtag")))
    return risen.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "day", "rank", "hashtag", "frequency", "previous_frequency", "rise")


def distinctive_words(frequencies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each place apart, from (place_name, word, frequency).

    ``score`` is frequency * ln(places / places with the word), to 6 decimals;
    words of all places are left out.
    """
    places = frequencies.select("place_name").distinct().agg(F.count(F.lit(1))).scalar()
    spread = frequencies.groupBy(F.col("word").alias("_word")).agg(F.count(F.lit(1)).alias("place_count"))
    scored = frequencies.join(spread.where(F.col("place_count") < places), F.col("word") == F.col("_word")).withColumn(
        "score", F.round(F.col("frequency") * F.log(places / F.col("place_count")), 6))
    rank = F.row_number().over(Window.partitionBy("place_name").orderBy(F.desc("score"), F.asc("word")))
    return scored.withColumn("word_rank", rank).where(F.col("word_rank") <= k).select(
        "place_name", "word_rank", "word", "frequency", "place_count", "score")


def approx_top_words(tweets: DataFrame, stop_words: DataFrame, country_code: str = "US", k: int = 10,
                     min_length: int = 2, items_tracked: int = TOP_K_ITEMS_TRACKED) -> DataFrame:
    """Approximate top ``k`` words from a fixed-size frequent-items sketch.

    Each task keeps at most ``items_tracked`` counters whatever the vocabulary
    size; sketches merge in the final aggregate.
    """
    country = tweets.where(F.col("country_code") == country_code)
    words = drop_stop_words(filtered_tokens(country, (), min_length), stop_words)
    sketch = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(items_tracked)})").alias("_top"))
    items = sketch.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias("word"), F.col("_t.count").cast("bigint").alias("frequency")
    )
    rank = F.row_number().over(Window.orderBy(F.desc("frequency"), F.asc("word")))
    return items.select(rank.alias("word_rank"), "word", "frequency")


# SQL statements (DuckDB dialect, tables as views under their names) stating
# what each query returns; tests compare the Spark jobs with them.
COUNTRY_WORD_COUNTS_SQL = f"""
SELECT country_code, word, count(*) AS frequency
FROM {filtered_words_sql('geotweets', 'country_code')}
GROUP BY 1, 2
"""

TOP_WORDS_SQL = f"""
WITH c AS (SELECT word, count(*) AS frequency
           FROM {filtered_words_sql('geotweets', where="country_code = 'US'")} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, word) AS INTEGER) AS word_rank, word, frequency
FROM c ORDER BY frequency DESC, word LIMIT 10
"""

TOP_WORDS_PER_COUNTRY_SQL = f"""
WITH c AS ({COUNTRY_WORD_COUNTS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country_code ORDER BY frequency DESC, word) AS INTEGER)
             AS word_rank FROM c)
SELECT country_code, word_rank, word, frequency FROM r WHERE word_rank <= 10
"""

PLACE_WORD_FREQUENCIES_SQL = f"""
SELECT place_name, word, count(*) AS frequency
FROM {filtered_words_sql('geotweets', 'place_name')}
GROUP BY 1, 2
"""

TOP_WORDS_PER_CITY_SQL = f"""
WITH cities AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, place_name) AS INTEGER) AS city_rank, place_name
  FROM geotweets WHERE country_code = 'US' AND place_type = 'city'
  GROUP BY place_name ORDER BY count(*) DESC, place_name LIMIT 5),
c AS ({PLACE_WORD_FREQUENCIES_SQL}),
r AS (SELECT cities.city_rank, c.place_name, c.word, c.frequency,
             CAST(row_number() OVER (PARTITION BY c.place_name ORDER BY c.frequency DESC, c.word) AS INTEGER)
             AS word_rank
      FROM c JOIN cities ON c.place_name = cities.place_name)
SELECT city_rank, place_name, word_rank, word, frequency FROM r WHERE word_rank <= 10
"""

WORD_FREQUENCIES_SQL = f"""
SELECT word, count(*) AS frequency
FROM (SELECT unnest({tokens_sql(lower_sql('tweet_text'))}) AS word FROM geotweets)
GROUP BY 1
"""

STOP_WORD_MATCHES_SQL = f"""
WITH toks AS (
  SELECT {lower_sql('tok')} AS word
  FROM (SELECT unnest({tokens_sql('tweet_text')}) AS tok FROM geotweets WHERE country_code = 'US')
  WHERE {utf16_length_sql('tok')} >= 2),
s AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL)
SELECT s.word, count(toks.word) AS removed FROM s LEFT JOIN toks ON toks.word = s.word GROUP BY 1
"""

TOP_HASHTAGS_SQL = f"""
WITH t AS (
  SELECT id, tok AS hashtag
  FROM (SELECT row_number() OVER () AS id, unnest({tokens_sql(lower_sql('tweet_text'))}) AS tok FROM geotweets)
  WHERE starts_with(tok, '#') AND length(tok) > 1),
c AS (SELECT hashtag, count(*) AS frequency, count(DISTINCT id) AS tweet_count FROM t GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, hashtag) AS INTEGER) AS rank, hashtag, frequency, tweet_count
FROM c ORDER BY frequency DESC, hashtag LIMIT 20
"""

TRENDING_HASHTAGS_SQL = f"""
WITH t AS (
  SELECT CAST(floor(utc_time / 86400000) AS INTEGER) AS d, tok AS hashtag
  FROM (SELECT utc_time, unnest({tokens_sql(lower_sql('tweet_text'))}) AS tok FROM geotweets)
  WHERE starts_with(tok, '#') AND length(tok) > 1),
c AS (SELECT d, hashtag, count(*) AS frequency FROM t GROUP BY 1, 2),
p AS (SELECT a.d, a.hashtag, a.frequency, CAST(coalesce(sum(b.frequency), 0) AS BIGINT) AS previous_frequency
      FROM c a LEFT JOIN c b ON b.hashtag = a.hashtag AND b.d BETWEEN a.d - 7 AND a.d - 1 GROUP BY 1, 2, 3),
r AS (SELECT *, 7 * frequency - previous_frequency AS rise FROM p WHERE 7 * frequency > previous_frequency)
SELECT CAST(DATE '1970-01-01' + d AS DATE) AS day,
       CAST(row_number() OVER (PARTITION BY d ORDER BY rise DESC, hashtag) AS INTEGER) AS rank,
       hashtag, frequency, previous_frequency, rise
FROM r QUALIFY rank <= 10
"""

DISTINCTIVE_WORDS_SQL = f"""
WITH c AS ({PLACE_WORD_FREQUENCIES_SQL}),
w AS (SELECT word, count(*) AS place_count FROM c GROUP BY 1),
p AS (SELECT count(*) AS places FROM (SELECT DISTINCT place_name FROM c)),
s AS (SELECT c.*, w.place_count, round(c.frequency * ln(p.places / w.place_count), 6) AS score
      FROM c JOIN w ON c.word = w.word, p WHERE w.place_count < p.places)
SELECT place_name, CAST(row_number() OVER (PARTITION BY place_name ORDER BY score DESC, word) AS INTEGER) AS word_rank,
       word, frequency, place_count, score
FROM s QUALIFY word_rank <= 10
"""

READ_STOP_WORDS_SQL = """
SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL
"""

CITY_WORDS_REPORT_SQL = f"""
SELECT city_rank, place_name || chr(9) || string_agg(word || chr(9) || CAST(frequency AS VARCHAR), chr(9)
                                                      ORDER BY word_rank) AS line
FROM ({TOP_WORDS_PER_CITY_SQL}) GROUP BY city_rank, place_name
"""
