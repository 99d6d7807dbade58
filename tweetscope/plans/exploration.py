"""Exploration jobs over a folder of tables.

Each function takes ``(spark, tables_dir)``. The seven classic reports
(profile, countries, centroids, peak hours, cities, top words, city words)
write a headerless tab-separated report; ``exploration_reports`` runs all
seven into one output folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.operators import geo, hashtags, hours, nearest, network, profile, reports, words
from tweetscope.plans.output import columns_report, publish
from tweetscope.sources.store import (
    commit_version,
    finish_run,
    new_run_dir,
    next_version_dir,
    remove_version,
    write_parquet,
)
from tweetscope.sources.tables import TWEET_COLUMNS, read_stop_word_table, read_tweet_lines, read_tweets
from tweetscope.sources.tsv import VALID_LINES_SQL, parse_lines, valid_tweets, write_text_lines


def _line_report(result: DataFrame) -> DataFrame:
    return result.withColumnRenamed("line", "value")


# -- the seven classic reports ------------------------------------------------


def corpus_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Eleven whole-table statistics in one scan, written as the corpus report."""
    result = profile.corpus_profile(read_tweets(spark, tables_dir))

    def layout(r: DataFrame) -> DataFrame:
        return _line_report(reports.profile_report(r))

    return publish(result, "corpus_profile", layout, out_dir=out_dir, report_order=("line_no",))


def tweets_per_country(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows per country name, busiest first, written as a TSV report."""
    result = geo.tweets_per_country(read_tweets(spark, tables_dir))
    return publish(result, "tweets_per_country", columns_report("country_name", "tweet_count"),
                   (F.desc("tweet_count"), F.asc("country_name")), out_dir)


def country_centroids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean coordinates of country names with more than ten rows, as a TSV report."""
    result = geo.country_centroids(read_tweets(spark, tables_dir))
    return publish(result, "country_centroids", columns_report("country_name", "latitude", "longitude"),
                   out_dir=out_dir)


def peak_local_hour(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Busiest local hour per country name, as a TSV report ordered by name."""
    result = geo.peak_local_hour(read_tweets(spark, tables_dir))
    return publish(result, "peak_local_hour", columns_report("country_name", "hour", "tweet_count"),
                   (F.asc("country_name"),), out_dir)


def tweets_per_city(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows per US city name, busiest first, as a TSV report."""
    result = geo.tweets_per_city(read_tweets(spark, tables_dir))
    return publish(result, "tweets_per_city", columns_report("place_name", "tweet_count"),
                   (F.desc("tweet_count"), F.asc("place_name")), out_dir)


def top_words(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten commonest non-stop words of US rows, as ``word<TAB>frequency`` lines."""
    result = words.top_words(read_tweets(spark, tables_dir), read_stop_word_table(spark, tables_dir))
    return publish(result, "top_words", columns_report("word", "frequency"), (F.asc("word_rank"),), out_dir)


def top_words_per_city(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top ten words of the five busiest US cities, written as one line per city."""
    result = words.top_words_per_city(read_tweets(spark, tables_dir), read_stop_word_table(spark, tables_dir))

    def layout(r: DataFrame) -> DataFrame:
        return reports.city_words_report(r).withColumnRenamed("line", "value")

    return publish(result, "top_words_per_city", layout, (F.asc("city_rank"),), out_dir).orderBy(
        "city_rank", "word_rank"
    )


def sql_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First nine profile statistics through SQL over a view named ``tweets``."""
    return profile.sql_profile(spark, read_tweets(spark, tables_dir), "tweets")


def profile_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The profile as eleven text lines, written as one file in line order."""
    lines = reports.profile_report(profile.corpus_profile(read_tweets(spark, tables_dir)))
    return publish(lines, "profile_report", _line_report, (F.asc("line_no"),), out_dir)


def city_words_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One line per busy US city with its ranked words, written as one file."""
    ranked = words.top_words_per_city(read_tweets(spark, tables_dir), read_stop_word_table(spark, tables_dir))
    return publish(reports.city_words_report(ranked), "city_words_report", _line_report,
                   (F.asc("city_rank"),), out_dir)


EXPLORATION_REPORTS = [
    "corpus_profile",
    "tweets_per_country",
    "country_centroids",
    "peak_local_hour",
    "tweets_per_city",
    "top_words",
    "top_words_per_city",
]


def exploration_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the seven exploration reports into one new output folder.

    Returns ``report, lines``: the number of lines each written file holds,
    counted from the files themselves.
    """
    run = new_run_dir(spark, "exploration_reports", out_dir)
    tweets, stop_words = read_tweets(spark, tables_dir), read_stop_word_table(spark, tables_dir)
    counts = store_counts(report_counts(tweets, stop_words), f"{run}/counts", SHARED_COUNTS)
    write_reports(tweets, stop_words, run, counts)
    finish_run(spark, run)
    return report_lines(spark, run)


# The counts that several reports are made of.
SHARED_COUNTS = ("country_hours", "cities")
COUNT_KEYS = {"country_hours": ("country_name", "hour"), "cities": ("place_name",), "words": ("word",)}


def report_counts(tweets: DataFrame, stop_words: DataFrame) -> dict[str, DataFrame]:
    """Counts that the country reports, the city list and the top words are made of."""
    return {
        "country_hours": geo.country_hour_sums(tweets),
        "cities": geo.tweets_per_city(tweets),
        "words": words.word_counts_of_country(tweets, stop_words),
    }


def add_counts(counts: dict[str, DataFrame], more: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``report_counts`` of two sets of messages together, from those of each."""
    total = {}
    for name, keys in COUNT_KEYS.items():
        both = counts[name].unionByName(more[name])
        total[name] = both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in both.columns if c not in keys])
    return total


def store_counts(counts: dict[str, DataFrame], path: str, names: Iterable[str] = tuple(COUNT_KEYS)) -> dict[str, DataFrame]:
    """The counts with those in ``names`` written under the new folder ``path`` and read back."""
    return counts | {name: write_parquet(counts[name], f"{path}/{name}") for name in names}


def write_reports(tweets: DataFrame, stop_words: DataFrame, path: str, counts: dict[str, DataFrame]) -> None:
    """Write the seven exploration reports, each to the folder of its name under ``path``.

    ``counts`` are the ``report_counts`` of the messages, at least the shared ones stored.
    """
    countries, centroids, peaks = geo.country_reports(counts["country_hours"])
    cols = columns_report
    jobs = {
        "corpus_profile": (_line_report(reports.profile_report(profile.corpus_profile(tweets))), ("line_no",)),
        "tweets_per_country": (
            cols("country_name", "tweet_count")(countries),
            (F.desc("tweet_count"), F.asc("country_name")),
        ),
        "country_centroids": (cols("country_name", "latitude", "longitude")(centroids), ()),
        "peak_local_hour": (cols("country_name", "hour", "tweet_count")(peaks), ("country_name",)),
        "tweets_per_city": (
            cols("place_name", "tweet_count")(counts["cities"]),
            (F.desc("tweet_count"), F.asc("place_name")),
        ),
        "top_words": (cols("word", "frequency")(words.top_words(tweets, stop_words, counts=counts["words"])), ("word_rank",)),
        "top_words_per_city": (
            _line_report(reports.city_words_report(
                words.top_words_per_city(tweets, stop_words, city_counts=counts["cities"]))),
            ("city_rank",),
        ),
    }
    for name in EXPLORATION_REPORTS:
        lines, order = jobs[name]
        write_text_lines(lines, f"{path}/{name}", order_by=order)


def report_lines(spark: SparkSession, path: str) -> DataFrame:
    """``report, lines``: how many lines each of the seven reports under ``path`` holds."""
    names = spark.range(1).select(F.explode(F.array(*[F.lit(name) for name in EXPLORATION_REPORTS])).alias("report"))
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    written = spark.read.text([f"{path}/{name}" for name in EXPLORATION_REPORTS]).groupBy(folder.alias("report")).agg(
        F.count(F.lit(1)).alias("lines"))
    # An empty report has no line that would name it.
    return names.join(written, "report", "left").select("report", F.coalesce("lines", F.lit(0)).alias("lines"))


def publish_reports(tweets: DataFrame, stop_words: DataFrame, path: str, counts: dict[str, DataFrame]) -> str:
    """Publish the seven reports of ``tweets`` under ``path``, in place of those published there before.

    The reports are written as a new version that readers see (``latest_version``)
    once all seven are complete, so they never find old and new ones mixed.
    Returns the version's folder. ``counts`` as for ``write_reports``.
    """
    spark = tweets.sparkSession
    version = next_version_dir(spark, path)
    write_reports(tweets, stop_words, version, counts)
    commit_version(spark, version)
    return version


def republish_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      reports_dir: str | None = None) -> DataFrame:
    """Publish the seven reports, take in the delivered lines and publish them anew at the same path.

    ``report, lines_before, lines_after``: the lines of each report after the
    first and the second publication. The reports stand under ``reports_dir`` (a
    folder of the run if not given); those of the first publication are
    removed once the second is complete, while versions that other runs left
    there stay and are no longer current.

    The second publication adds the counts of the delivered lines to those of
    the first. Only the profile and the words of the busiest cities, which may
    be others by then, are taken from all messages again.
    """
    run = new_run_dir(spark, "republish_reports", out_dir)
    path = reports_dir or f"{run}/reports"
    tweets, stop_words = read_tweets(spark, tables_dir), read_stop_word_table(spark, tables_dir)
    counts = store_counts(report_counts(tweets, stop_words), f"{run}/counts_before")
    first = publish_reports(tweets, stop_words, path, counts)
    before = write_parquet(report_lines(spark, first), f"{run}/lines_before")
    delivered = write_parquet(valid_tweets(parse_lines(read_tweet_lines(spark, tables_dir)), keep=()), f"{run}/delivered")
    counts = store_counts(add_counts(counts, report_counts(delivered, stop_words)), f"{run}/counts_after", SHARED_COUNTS)
    second = publish_reports(tweets.unionByName(delivered), stop_words, path, counts)
    remove_version(spark, first)
    finish_run(spark, run)
    return before.withColumnRenamed("lines", "lines_before").join(
        report_lines(spark, second).withColumnRenamed("lines", "lines_after"), "report")


# -- further analyses (returned, not written) ---------------------------------


def country_code_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean coordinates per country code with more than ten rows, so localized names fall together."""
    return geo.country_code_centroids(read_tweets(spark, tables_dir))


def country_name_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country_name spelling per country code, most used first."""
    return geo.country_name_aliases(read_tweets(spark, tables_dir))


def country_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per country name and local hour of day (rows with a known offset)."""
    return geo.country_hour_counts(read_tweets(spark, tables_dir))


def city_peak_local_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest local hour of each US city, with the hour's and the city's rows."""
    return geo.city_peak_local_hour(read_tweets(spark, tables_dir))


def country_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct posters and distinct country names per country code."""
    return geo.country_user_counts(read_tweets(spark, tables_dir))


def approx_country_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and sketch-estimated distinct posters per country code."""
    return geo.approx_country_user_counts(read_tweets(spark, tables_dir))


def country_bounding_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent coordinate extremes per country code."""
    return geo.country_bounding_boxes(read_tweets(spark, tables_dir))


def country_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean UTF-16 text length and mean token count per country code."""
    return geo.country_text_stats(read_tweets(spark, tables_dir))


def tweets_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct posters per language (null its own row), busiest first."""
    return geo.tweets_per_language(read_tweets(spark, tables_dir))


def tweets_per_place_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct place names per (country code, place type)."""
    return geo.tweets_per_place_type(read_tweets(spark, tables_dir))


def place_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog of places: rows, posters, first and last post time."""
    return geo.place_activity(read_tweets(spark, tables_dir))


def top_cities_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest city names of every country code."""
    return geo.top_cities_per_country(read_tweets(spark, tables_dir))


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten posters with most rows, with their country and place spread."""
    return geo.top_users(read_tweets(spark, tables_dir))


def daily_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct posters per country code and UTC day."""
    return geo.daily_country_counts(read_tweets(spark, tables_dir))


def place_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place names used in more than one country code or place type."""
    return geo.place_name_collisions(read_tweets(spark, tables_dir))


def approx_corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus profile with sketch-based distinct counts."""
    return profile.approx_corpus_profile(read_tweets(spark, tables_dir))


def text_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per text length in UTF-16 code units."""
    return profile.text_length_histogram(read_tweets(spark, tables_dir))


def words_per_tweet_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per token count."""
    return profile.words_per_tweet_histogram(read_tweets(spark, tables_dir))


def tweet_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each of nine data-quality checks."""
    return profile.tweet_quality_checks(read_tweets(spark, tables_dir))


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word list as a one-column table, each distinct entry verbatim."""
    from tweetscope.sources.tables import distinct_stop_words

    return distinct_stop_words(read_stop_word_table(spark, tables_dir))


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every lower-cased token, unfiltered."""
    return words.word_frequencies(read_tweets(spark, tables_dir))


def stop_word_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US word occurrences removed by each distinct stop-word entry."""
    return words.stop_word_matches(read_tweets(spark, tables_dir), read_stop_word_table(spark, tables_dir))


def country_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered word counts of every country code."""
    return words.country_word_counts(read_tweets(spark, tables_dir), read_stop_word_table(spark, tables_dir))


def top_words_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten commonest filtered words of every country code."""
    return words.top_words_per_country(read_tweets(spark, tables_dir), read_stop_word_table(spark, tables_dir))


def place_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered word counts of every place name."""
    return words.place_word_frequencies(read_tweets(spark, tables_dir), read_stop_word_table(spark, tables_dir))


def top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty commonest hashtags with their rows."""
    return words.top_hashtags(read_tweets(spark, tables_dir))


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day the ten hashtags that rose most above their week before."""
    return words.trending_hashtags(read_tweets(spark, tables_dir))


def distinctive_words_per_place(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten words that most set each place's messages apart from other places."""
    counted = write_parquet(place_word_frequencies(spark, tables_dir),
                            f"{new_run_dir(spark, 'distinctive_words_per_place', out_dir)}/frequencies")
    return words.distinctive_words(counted)


def place_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How posters move between places, from their consecutive messages."""
    return geo.place_flows(read_tweets(spark, tables_dir))


def map_density_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and posters per map cell at eleven levels, for a zoomable density map."""
    return geo.map_density_levels(read_tweets(spark, tables_dir))


def nearest_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three places nearest to each message position, to suggest or check a message's place."""
    tweets = read_tweets(spark, tables_dir)
    positions = nearest.on_globe(tweets).select("latitude", "longitude").distinct()
    return nearest.nearest_places(positions, nearest.place_centres(tweets))


def unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a country's messages lie far outside their usual range: events and collector outages."""
    return hours.unusual_hours(read_tweets(spark, tables_dir))


def place_importance(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Importance of each place in the network of posters' moves."""
    flows = geo.place_flows(read_tweets(spark, tables_dir))
    return network.place_importance(flows, new_run_dir(spark, "place_importance", out_dir))


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many posters each pair of places shares."""
    return network.audience_overlap(read_tweets(spark, tables_dir))


def hashtag_sets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sets of hashtags that are often used together in one message."""
    return hashtags.hashtag_sets(read_tweets(spark, tables_dir), new_run_dir(spark, "hashtag_sets", out_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ten commonest US words from a fixed-size sketch."""
    return words.approx_top_words(read_tweets(spark, tables_dir), read_stop_word_table(spark, tables_dir))


# SQL statements (DuckDB dialect) of the line counts of the seven reports,
# for the message table and before and after the delivered lines join it.
EXPLORATION_REPORTS_SQL = f"""
SELECT 'corpus_profile' AS report, CAST(11 AS BIGINT) AS lines
UNION ALL SELECT 'tweets_per_country', count(*) FROM ({geo.TWEETS_PER_COUNTRY_SQL})
UNION ALL SELECT 'country_centroids', count(*) FROM ({geo.COUNTRY_CENTROIDS_SQL})
UNION ALL SELECT 'peak_local_hour', count(*) FROM ({geo.PEAK_LOCAL_HOUR_SQL})
UNION ALL SELECT 'tweets_per_city', count(*) FROM ({geo.TWEETS_PER_CITY_SQL})
UNION ALL SELECT 'top_words', count(*) FROM ({words.TOP_WORDS_SQL})
UNION ALL SELECT 'top_words_per_city', count(*) FROM ({words.CITY_WORDS_REPORT_SQL})
"""

REPUBLISH_REPORTS_SQL = f"""
WITH enlarged AS (
  SELECT {', '.join(TWEET_COLUMNS)} FROM geotweets
  UNION ALL
  SELECT {', '.join(TWEET_COLUMNS)} FROM ({VALID_LINES_SQL}))
SELECT b.report, b.lines AS lines_before, a.lines AS lines_after
FROM ({EXPLORATION_REPORTS_SQL}) b JOIN ({EXPLORATION_REPORTS_SQL.replace('geotweets', 'enlarged')}) a ON a.report = b.report
"""
