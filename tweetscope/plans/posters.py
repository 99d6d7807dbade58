"""Jobs over each poster's messages in order of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetscope.operators import posters
from tweetscope.sources.store import (
    BASE_MARKER,
    COMPACT_AFTER,
    commit_version,
    committed_versions,
    new_run_dir,
    next_version_dir,
    read_deltas,
    since_base,
    touch,
    write_parquet,
)
from tweetscope.sources.tables import TWEET_COLUMNS, read_tweet_lines, read_tweets
from tweetscope.sources.tsv import VALID_LINES_SQL, parse_lines, valid_tweets

_SEEN = "username string, utc_time bigint, user_screen_name string"
_HISTORY = "username string, user_screen_name string, valid_from bigint, valid_to bigint, version int"

POSTER_HISTORY_SQL = posters.NAME_HISTORY_SQL.format(
    rows=f"(SELECT {', '.join(TWEET_COLUMNS)} FROM geotweets UNION ALL SELECT {', '.join(TWEET_COLUMNS)} FROM ({VALID_LINES_SQL}))")


def offsets_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message table with missing time zone offsets taken from each poster's latest earlier message."""
    return posters.fill_offsets(read_tweets(spark, tables_dir))


def update_name_history(spark: SparkSession, root: str, tweets: DataFrame) -> None:
    """Take messages into the stored history of display names, in any order and as often as they come.

    Each version stores the names newly seen and the whole history of the
    posters they belong to, so a late message may split, extend or join the
    intervals of its poster, and all other posters' rows stay untouched. Every
    ``COMPACT_AFTER`` versions one holds everything again.
    """
    paths = since_base(spark, root)
    version = next_version_dir(spark, root)
    number = int(version.rsplit("/", 1)[1].split("-")[1])
    new = write_parquet(posters.names_seen(tweets), f"{version}/new")
    stored = read_deltas(spark, paths, "seen", _SEEN)
    compact = len(paths) >= COMPACT_AFTER
    if not compact:
        stored = stored.join(new.select("username").distinct(), "username", "left_semi")
    seen = posters.names_seen(stored.unionByName(new))
    if compact:
        seen = write_parquet(seen, f"{version}/seen")
        touch(spark, f"{version}/{BASE_MARKER}")
    else:
        write_parquet(new, f"{version}/seen")
    write_parquet(posters.name_history(seen).withColumn("version", F.lit(number)), f"{version}/history")
    commit_version(spark, version)


def read_name_history(spark: SparkSession, root: str) -> DataFrame:
    """The current history: each poster's rows from the last version that holds the poster."""
    rows = read_deltas(spark, since_base(spark, root), "history", _HISTORY)
    latest = F.max("version").over(Window.partitionBy("username"))
    return rows.withColumn("_latest", latest).where("version = _latest").drop("version", "_latest")


def poster_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None, state_dir: str | None = None) -> DataFrame:
    """Display names of every poster with the time each was valid, updated with the delivered lines.

    The history lives in ``state_dir`` (a new folder if not given) and is built
    from the message table only if none is stored there yet.
    """
    root = state_dir or new_run_dir(spark, "poster_history", out_dir)
    if not committed_versions(spark, root):
        update_name_history(spark, root, read_tweets(spark, tables_dir))
    update_name_history(spark, root, valid_tweets(parse_lines(read_tweet_lines(spark, tables_dir)), keep=()))
    return read_name_history(spark, root)
