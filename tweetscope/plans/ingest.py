"""Ingest and storage jobs: parse delivered lines, quarantine bad ones,
remove copies, merge, partition and export the message table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tweetscope.functions.time import MS_PER_DAY, MS_PER_HOUR
from tweetscope.operators import dedupe
from tweetscope.sources.store import (
    commit_version,
    committed_versions,
    finish_run,
    latest_version,
    list_subdirs,
    new_run_dir,
    next_version_dir,
    write_parquet,
)
from tweetscope.sources.tables import TWEET_COLUMNS, TWEET_SCHEMA, read_tweet_lines, read_tweets
from tweetscope.sources.tsv import (
    PARSED_LINES_SQL,
    REJECTED_LINES_SQL,
    VALID_LINES_SQL,
    parse_lines,
    read_tweet_tsv,
    rejected,
    tweet_tsv_lines,
    valid_tweets,
    write_text_lines,
)

# Rows per written file when a partitioned table is stored; a country larger
# than this is spread over several writer tasks instead of one.
ROWS_PER_FILE = 5_000_000
COUNTRY_FOLDER = "country"


def marked_lines(lines: DataFrame) -> DataFrame:
    """Parsed ``lines`` to be stored by ``is_rejected``, the valid and the quarantined side by side."""
    bad = F.col("reason").isNotNull()
    # A valid line's text is in its fields already.
    return parse_lines(lines).withColumn("line", F.when(bad, F.col("line"))).withColumn("is_rejected", bad.cast("int"))


def split_lines(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed table, quarantine) of stored ``marked_lines``."""
    return valid_tweets(stored.where("is_rejected = 0")), rejected(stored.where("is_rejected = 1"))


def ingest_lines(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines`` once and write the typed table and the quarantine under ``root``.

    Returns (typed, quarantine) read back from the written tables.
    """
    return split_lines(write_parquet(marked_lines(lines), f"{root}/lines", ("is_rejected",)))


def ingest_tweet_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of every valid delivered line, with file_name and line_no."""
    run = new_run_dir(spark, "ingest_tweet_lines", out_dir)
    typed, _ = ingest_lines(read_tweet_lines(spark, tables_dir), run)
    finish_run(spark, run)
    return typed


def rejected_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine: each invalid delivered line verbatim with its reason."""
    bad = rejected(parse_lines(read_tweet_lines(spark, tables_dir)))
    run = new_run_dir(spark, "rejected_lines", out_dir)
    stored = write_parquet(bad, f"{run}/rejected")
    finish_run(spark, run)
    return stored


def file_verdicts(parsed: DataFrame) -> DataFrame:
    """Per delivered file: its lines, its invalid lines, whether it may be loaded, and its first fault."""
    bad = F.col("reason").isNotNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(bad, F.lit(1))).alias("bad_count"),
        F.min(F.when(bad, F.struct("line_no", "reason"))).alias("_first"),
    ).select("file_name", "line_count", "bad_count", (F.col("bad_count") == 0).alias("loaded"),
             F.col("_first.line_no").alias("first_bad_line_no"), F.col("_first.reason").alias("first_bad_reason"))


def strict_load(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Load files all or nothing: (typed table, ``file_verdicts``), both written under ``root``.

    The typed table holds every line of the files without a fault and none of
    the others. Only the verdicts, one row for each file, are joined back to
    the lines.
    """
    parsed = parse_lines(lines)
    verdicts = write_parquet(file_verdicts(parsed), f"{root}/files")
    good = verdicts.where("loaded").select(F.col("file_name").alias("_file"))
    typed = valid_tweets(parsed).join(good, F.col("file_name").eqNullSafe(F.col("_file")), "left_semi")
    return write_parquet(typed, f"{root}/tweets"), verdicts


def strict_file_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the delivered files without a fault; every file's verdict and first fault."""
    run = new_run_dir(spark, "strict_file_load", out_dir)
    _, verdicts = strict_load(read_tweet_lines(spark, tables_dir), run)
    finish_run(spark, run)
    return verdicts


def late_lines(valid: DataFrame) -> DataFrame:
    """Per file: valid lines, lines posted before the file's arrival hour, worst lateness.

    The arrival hour is the ``YYYYMMDD-HH`` stamp before ``.tsv`` in the file
    name, in UTC. Lines of a file without a stamp are never late.
    """
    stamp = F.regexp_extract("file_name", r"(\d{8})-(\d{2})\.tsv$", 0)
    day = F.try_to_date(F.substring(stamp, 1, 8), "yyyyMMdd")
    hour = F.substring(stamp, 10, 2).try_cast("long")
    start = F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long") * MS_PER_DAY + hour * MS_PER_HOUR
    timed = valid.select("file_name", "utc_time", start.alias("_start"))
    late = F.col("utc_time") < F.col("_start")
    return timed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
        F.max(F.when(late, F.col("_start") - F.col("utc_time"))).alias("max_lateness_ms"),
    )


def late_lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: valid lines, lines posted before its arrival hour, worst lateness."""
    return late_lines(valid_tweets(parse_lines(read_tweet_lines(spark, tables_dir))))


def dedupe_tweets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the message table with every repeated delivery removed."""
    result = dedupe.dedupe_tweets(read_tweets(spark, tables_dir))
    run = new_run_dir(spark, "dedupe_tweets", out_dir)
    stored = write_parquet(result, run)
    finish_run(spark, run)
    return stored


def duplicate_tweet_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of repeated deliveries with their number of copies."""
    return dedupe.duplicate_tweet_report(read_tweets(spark, tables_dir))


# The stored message table has a folder for each UTC day; days this far apart
# share one, so stray times never make more folders than this.
DAY_FOLDERS = 1024


def _day_folder() -> Column:
    return F.pmod(F.floor(F.col("utc_time") / MS_PER_DAY), F.lit(DAY_FOLDERS)).cast("int")


def stored_tweets(spark: SparkSession, root: str, days: list[int | None] | None = None) -> DataFrame:
    """The stored message table, or only its rows in the day folders ``days``.

    A merge only ever adds rows, so each version holds just the rows its
    merge added, and nothing already stored is rewritten. Versions and days are
    both partitions of one table; those not committed are never read.
    """
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], TWEET_SCHEMA)
    schema = StructType([*TWEET_SCHEMA.fields, StructField("version", StringType()), StructField("day", IntegerType())])
    rows = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/tweets").where(F.col("version").isin(versions))
    if days is not None:
        known = F.col("day").isin([d for d in days if d is not None])
        rows = rows.where(known | F.col("day").isNull() if None in days else known)
    return rows.select(*TWEET_COLUMNS)


def _write_day_folders(rows: DataFrame, version: str) -> str:
    """Write ``rows`` as the part of the stored table that ``version`` adds; returns its folder."""
    root, name = version.rsplit("/", 1)
    path = f"{root}/tweets/version={name}"
    # Rebalancing gives a small day one file and splits a large one among tasks.
    rows.withColumn("day", _day_folder()).hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(path)
    return path


def store_tweets(tweets: DataFrame, root: str) -> None:
    """Start the stored message table under ``root`` with ``tweets``, without their copies."""
    first = next_version_dir(tweets.sparkSession, root)
    _write_day_folders(dedupe.dedupe_tweets(tweets), first)
    commit_version(tweets.sparkSession, first)


def merge_into(spark: SparkSession, root: str, source: DataFrame) -> DataFrame:
    """Upsert ``source`` rows into the stored message table under ``root``.

    The stored table is kept free of copies, so a merge anti-joins the
    distinct new rows against the days they fall on and commits only the rows
    it lacks as a new version. Merging the same rows again finds nothing to add and commits
    nothing; a merge stopped before its commit leaves an ignored folder.
    """
    days = [r[0] for r in source.select(_day_folder()).distinct().collect()]  # DAY_FOLDERS at most
    added = dedupe.new_rows(source, stored_tweets(spark, root, days))
    version = next_version_dir(spark, root)
    if list_subdirs(spark, _write_day_folders(added, version)):
        commit_version(spark, version)
    return stored_tweets(spark, root)


def merge_tweet_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      state_dir: str | None = None) -> DataFrame:
    """Upsert the valid delivered lines into the stored message table.

    The table lives in ``state_dir`` (a new folder if not given) and starts
    as the message table without copies.
    """
    root = state_dir or new_run_dir(spark, "merge_tweet_lines", out_dir)
    if not committed_versions(spark, root):
        store_tweets(read_tweets(spark, tables_dir), root)
    source = valid_tweets(parse_lines(read_tweet_lines(spark, tables_dir)), keep=())
    return merge_into(spark, root, source)


def partition_by_country(tweets: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``tweets`` in one folder per country code, spreading big countries.

    A country gets one file per ``rows_per_file`` rows. The files of all
    countries are numbered through and each is written by its own task, so a
    country holding half the table is written by many tasks while a small one
    stays in one file. Folders are named ``country==CODE``: the sign in front
    tells the empty code from a missing one, and the files keep all 13 columns.
    """
    sizes = tweets.groupBy("country_code").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))).cast("int").alias("_files")
    )
    # One row per country: a single window numbers the files.
    before = Window.orderBy("country_code").rowsBetween(Window.unboundedPreceding, -1)
    numbered = sizes.withColumn("_first", F.coalesce(F.sum("_files").over(before), F.lit(0)).cast("int"))
    small = write_parquet(numbered.withColumnRenamed("country_code", "_code"), f"{path}-sizes")
    total = small.agg(F.sum("_files")).first()[0] or 1
    file_number = F.col("_first") + F.pmod(F.xxhash64(*TWEET_COLUMNS), F.col("_files")).cast("int")
    (
        tweets.join(small, tweets["country_code"].eqNullSafe(small["_code"]))
        .repartitionById(int(total), file_number)
        .select(*TWEET_COLUMNS, F.concat(F.lit("="), "country_code").alias(COUNTRY_FOLDER))
        .write.mode("errorifexists")
        .partitionBy(COUNTRY_FOLDER)
        .parquet(path)
    )


def read_country_partitions(spark: SparkSession, path: str, country_code: str | None = None) -> DataFrame:
    """The table written by ``partition_by_country``, or only one country's folder of it."""
    schema = StructType([*TWEET_SCHEMA.fields, StructField(COUNTRY_FOLDER, StringType())])
    stored = spark.read.schema(schema).parquet(path)
    if country_code is not None:
        stored = stored.where(F.col(COUNTRY_FOLDER) == f"={country_code}")
    return stored.select(*TWEET_COLUMNS)


def partition_tweets_by_country(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the table partitioned by country code; rows written per partition."""
    run = new_run_dir(spark, "partition_tweets_by_country", out_dir)
    partition_by_country(read_tweets(spark, tables_dir), f"{run}/tweets")
    finish_run(spark, run)
    back = read_country_partitions(spark, f"{run}/tweets")
    return back.groupBy("country_code").agg(F.count(F.lit(1)).alias("tweet_count"))


def tsv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the table as headerless TSV, then read it back with the 13-column schema."""
    path = new_run_dir(spark, "tsv_roundtrip", out_dir)
    write_text_lines(tweet_tsv_lines(read_tweets(spark, tables_dir)), path, single_file=False)
    finish_run(spark, path)
    return read_tweet_tsv(spark, path)


# -- running counts kept current as files arrive -----------------------------


def update_country_counts(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Add the valid lines of not yet processed files to the stored counts.

    Each committed version under ``root`` holds ``counts`` (country_name,
    tweet_count; one row per country, rewritten each update) and ``files``
    (the file names that version processed; the processed set is the union
    over versions, so it is only ever appended to). Counts and file names
    are committed together, so a restart neither skips nor recounts a file.
    Returns the stored counts after the update.
    """
    current = latest_version(spark, root)
    if current is None:
        counts = spark.createDataFrame([], "country_name string, tweet_count bigint")
    else:
        counts = spark.read.parquet(f"{current}/counts")
    done = [f"{root.rstrip('/')}/{v}/files" for v in committed_versions(spark, root)]
    files = (
        spark.read.schema("file_name string").parquet(*done)
        if done
        else spark.createDataFrame([], "file_name string")
    )
    fresh = lines.join(files, "file_name", "left_anti")
    if fresh.limit(1).count() == 0:
        return counts
    valid = valid_tweets(parse_lines(fresh))
    batch = valid.groupBy("country_name").agg(F.count(F.lit(1)).alias("tweet_count"))
    merged = counts.unionByName(batch).groupBy("country_name").agg(
        F.sum("tweet_count").cast("bigint").alias("tweet_count")
    )
    version = next_version_dir(spark, root)
    out = write_parquet(merged, f"{version}/counts")
    write_parquet(fresh.select("file_name").distinct(), f"{version}/files")
    commit_version(spark, version)
    return out


def incremental_tweets_per_country(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                   state_dir: str | None = None) -> DataFrame:
    """Apply the delivered files to a stored per-country count table.

    All files not yet recorded form one batch; applying the same files again
    finds them recorded and changes nothing. The counts live in ``state_dir``
    (a new folder if not given).
    """
    root = state_dir or new_run_dir(spark, "incremental_tweets_per_country", out_dir)
    result = update_country_counts(spark, root, read_tweet_lines(spark, tables_dir))
    return result.orderBy(F.desc("tweet_count"), F.asc("country_name"))


# SQL statements (DuckDB dialect, tables as views under their names) of what
# the ingest jobs return, built on the statement of the line rules.
INGEST_TWEET_LINES_SQL = VALID_LINES_SQL

QUARANTINE_SQL = REJECTED_LINES_SQL

STRICT_FILE_LOAD_SQL = f"""
SELECT file_name, count(*) AS line_count, count(reason) AS bad_count, count(reason) = 0 AS loaded,
       min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line_no,
       arg_min(reason, line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_reason
FROM ({PARSED_LINES_SQL}) GROUP BY 1
"""

LATE_LINES_PER_FILE_SQL = f"""
WITH v AS ({VALID_LINES_SQL}),
t AS (
  SELECT file_name, utc_time,
         date_diff('day', DATE '1970-01-01',
                   CAST(try_strptime(regexp_extract(file_name, '(\\d{{8}})-(\\d{{2}})\\.tsv$', 1), '%Y%m%d') AS DATE))
           * 86400000
         + TRY_CAST(regexp_extract(file_name, '(\\d{{8}})-(\\d{{2}})\\.tsv$', 2) AS BIGINT) * 3600000 AS start
  FROM v)
SELECT file_name, count(*) AS valid_lines, count(*) FILTER (WHERE utc_time < start) AS late_lines,
       max(start - utc_time) FILTER (WHERE utc_time < start) AS max_lateness_ms
FROM t GROUP BY 1
"""

INCREMENTAL_TWEETS_PER_COUNTRY_SQL = f"""
SELECT country_name, count(*) AS tweet_count FROM ({VALID_LINES_SQL}) GROUP BY 1
"""

MERGE_TWEET_LINES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {', '.join(TWEET_COLUMNS)} FROM geotweets
  UNION ALL
  SELECT {', '.join(TWEET_COLUMNS)} FROM ({VALID_LINES_SQL}))
"""

TSV_ROUNDTRIP_SQL = f"""
SELECT {', '.join("coalesce(language, '') AS language" if c == "language" else c for c in TWEET_COLUMNS)}
FROM geotweets
"""
