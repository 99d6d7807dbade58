"""A message table kept current from posts, edits, deletions and restorations.

Changes may arrive late, twice or out of order: the one with the highest number
is a message's state. The table is a set of files, each holding messages with
neighbouring ids, and every version lists the files it consists of. A batch of
changes rewrites only the files that hold one of its messages. A deletion leaves
the message's id and change number, so that older changes arriving later don't
bring it back, and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tweetscope.sources.store import commit_version, is_committed, latest_version, new_run_dir, version_dir, write_parquet
from tweetscope.sources.tables import TWEET_COLUMNS, TWEET_FIELDS
from tweetscope.streaming.common import run_until_caught_up, table_stream

_KEY = [StructField("message_id", LongType()), StructField("change_no", IntegerType()), StructField("change", StringType())]
CHANGE_SCHEMA = StructType(_KEY + [StructField("change_time", LongType())] + [StructField(n, t) for n, t in TWEET_FIELDS])
STATE_SCHEMA = StructType(_KEY + [StructField(n, t) for n, t in TWEET_FIELDS])


def newest_changes(changes: DataFrame) -> DataFrame:
    """The last change of each message; of a deletion only its number."""
    content = F.when(F.col("change").eqNullSafe("delete"), F.lit(None)).otherwise(F.struct(*TWEET_COLUMNS))
    state = F.struct("change_no", "change", content.alias("message"))
    return changes.groupBy("message_id").agg(F.max_by(state, "change_no").alias("state")).select(
        "message_id", "state.change_no", "state.change", "state.message.*")


def _stored_files(spark: SparkSession, root: str) -> list[str]:
    version = latest_version(spark, root)
    return [row["path"] for row in spark.read.parquet(f"{version}/files").collect()] if version else []


def _read_states(spark: SparkSession, files: list[str]) -> DataFrame:
    if not files:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(*files)


def apply_changes(spark: SparkSession, root: str, changes: DataFrame, number: int) -> None:
    """Commit version ``number`` of the table under ``root``, with ``changes`` applied.

    A version that exists is left alone, so a batch repeated after a stop counts once.
    """
    if is_committed(spark, root, number):
        return
    version = version_dir(root, number)
    new = write_parquet(newest_changes(changes), f"{version}/changes")
    files = _stored_files(spark, root)
    held = _read_states(spark, files).select("message_id", F.col("_metadata.file_path").alias("path")) if files else None
    touched = {r["path"] for r in held.join(new, "message_id", "left_semi").select("path").distinct().collect()} if files else set()
    merged = newest_changes(_read_states(spark, sorted(touched)).unionByName(new))
    written = write_parquet(merged.repartitionByRange("message_id"), f"{version}/messages")
    paths = [r["path"] for r in written.select(F.col("_metadata.file_path").alias("path")).distinct().collect()]
    kept = [path for path in files if path not in touched]
    write_parquet(spark.createDataFrame([(p,) for p in kept + paths], "path string"), f"{version}/files")
    commit_version(spark, version)


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """All messages that aren't deleted, with the number of their last change."""
    states = _read_states(spark, _stored_files(spark, root))
    return states.where(~F.col("change").eqNullSafe("delete")).drop("change")


def changes_stream(changes: DataFrame, root: str) -> None:
    """Apply every batch of a stream of changes to the stored table."""
    query = (
        changes.writeStream
        .foreachBatch(lambda batch, batch_id: apply_changes(batch.sparkSession, f"{root}/table", batch, batch_id + 1))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def apply_message_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          state_dir: str | None = None) -> DataFrame:
    """The message table after all changes that have arrived."""
    root = state_dir or new_run_dir(spark, "apply_message_changes", out_dir)
    changes_stream(table_stream(spark, tables_dir, "message_changes", CHANGE_SCHEMA), root)
    return read_messages(spark, f"{root}/table")


# SQL statement (DuckDB dialect) of the messages after all changes.
MESSAGES_AFTER_CHANGES_SQL = f"""
SELECT message_id, change_no, {', '.join(TWEET_COLUMNS)}
FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY change_no DESC) AS newest FROM message_changes)
WHERE newest = 1 AND change IS DISTINCT FROM 'delete'
"""
