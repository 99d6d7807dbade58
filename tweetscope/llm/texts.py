"""Helpers shared by the text operators: ASCII word rules and batch mapping."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tweetscope.sources.store import output_root, write_parquet

# The white space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return. ``bytes.split()`` splits at exactly these.
SPACES = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text column (null and empty: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def map_columns(
    df: DataFrame,
    make: Callable[[], Callable[[dict[str, list]], dict[str, list]]],
    inputs: list[str],
    added: str,
    drop: tuple[str, ...] = (),
    bytes_at_once: int | None = None,
) -> DataFrame:
    """Append columns computed in Python from batches of the ``inputs`` columns.

    ``make`` runs once in each task and returns the function that turns the
    inputs of a batch (lists by column name) into the new columns. ``added``
    gives their names and types as DDL. A new column replaces one of the same
    name (compared without case); ``drop`` names inputs not worth sending back.
    Given ``bytes_at_once``, larger batches are worked on in slices of about that size.
    """
    new = StructType.fromDDL(added)
    gone = {f.name.lower() for f in new} | {c.lower() for c in drop}
    kept = [f for f in df.schema if f.name.lower() not in gone]
    schema = StructType(kept + list(new))
    arrow = to_arrow_schema(schema)
    longest = max([f.name for f in kept], key=len, default="")
    read = df.select([_quoted(f.name) for f in kept] + [_quoted(c).alias(f"{longest}_{c}") for c in inputs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches if bytes_at_once is None else slices(batches, bytes_at_once):
            if not batch.num_rows:
                continue
            n = len(kept)
            made = compute({c: batch.column(n + i).to_pylist() for i, c in enumerate(inputs)})
            columns = [batch.column(i).cast(arrow.field(i).type) for i in range(n)]
            columns += [pa.array(made[f.name], arrow.field(n + i).type) for i, f in enumerate(new)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return read.mapInArrow(run, schema)


def slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows of each batch in slices of about ``size`` bytes of text or binary data, a longer row by itself."""
    for batch in batches:
        held = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                held += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        number = np.cumsum(held) // size
        starts = [0, *(np.flatnonzero(np.diff(number)) + 1), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)


def with_own_columns(documents: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Documents changed or filtered by ``work``, in the columns they came with.

    ``work`` sees all columns but the id, text and source under other names, so
    what it adds never replaces a column of the documents.
    """
    aside = {c: c if c.lower() in ("doc_id", "text", "source") else f"_own{i}" for i, c in enumerate(documents.columns)}
    done = work(documents.select([_quoted(c).alias(name) for c, name in aside.items()]))
    return done.select([F.col(name).alias(c) for c, name in aside.items()])


def set_aside(documents: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """Documents with the ``used`` columns and all others in one, and what brings back every column in its place.

    Whatever columns an operator adds on its way, they can't meet those of its input.
    """
    others = [c for c in documents.columns if c.lower() not in used]
    held = F.struct(*[_quoted(c) for c in others], F.lit(0).alias("_")).alias("_own")
    back = [F.col("_own").getField(c).alias(c) if c in others else F.col(c) for c in documents.columns]
    return documents.select(*[c for c in documents.columns if c not in others], held), back


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def stored(df: DataFrame, name: str, compression: str = "") -> DataFrame:
    """Write an intermediate table to the shared output folder and read it back.

    The written files cut the lineage, so losing an executor later never
    repeats the work above them.
    """
    return write_parquet(df, f"{output_root(df.sparkSession)}/{name}/{uuid.uuid4().hex}", compression=compression)


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").select(*columns)


def vocabulary_path(name: str) -> str:
    """Path of a tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_labels(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """Labelled document ids as (doc_id, label)."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text falls in ``fold`` of ``folds`` (null ids: no)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Texts of at most ``per_label`` documents of each label, as (doc_id, text, label).

    Documents are taken in the order of a hash of their id, so reruns agree.
    The id list is bounded by ``2 * per_label`` rows and is broadcast.
    """
    order = F.xxhash64("doc_id", F.lit("sample"))
    ids = None
    for value in (0, 1):
        part = labels.where(F.col("label") == value).distinct().orderBy(order, "doc_id").limit(per_label)
        ids = part if ids is None else ids.union(part)
    return documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
