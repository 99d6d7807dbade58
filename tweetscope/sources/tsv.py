"""Delivered tab-separated lines: parsing, validating and writing.

Lines have no header and no quoting; a line is split at every tab and
nothing else, so a leading ``"`` or outer spaces stay part of a field. The
parser is a pure DataFrame transformation (``split`` plus typed casts), so it
runs inside whole-stage code generation on every executor.

Validation rules for one line (after dropping one trailing carriage return):

* ``blank``           empty or only U+0020 spaces
* ``too_few_fields``  fewer than 13 tab-separated fields (extra ones are ignored)
* ``bad_number``      field 0 not an integer, fields 11/12 not finite decimals,
                      or fields 8/9 neither integers nor empty; numbers are
                      read after trimming surrounding spaces
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.functions.format import java_double_text, tab_line
from tweetscope.sources.tables import TWEET_COLUMNS, TWEET_FIELDS

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

_INT_FIELDS = {0: "bigint", 8: "int", 9: "int"}
_DOUBLE_FIELDS = {11, 12}


def _strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _int_ok(raw: Column, type_name: str, allow_empty: bool) -> Column:
    v = F.trim(raw)
    ok = v.rlike(INTEGER_PATTERN) & v.try_cast(type_name).isNotNull()
    return (ok | (v == F.lit(""))) if allow_empty else ok


def _double_ok(raw: Column) -> Column:
    v = F.trim(raw)
    d = v.try_cast("double")
    return v.rlike(DECIMAL_PATTERN) & d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def parse_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Add ``reason`` (null when valid) and the 13 typed fields to ``lines``.

    Typed fields are null on invalid lines. Every other column of ``lines``
    is kept, so callers choose what to carry along.
    """
    clean = _strip_cr(F.col(text_col))
    staged = lines.withColumn("_clean", F.when(F.col(text_col).isNotNull(), clean)).withColumn(
        "_f", F.split(F.col("_clean"), "\t", -1)
    )
    f = F.col("_f")
    numbers_ok = (
        _int_ok(f[0], "bigint", False)
        & _int_ok(f[8], "int", True)
        & _int_ok(f[9], "int", True)
        & _double_ok(f[11])
        & _double_ok(f[12])
    )
    reason = (
        F.when(F.col("_clean").isNull() | (F.rtrim(F.col("_clean")) == F.lit("")), F.lit("blank"))
        .when(F.size(f) < 13, F.lit("too_few_fields"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    staged = staged.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    typed = []
    for i, (name, dtype) in enumerate(TWEET_FIELDS):
        raw = f[i]
        if i in _INT_FIELDS:
            value = F.when(F.trim(raw) != F.lit(""), F.trim(raw).try_cast(_INT_FIELDS[i]))
        elif i in _DOUBLE_FIELDS:
            value = F.trim(raw).try_cast("double")
        else:
            value = raw
        typed.append(F.when(valid, value.cast(dtype)).alias(name))
    keep = [c for c in lines.columns]
    return staged.select(*keep, "reason", *typed)


def training_fields(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Add ``place_name`` and ``tweet_text`` of each line, verbatim; both null if it ends before the text.

    All other fields are ignored, sound or not.
    """
    place, text = TWEET_COLUMNS.index("place_name"), TWEET_COLUMNS.index("tweet_text")
    fields = F.split(_strip_cr(F.col(text_col)), "\t", -1)
    whole = F.size(fields) > text
    return lines.withColumns({"place_name": F.when(whole, fields[place]), "tweet_text": F.when(whole, fields[text])})


def valid_tweets(parsed: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed rows of the valid lines, with the chosen line columns in front."""
    return parsed.where(F.col("reason").isNull()).select(*keep, *TWEET_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """The quarantine: invalid lines verbatim with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def tweet_tsv_lines(tweets: DataFrame) -> DataFrame:
    """One TSV line per message: 13 fields joined by tabs, nulls as empty fields.

    Doubles are written as the shortest decimal that reads back to the same
    value (JVM layout); strings are written verbatim.
    """
    fields = [java_double_text(c) if c in ("latitude", "longitude") else F.col(c) for c in TWEET_COLUMNS]
    return tweets.select(tab_line(*fields).alias("value"))


def write_text_lines(lines: DataFrame, path: str, order_by: tuple = (), single_file: bool = True,
                     column: str = "value") -> None:
    """Write one text line per row to a new folder ``path``.

    With ``single_file`` the (already small, aggregated) rows are moved to one
    task with ``repartition(1)`` -- not ``coalesce(1)``, which would also
    shrink the upstream stage to one task -- and sorted there. Otherwise many
    tasks write one range of the order each, in files named in that order.
    """
    out = lines
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    out.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def _split_lines(spark: SparkSession, path: str, fields: int) -> DataFrame:
    """Fields of every line as the array ``f``; a line with fewer than ``fields`` is an error."""
    f = F.split("value", "\t", -1)
    short = F.raise_error(F.concat(F.lit("too few fields: "), F.col("value"))).cast("array<string>")
    return spark.read.text(path).select(F.when(F.size(f) >= fields, f).otherwise(short).alias("f"))


def read_tweet_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless, unquoted message TSV with the 13-column schema.

    An empty number is null. Anything else that is not a number of the
    column's type fails the job, so no row is ever left out.
    """
    columns = []
    for i, (name, dtype) in enumerate(TWEET_FIELDS):
        value = F.col("f")[i]
        if i in _INT_FIELDS or i in _DOUBLE_FIELDS:
            number = F.trim(value).try_cast(dtype)
            wrong = F.raise_error(F.concat(F.lit(f"{name} is not a number: "), value)).cast(dtype)
            value = F.when(F.trim(value) == "", F.lit(None).cast(dtype)).when(number.isNull(), wrong).otherwise(number)
        columns.append(value.alias(name))
    return _split_lines(spark, path, len(TWEET_FIELDS)).select(*columns)


def read_training_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Place names and texts of message TSV, all that the place model is trained on.

    The other fields are not looked at, so bad numbers don't matter.
    """
    place, text = TWEET_COLUMNS.index("place_name"), TWEET_COLUMNS.index("tweet_text")
    lines = _split_lines(spark, path, text + 1)
    return lines.select(F.col("f")[place].alias("place_name"), F.col("f")[text].alias("tweet_text"))


# SQL statements (DuckDB dialect, tables as views under their names) of the
# line rules above: every delivered line with its reason and typed fields.
def _sql_int_ok(field: str, type_name: str, allow_empty: bool) -> str:
    v = f"trim({field}, ' ')"
    ok = f"(regexp_full_match({v}, '{INTEGER_PATTERN[1:-2]}') AND TRY_CAST({v} AS {type_name}) IS NOT NULL)"
    return f"({ok} OR {v} = '')" if allow_empty else ok


def _sql_double_ok(field: str) -> str:
    v = f"trim({field}, ' ')"
    return (f"(regexp_full_match({v}, '{DECIMAL_PATTERN[1:-2]}') "
            f"AND coalesce(isfinite(TRY_CAST({v} AS DOUBLE)), false))")


def _sql_typed(i: int, name: str) -> str:
    f = f"f[{i + 1}]"
    v = f"trim({f}, ' ')"
    if i == 0:
        return f"TRY_CAST({v} AS BIGINT) AS {name}"
    if i in (8, 9):
        return f"CASE WHEN {v} = '' THEN NULL ELSE TRY_CAST({v} AS INTEGER) END AS {name}"
    if i in (11, 12):
        return f"TRY_CAST({v} AS DOUBLE) AS {name}"
    return f"{f} AS {name}"


PARSED_LINES_SQL = f"""
WITH c AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM tweet_lines),
s AS (SELECT *, string_split(clean, chr(9)) AS f FROM c),
r AS (
  SELECT *, CASE
      WHEN rtrim(clean, ' ') = '' THEN 'blank'
      WHEN len(f) < 13 THEN 'too_few_fields'
      WHEN NOT ({_sql_int_ok('f[1]', 'BIGINT', False)} AND {_sql_int_ok('f[9]', 'INTEGER', True)}
                AND {_sql_int_ok('f[10]', 'INTEGER', True)} AND {_sql_double_ok('f[12]')}
                AND {_sql_double_ok('f[13]')}) THEN 'bad_number'
    END AS reason
  FROM s)
SELECT file_name, line_no, line, reason, {', '.join(_sql_typed(i, n) for i, n in enumerate(TWEET_COLUMNS))}
FROM r
"""

VALID_LINES_SQL = f"""
SELECT file_name, line_no, {', '.join(TWEET_COLUMNS)} FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""

REJECTED_LINES_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""

# Lines long enough to hold a place and a text.
TRAINING_LINES_SQL = f"""
SELECT f[{TWEET_COLUMNS.index("place_name") + 1}] AS place_name, f[{TWEET_COLUMNS.index("tweet_text") + 1}] AS tweet_text
FROM (SELECT string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
      FROM tweet_lines)
WHERE len(f) > {TWEET_COLUMNS.index("tweet_text")}
"""
