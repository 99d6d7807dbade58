import math

from pyspark.sql import functions as F
from tweetscope.functions.text import lower_tokens, tokens, utf16_length
from tweetscope.functions.time import hour_window_start, local_hour, utc_day


def test_tokens_follow_single_space_split(spark):
    cases = {"a  b": ["a", "", "b"], " a": ["", "a"], "a  ": ["a"], "": [""], " ": [], "a b": ["a b"]}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.tok for r in df.select("t", tokens("t").alias("tok")).collect()}
    assert got == cases


def test_utf16_length_counts_supplementary_twice(spark):
    df = spark.createDataFrame([("a",), ("😀",), ("İ",), ("é",), ("",)], "t string")
    got = {r.t: r.n for r in df.select("t", utf16_length("t").alias("n")).collect()}
    assert got == {"a": 1, "😀": 2, "İ": 1, "é": 2, "": 0}


def test_lower_is_unicode_default(spark):
    df = spark.createDataFrame([("İstanbul ΟΔΟΣ Straße",)], "t string")
    (row,) = df.select(lower_tokens("t").alias("w")).collect()
    assert row.w == ["i̇stanbul", "οδος", "straße"]
    assert row.w[1][-1] == "ς"


def test_local_hour_ignores_session_zone(spark):
    rows = [(0, -3600), (3_599_999, 0), (1_800_000, 19_800), (-1, 0)]
    df = spark.createDataFrame(rows, "ms bigint, off int")
    for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r.h for r in df.select(local_hour("ms", "off").alias("h")).collect()]
        assert got == [23, 0, 6, 23]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_utc_day_and_hour_window(spark):
    df = spark.createDataFrame([(86_400_000 * 2 + 5_000_000,), (-1,)], "ms bigint")
    for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = df.select(utc_day("ms").alias("d"), F.unix_millis(hour_window_start("ms")).alias("w")).collect()
        assert [str(r.d) for r in rows] == ["1970-01-03", "1969-12-31"]
        assert [r.w for r in rows] == [86_400_000 * 2 + 3_600_000, -3_600_000]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_null_text_has_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(F.size(tokens("t")).alias("n")).collect()[0].n in (-1, None)
