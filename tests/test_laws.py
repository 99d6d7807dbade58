"""Jobs without a SQL statement, checked against brute-force versions and laws
on the shipped tables (including the odd copy with nulls and repeats)."""

import math
import re

import pytest
from pyspark.sql import functions as F

from tweetscope.operators import dedupe, geo
from tweetscope.plans import ingest
from tweetscope.sources.tables import TWEET_COLUMNS, read_tweet_lines, read_tweets

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def brute_parse(line):
    """Plain-Python statement of the line rules: (reason, typed fields)."""
    if line.endswith("\r"):
        line = line[:-1]
    if line.strip(" ") == "":
        return "blank", None
    f = line.split("\t")
    if len(f) < 13:
        return "too_few_fields", None

    def integer(s, bits, empty_ok):
        s = s.strip(" ")
        if s == "":
            return empty_ok, None
        ok = bool(INT.fullmatch(s)) and -(2 ** (bits - 1)) <= int(s) < 2 ** (bits - 1)
        return ok, int(s) if ok else None

    def decimal(s):
        s = s.strip(" ")
        ok = bool(DEC.fullmatch(s)) and math.isfinite(float(s))
        return ok, float(s) if ok else None

    checks = [integer(f[0], 64, False), integer(f[8], 32, True), integer(f[9], 32, True), decimal(f[11]),
              decimal(f[12])]
    if not all(ok for ok, _ in checks):
        return "bad_number", None
    (_, t), (_, off), (_, fr), (_, lat), (_, lon) = checks
    return None, (t, f[1], f[2], f[3], f[4], f[5], f[6], f[7], off, fr, f[10], lat, lon)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_late_lines_match_brute_force(spark, tables):
    import datetime as dt

    expected = {}
    for r in read_tweet_lines(spark, tables).collect():
        reason, row = brute_parse(r.line)
        if reason is not None:
            continue
        stamp = re.search(r"(\d{8})-(\d{2})\.tsv$", r.file_name)
        day = dt.datetime.strptime(stamp.group(1), "%Y%m%d").replace(tzinfo=dt.timezone.utc)
        start = int(day.timestamp() * 1000) + int(stamp.group(2)) * 3_600_000
        v, n, worst = expected.get(r.file_name, (0, 0, None))
        late = row[0] < start
        expected[r.file_name] = (v + 1, n + late, max(worst or 0, start - row[0]) if late else worst)
    got = {r.file_name: (r.valid_lines, r.late_lines, r.max_lateness_ms)
           for r in ingest.late_lines_per_file(spark, tables).collect()}
    assert got == expected


def test_tsv_roundtrip_returns_the_table(spark, tables):
    back = ingest.tsv_roundtrip(spark, tables).collect()
    original = read_tweets(spark, tables).withColumn("language", F.coalesce("language", F.lit(""))).collect()
    assert sorted(back, key=repr) == sorted(original, key=repr)


def test_dedupe_and_copies_law(spark, tables):
    t = read_tweets(spark, tables)
    deduped = ingest.dedupe_tweets(spark, tables)
    copies = dedupe.duplicate_tweet_report(t).agg(F.sum(F.col("copies") - 1)).collect()[0][0] or 0
    assert t.count() - deduped.count() == copies
    assert deduped.count() == deduped.distinct().count()


def test_merge_holds_each_distinct_row_once(spark, tables):
    merged = ingest.merge_tweet_lines(spark, tables)
    valid = ingest.ingest_tweet_lines(spark, tables).select(*TWEET_COLUMNS)
    expected = read_tweets(spark, tables).unionByName(valid).distinct()
    assert merged.count() == expected.count()
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0


def test_incremental_counts_equal_counts_of_valid_lines(spark, tables):
    got = {r.country_name: r.tweet_count for r in ingest.incremental_tweets_per_country(spark, tables).collect()}
    valid = ingest.ingest_tweet_lines(spark, tables)
    assert got == {r.country_name: r.tweet_count for r in geo.tweets_per_country(valid).collect()}


def test_partitioned_table_reads_back_the_rows(spark, tables):
    counts = {r.country_code: r.tweet_count for r in ingest.partition_tweets_by_country(spark, tables).collect()}
    t = read_tweets(spark, tables)
    assert counts == {r.country_code: r["count"] for r in t.groupBy("country_code").count().collect()}


def test_approximations_stay_within_bounds(spark, tables):
    from tweetscope.operators import profile, words
    from tweetscope.sources.tables import read_stop_word_table

    t = read_tweets(spark, tables)
    exact = profile.corpus_profile(t).collect()[0]
    approx = profile.approx_corpus_profile(t).collect()[0]
    for c in ("user_count", "country_count", "place_count", "language_count"):
        if exact[c] < 100:
            assert approx[c] == exact[c]
        else:
            assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    s = read_stop_word_table(spark, tables)
    counts = {r.word: r.frequency for r in words.word_counts(t.where("country_code = 'US'"), s).collect()}
    n = sum(counts.values())
    f10 = sorted(counts.values(), reverse=True)[9]
    top = {r.word: r.frequency for r in words.approx_top_words(t, s).collect()}
    assert len(top) == 10
    for w, f in top.items():
        assert abs(f - counts[w]) <= 0.001 * n and counts[w] >= f10 - 0.002 * n
    assert all(w in top for w, f in counts.items() if f > f10 + 0.002 * n)


def test_city_words_report_lines(spark, tables):
    from tweetscope.plans import exploration

    ranked = exploration.top_words_per_city(spark, tables).collect()
    expected = {}
    for r in sorted(ranked, key=lambda r: (r.city_rank, r.word_rank)):
        expected.setdefault(r.city_rank, [r.place_name]).extend([r.word, str(r.frequency)])
    got = {r.city_rank: r.line for r in exploration.city_words_report(spark, tables).collect()}
    assert got == {k: "\t".join(v) for k, v in expected.items()}


def test_approximate_posters_per_country_within_bounds(spark, tables):
    from tweetscope.operators import geo as geo_ops

    t = read_tweets(spark, tables)
    exact = {r.country_code: (r.tweet_count, r.user_count) for r in geo_ops.country_user_counts(t).collect()}
    approx = {r.country_code: (r.tweet_count, r.user_count) for r in geo_ops.approx_country_user_counts(t).collect()}
    assert exact.keys() == approx.keys()
    for code, (rows, users) in exact.items():
        assert approx[code][0] == rows
        estimate = approx[code][1]
        assert estimate == users if users < 100 else abs(estimate - users) <= 0.05 * users
