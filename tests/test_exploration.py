import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import tweet
from tweetscope.operators import geo, profile, words


def test_profile_on_made_rows(make_tweets):
    rows = [
        tweet("a  b", user="x", lat=1.0, lon=-2.0, language=None),
        tweet("😀", user="", lat=3.0, lon=4.0, place="Q"),
        tweet(" ", user="x", lat=-1.0, lon=0.5, country="Deutschland", code="DE"),
    ]
    p = profile.corpus_profile(make_tweets(rows)).collect()[0]
    assert (p.tweet_count, p.user_count, p.country_count, p.place_count, p.language_count) == (3, 2, 2, 2, 1)
    assert (p.min_latitude, p.min_longitude, p.max_latitude, p.max_longitude) == (-1.0, -2.0, 3.0, 4.0)
    assert p.avg_chars == (4 + 2 + 1) / 3
    assert p.avg_words == (3 + 1 + 0) / 3


def test_profile_of_empty_table(make_tweets):
    p = profile.corpus_profile(make_tweets([])).collect()[0]
    assert p.tweet_count == 0 and p.user_count == 0 and p.language_count == 0
    assert p.min_latitude is None and p.avg_chars is None and p.avg_words is None


def test_sql_profile_equals_first_nine(spark, make_tweets):
    t = make_tweets([tweet("x", user="a", lat=2.0), tweet("y", user="b", lon=5.0, language="und")])
    a = profile.corpus_profile(t).collect()[0]
    b = profile.sql_profile(spark, t, "tweets").collect()[0]
    assert list(b) == list(a)[:9]


def test_stop_words_keep_duplicates_and_are_verbatim(spark, make_tweets):
    t = make_tweets([tweet("x1 x1 THE the and")])
    stops = spark.createDataFrame([("the",), ("And",), (" the",)], "word string")
    got = {r.word: r.frequency for r in words.top_words(t, stops).collect()}
    assert got == {"x1": 2, "and": 1}


def test_length_filter_before_lower_and_emoji(spark, make_tweets):
    t = make_tweets([tweet("a 😀 İ bb")])
    stops = spark.createDataFrame([], "word string")
    got = {r.word for r in words.top_words(t, stops).collect()}
    assert got == {"😀", "bb"}


def test_peak_hour_ties_to_earliest(make_tweets):
    h = 3_600_000
    t = make_tweets([tweet(utc=5 * h), tweet(utc=2 * h), tweet(utc=5 * h + 1), tweet(utc=2 * h + 1),
                     tweet(utc=0, offset=None)])
    (row,) = geo.peak_local_hour(t).collect()
    assert (row.hour, row.tweet_count) == (2, 2)


def test_centroids_need_more_than_ten(make_tweets):
    rows = [tweet(country="Ten", lon=179.0) for _ in range(10)]
    rows += [tweet(country="Eleven", lon=179.0 if i % 2 else -179.0) for i in range(12)]
    got = {r.country_name: r.longitude for r in geo.country_centroids(make_tweets(rows)).collect()}
    assert list(got) == ["Eleven"] and got["Eleven"] == 0.0


def test_city_words_come_from_every_row_with_the_name(spark, make_tweets):
    rows = [tweet("big apple", place="A") for _ in range(3)]
    rows += [tweet("the", place="B") for _ in range(2)]
    rows += [tweet("apple pie", place="A", code="GB", ptype="admin")]
    stops = spark.createDataFrame([("the",)], "word string")
    got = words.top_words_per_city(make_tweets(rows), stops).collect()
    assert {r.place_name for r in got} == {"A"}
    freq = {r.word: r.frequency for r in got}
    assert freq == {"apple": 4, "big": 3, "pie": 1}
    assert [r.word for r in sorted(got, key=lambda r: r.word_rank)] == ["apple", "big", "pie"]


def test_top_words_ties_break_by_word(spark, make_tweets):
    t = make_tweets([tweet(" ".join(f"w{i:02d}" for i in range(12)))])
    stops = spark.createDataFrame([], "word string")
    got = [r.word for r in words.top_words(t, stops).orderBy("word_rank").collect()]
    assert got == [f"w{i:02d}" for i in range(10)]


def test_counts_sum_to_rows(spark, data_dir):
    from tweetscope.sources.tables import read_tweets

    t = read_tweets(spark, f"{data_dir}/sf0.001")
    total = t.count()
    assert geo.tweets_per_country(t).agg(F.sum("tweet_count")).collect()[0][0] == total
    hist = profile.text_length_histogram(t).agg(F.sum("tweet_count"), F.sum(F.col("length") * F.col("tweet_count")))
    n, chars = hist.collect()[0]
    p = profile.corpus_profile(t).collect()[0]
    assert n == total and abs(chars / n - p.avg_chars) < 1e-9
    wf = words.word_frequencies(t).agg(F.sum("frequency")).collect()[0][0]
    assert abs(wf - p.avg_words * p.tweet_count) < 1e-6


def test_quality_checks_all_present(make_tweets):
    rows = [tweet(""), tweet(" "), tweet("x", lat=95.0), tweet("x", lat=95.0), tweet("y", user="")]
    got = {r.check: r.failing for r in profile.tweet_quality_checks(make_tweets(rows)).collect()}
    assert got["empty_text"] == 1 and got["blank_text"] == 1 and got["repeated_rows"] == 1
    assert got["latitude_out_of_range"] == 2 and got["null_island"] == 3 and len(got) == 9


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from tweetscope.sources.tables import read_stop_word_table, read_tweets

    t = read_tweets(spark, f"{data_dir}/sf0.001")
    s = read_stop_word_table(spark, f"{data_dir}/sf0.001")
    a = words.top_words_per_city(t, s).collect()
    b = words.top_words_per_city(t.repartition(7), s).collect()
    assert sorted(a) == sorted(b)


def test_exploration_reports_write_seven_files(spark, data_dir, scratch):
    from tweetscope.plans import exploration
    from tweetscope.sources.store import list_subdirs

    folder = f"{data_dir}/sf0.001"
    counts = {r.report: r.lines for r in exploration.exploration_reports(spark, folder, out_dir=scratch).collect()}
    assert counts["corpus_profile"] == 11 and len(counts) == 7
    run = f"{scratch}/exploration_reports/" + list_subdirs(spark, f"{scratch}/exploration_reports")[0]
    lines = [r.value for r in spark.read.text(f"{run}/tweets_per_country").collect()]
    expected = [f"{r.country_name}\t{r.tweet_count}" for r in exploration.tweets_per_country(spark, folder).collect()]
    assert lines == expected and counts["tweets_per_country"] == len(expected)
    cities = [r.value.split("\t")[0] for r in spark.read.text(f"{run}/top_words_per_city").collect()]
    top5 = [r.place_name for r in exploration.tweets_per_city(spark, folder).limit(5).collect()]
    assert cities == [c for c in top5 if c in cities]


def test_report_lines_are_counted_in_one_scan(spark, scratch):
    from tweetscope.plans import exploration

    sizes = dict(zip(exploration.EXPLORATION_REPORTS, (11, 3, 0, 1, 0, 10, 5)))
    path = f"{scratch}/a b=c"
    for name, size in sizes.items():
        spark.range(size).selectExpr("CAST(id AS string) AS value").write.text(f"{path}/{name}")
    counted = exploration.report_lines(spark, path)
    assert {r.report: r.lines for r in counted.collect()} == sizes
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_latest_run_finds_the_newest_written_report(spark, data_dir, scratch):
    from tweetscope.plans import exploration
    from tweetscope.sources.store import latest_run

    folder = f"{data_dir}/sf0.001"
    assert latest_run(spark, "tweets_per_country", root=scratch) is None
    exploration.tweets_per_country(spark, folder, out_dir=scratch)
    first = latest_run(spark, "tweets_per_country", root=scratch)
    exploration.tweets_per_country(spark, folder, out_dir=scratch)
    second = latest_run(spark, "tweets_per_country", root=scratch)
    assert first and second and second > first
    lines = spark.read.text(f"{second}/report").count()
    assert lines == exploration.tweets_per_country(spark, folder).count()


def test_command_line_report(spark, data_dir, scratch, capsys):
    from tweetscope.__main__ import main
    from tweetscope.sources.store import latest_run

    previous = spark.conf.get("spark.tweetscope.outputDir")
    try:
        main(["report", "tweets_per_city", "--tables", f"{data_dir}/sf0.001", "--out", scratch])
    finally:
        spark.conf.set("spark.tweetscope.outputDir", previous)
    assert "place_name" in capsys.readouterr().out
    assert latest_run(spark, "tweets_per_city", root=scratch) is not None


def test_approximate_counts_are_exact_for_few_users(spark, make_tweets):
    from tweetscope.operators import geo

    rows = [tweet("x", user=u) for u in ["", "a", "b", "a", *(f"user{i}" for i in range(90))]]
    assert geo.approx_country_user_counts(make_tweets(rows)).first().user_count == 93


def test_map_cells_at_the_edges(make_tweets):
    from tweetscope.operators import geo

    rows = [tweet(lat=90.0, lon=180.0), tweet(lat=-90.0, lon=-180.0), tweet(lat=90.1), tweet(lon=float("nan")),
            tweet(), tweet(user=""), tweet(lat=-1e-9, lon=-1e-9)]
    got = {(r.level, r.cell_x, r.cell_y): (r.tweet_count, r.user_count)
           for r in geo.map_density_levels(make_tweets(rows)).collect()}
    assert {k[1:]: v for k, v in got.items() if k[0] == 0} == {(0, 0): (2, 1), (1, 0): (3, 2)}
    assert {k[1:]: v for k, v in got.items() if k[0] == 10} == {
        (2047, 1023): (1, 1), (0, 0): (1, 1), (1024, 512): (2, 2), (1023, 511): (1, 1)}


def test_map_cells_count_each_poster_once_at_every_level(make_tweets):
    rng = random.Random(5)
    rows = [tweet(user=rng.choice(["a", "b", "", None]), lat=rng.choice([rng.uniform(-90, 90), rng.gauss(45, 0.5)]),
                  lon=rng.choice([rng.uniform(-180, 180), rng.gauss(90, 0.5)])) for _ in range(300)]
    rows += rows[:50] + [tweet(lat=None), tweet(lon=None)]
    posters = {}
    for r in rows:
        lat, lon, user = r[11], r[12], r[6]
        for z in range(11) if lat is not None and lon is not None and abs(lat) <= 90 else ():
            cell = z, int((lon + 180) // (180 / 2**z)), int((lat + 90) // (180 / 2**z))
            posters.setdefault(cell, []).append(user)
    counted = geo.map_density_levels(make_tweets(rows))
    assert {(r.level, r.cell_x, r.cell_y): (r.tweet_count, r.user_count) for r in counted.collect()} == {
        cell: (len(users), len(set(users) - {None})) for cell, users in posters.items()}
    assert geo.map_density_levels(make_tweets([])).collect() == []


def test_republishing_replaces_the_reports(spark, data_dir, scratch):
    from tweetscope.plans import exploration
    from tweetscope.sources.store import committed_versions, latest_version, list_subdirs, remove_version

    folder, path = f"{data_dir}/sf0.001", f"{scratch}/reports"
    first = {r.report: r for r in exploration.republish_reports(spark, folder, scratch, path).collect()}
    assert first["corpus_profile"].lines_after == 11 and len(first) == 7
    current = latest_version(spark, path)
    assert sorted(list_subdirs(spark, path)) == sorted(["commits", *committed_versions(spark, path)])
    assert len(committed_versions(spark, path)) == 1
    total = int(spark.read.text(f"{current}/corpus_profile").first().value)
    assert total > spark.read.parquet(f"{folder}/geotweets.parquet").count()
    # The current version and those of other runs are never removed.
    for kept in (current, f"{path}/v-000001-other"):
        with pytest.raises(ValueError):
            remove_version(spark, kept)


def test_counts_of_two_parts_add_up(spark, make_tweets):
    from tweetscope.plans import exploration

    first = [tweet("one two two", place="A"), tweet("one", place=None), tweet(None, place="B", country=None, offset=None),
             tweet("zwei", place="C", country="Deutschland", code="DE", lat=1.5), tweet("one two two", place="A")]
    more = [tweet("two", place="A", lat=0.5), tweet("three", place=None, lon=None), tweet("", country=None, utc=None)]
    stops = spark.createDataFrame([("one",), (None,)], "word string")

    def rows(counts):
        return {name: sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=repr) for name, df in counts.items()}

    def counts(messages):
        return exploration.report_counts(make_tweets(messages), stops)

    for part in (more, []):
        assert rows(exploration.add_counts(counts(first), counts(part))) == rows(counts(first + part))


def test_republished_reports_are_those_of_all_messages(spark, data_dir, scratch):
    from tweetscope.plans import exploration
    from tweetscope.sources.store import latest_version
    from tweetscope.sources.tables import read_stop_word_table, read_tweet_lines, read_tweets
    from tweetscope.sources.tsv import parse_lines, valid_tweets

    folder = f"{data_dir}/sf0.001"
    exploration.republish_reports(spark, folder, scratch, f"{scratch}/reports")
    delivered = valid_tweets(parse_lines(read_tweet_lines(spark, folder)), keep=())
    together, stops = read_tweets(spark, folder).unionByName(delivered), read_stop_word_table(spark, folder)
    exploration.write_reports(together, stops, f"{scratch}/expected", exploration.report_counts(together, stops))

    def lines(path, name):
        return [r.value.split("\t") for r in spark.read.text(f"{path}/{name}").collect()]

    published = latest_version(spark, f"{scratch}/reports")
    for name in exploration.EXPLORATION_REPORTS:
        got, expected = lines(published, name), lines(f"{scratch}/expected", name)
        if name == "country_centroids":  # unordered means, whose last digits depend on the order of the sum
            got = {country: [float(d) for d in degrees] for country, *degrees in got}
            expected = {country: pytest.approx([float(d) for d in degrees]) for country, *degrees in expected}
        assert got == expected, name


def test_known_counts_spare_reading_the_messages(spark, make_tweets):
    stops = spark.createDataFrame([("a",)], "word string")
    messages = make_tweets([tweet("b b c", place="A"), tweet("d", place="B"), tweet("e", place="B")])
    unread = messages.select(*[F.raise_error(F.lit("read")).cast(f.dataType).alias(f.name) for f in messages.schema])
    known = words.word_counts_of_country(messages, stops)
    assert words.top_words(unread, stops, counts=known).collect() == words.top_words(messages, stops).collect()
    cities = geo.tweets_per_city(messages).orderBy("place_name")
    assert geo.top_cities(unread, counts=cities).collect() == geo.top_cities(messages).collect()
