"""Physical-plan checks: single scans, pushed filters, pruned columns, no Python."""

import pytest

from tweetscope.operators import geo, profile, words
from tweetscope.sources.tables import read_query_texts, read_stop_word_table, read_tweets


def _plan(df):
    """The final physical plan after adaptive execution, as text."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    return read_tweets(spark, folder), read_stop_word_table(spark, folder), read_query_texts(spark, folder)


def test_profile_reads_the_table_once(tables):
    tweets, _, _ = tables
    assert _plan(profile.corpus_profile(tweets)).count("FileScan parquet") == 1


def test_quality_checks_read_the_table_once(tables):
    tweets, _, _ = tables
    assert _plan(profile.tweet_quality_checks(tweets)).count("FileScan parquet") == 1


def test_city_filter_and_columns_reach_the_scan(tables):
    tweets, _, _ = tables
    plan = _plan(geo.tweets_per_city(tweets))
    assert "EqualTo(country_code,US)" in plan and "EqualTo(place_type,city)" in plan
    assert "ReadSchema: struct<country_code:string,place_type:string,place_name:string>" in plan


def test_map_levels_do_not_shuffle_posters_for_each_level(tables):
    tweets, _, _ = tables
    shuffles = [line for line in _plan(geo.map_density_levels(tweets)).splitlines() if "Exchange hashpartitioning" in line]
    assert any("username" in line for line in shuffles)
    assert not any("username" in line and "level" in line for line in shuffles)


def test_word_jobs_prune_columns_and_broadcast_stop_words(tables):
    tweets, stops, _ = tables
    plan = _plan(words.top_words(tweets, stops))
    assert "ReadSchema: struct<country_code:string,tweet_text:string>" in plan
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


@pytest.mark.parametrize("build", [
    lambda t, s, q: profile.corpus_profile(t),
    lambda t, s, q: words.top_words_per_city(t, s),
    lambda t, s, q: words.top_hashtags(t),
    lambda t, s, q: geo.peak_local_hour(t),
])
def test_no_python_and_no_pair_explosion(tables, build):
    plan = _plan(build(*tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
