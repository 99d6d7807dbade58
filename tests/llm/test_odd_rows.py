"""Every text operator on nulls, empty and long texts, repeated rows, clashing columns and no rows."""

import os

import pytest
from pyspark.sql import functions as F

from tweetscope.llm import (
    compression,
    decontamination,
    line_dedup,
    mixing,
    quality_rules,
    simhash,
    token_counts,
    toxicity,
    url_rules,
)

DDL = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i % 997}" for i in range(60_000))
ROWS = [
    (1, "one two three four five", "en", "a", 5),
    (1, "one two three four five", "en", "a", 5),
    (2, None, None, None, None),
    (None, "no id here", None, "a", 0),
    (None, None, None, None, None),
    (3, "", "en", "b", 0),
    (4, " \n\t\n ", "en", "b", 5),
    (5, LONG, "en", "b", len(LONG)),
    (5, "same id, other text", "en", "c", 1),
]


def benchmark(spark):
    return spark.createDataFrame([(7, "two three"), (7, "two three"), (None, "no id"), (8, None), (9, "")], "item_id long, text string")


def tokens(spark, docs):
    return token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


OPERATORS = {
    "quality rules": lambda spark, docs: quality_rules.judge_quality(docs, None),
    "compression": lambda spark, docs: compression.score_texts(docs, compression.train_compression(
        docs, spark.createDataFrame([(1, 1), (5, 0), (2, 0), (3, 1), (None, 1)], "doc_id long, label int"))),
    "mixing": lambda spark, docs: mixing.take_words(docs),
    "toxicity": lambda spark, docs: toxicity.score_texts(docs, toxicity.ToxicityModel(0.0, {"id": 9.0})),
    "decontamination": lambda spark, docs: decontamination.find_passages(docs, benchmark(spark)),
    "near copies": lambda spark, docs: simhash.group_near_copies(docs),
    "lines": lambda spark, docs: line_dedup.drop_shared_lines(docs),
    "tokens": tokens,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(spark, name):
    clashing = {c: F.lit("x") for c in (
        "Score", "size", "n_words", "items", "N_LINES", "fingerprint", "kept",
        "_source", "_last", "_epochs", "_key", "_range", "_in_text", "_kept", "_f", "_row", "_own")}
    docs = spark.createDataFrame(ROWS, DDL).withColumns(clashing)
    got = OPERATORS[name](spark, docs).select("doc_id").collect()
    assert sorted((r[0] for r in got), key=str) == sorted((r[0] for r in ROWS), key=str)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark, spark.createDataFrame([], DDL)).collect() == []


def test_odd_urls(spark):
    rules = spark.createDataFrame([("com", "/", "block"), ("com", "/", "allow")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://A.com/x", "y"), (1, "http://A.com/x", "y"), (None, None, "y"), (2, "://", "y"), (3, "no", "y")],
                                  "page_id long, url string, Host string").withColumns({"_host": F.lit(1), "_path": F.lit(1), "key": F.lit(1)})
    got = [(r.page_id, r.host, r.path, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()]
    assert sorted(got, key=str) == sorted([(1, "a.com", "/x", "block")] * 2 + [(None, "", "", "allow"), (2, "", "", "allow"), (3, "", "", "allow")], key=str)
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 5
    assert url_rules.judge_urls(pages.limit(0), rules).collect() == []


def test_keeping_one_of_each_group(spark):
    docs = spark.createDataFrame(ROWS, DDL).withColumns({c: F.lit("x") for c in ("_f", "_row", "_kept", "_own", "row")})
    kept = simhash.keep_one_of_each_group(docs).collect()
    assert {(r._f, r._row, r._kept, r._own, r.row) for r in kept} == {("x",) * 5}
    assert sorted((r.doc_id for r in kept), key=str) == [1, 2, 5, 5, None]  # empty texts are copies of each other
