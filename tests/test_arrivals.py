"""Changes and mentions that arrive in any order and in any batches, on made-up messages."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import tweet
from tweetscope.streaming import changes, reactions

HOUR = 3_600_000


def change(message, number, kind="edit", text="hello"):
    return (message, number, kind, None, *tweet(text=text))


def plain_state(rows):
    newest = {}
    for row in rows:
        if row[0] not in newest or row[1] > newest[row[0]][1]:
            newest[row[0]] = row
    return {(r[0], r[1], r[14]) for r in newest.values() if r[2] != "delete"}


@pytest.mark.parametrize("seed", [1, 2])
def test_changes_in_any_order_and_batches(spark, scratch, seed):
    rnd = random.Random(seed)
    rows = [change(m, n, rnd.choice(["edit", "edit", "delete", "restore"]), rnd.choice(["x", None, "y"]))
            for m in range(40) for n in rnd.sample(range(9), rnd.randint(1, 4))]
    rows += rnd.sample(rows, 20)
    rnd.shuffle(rows)
    for number, start in enumerate(range(0, len(rows), 50), 1):
        batch = spark.createDataFrame(rows[start:start + 50], changes.CHANGE_SCHEMA)
        changes.apply_changes(spark, scratch, batch, number)
        changes.apply_changes(spark, scratch, batch, number)  # repeated after a stop
        got = changes.read_messages(spark, scratch).select("message_id", "change_no", "tweet_text").collect()
        assert len(got) == len({r[0] for r in got})
        assert {tuple(r) for r in got} == plain_state(rows[:start + 50])


def test_deleted_messages_leave_no_content(spark, scratch):
    batch = lambda *rows: spark.createDataFrame(list(rows), changes.CHANGE_SCHEMA)
    changes.apply_changes(spark, scratch, batch(change(1, 1, "post", "secret"), change(2, 1, "post")), 1)
    changes.apply_changes(spark, scratch, batch(change(1, 3, "delete", "secret")), 2)
    changes.apply_changes(spark, scratch, batch(change(1, 2, "edit", "secret")), 3)
    files = changes._stored_files(spark, scratch)
    states = {r.message_id: r for r in spark.read.parquet(*files).collect()}
    assert states[1][3:] == (None,) * 13 and states[2].tweet_text == "hello"
    assert [r.message_id for r in changes.read_messages(spark, scratch).collect()] == [2]


def test_untouched_files_stay(spark, scratch):
    rows = [change(m, 1, "post") for m in range(100)]
    changes.apply_changes(spark, scratch, spark.createDataFrame(rows, changes.CHANGE_SCHEMA), 1)
    before = set(changes._stored_files(spark, scratch))
    changes.apply_changes(spark, scratch, spark.createDataFrame([change(500, 1), change(501, 1)], changes.CHANGE_SCHEMA), 2)
    assert before < set(changes._stored_files(spark, scratch))
    assert changes.read_messages(spark, scratch).count() == 102


def test_reactions_keep_rows_without_time(spark, make_tweets):
    tweets = make_tweets([tweet(text="@b", user="a"), tweet(user="b")]).withColumn("utc_time", F.lit(None).cast("bigint"))
    got = reactions.reactions(reactions.mentions(tweets), reactions.posts(tweets)).collect()
    assert [tuple(r) for r in got] == [("a", "b", None, None)]
