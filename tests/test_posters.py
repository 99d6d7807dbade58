"""Offsets, visits and display names of posters, on made-up messages in any order."""

import random

import pytest

from tests.conftest import TWEET_DDL, tweet
from tweetscope.operators import posters
from tweetscope.plans.posters import read_name_history, update_name_history

DAY, MINUTE = 86_400_000, 60_000


def random_messages(seed, n=300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        row = list(tweet(user=rnd.choice(["a", "b", "c", "", "É"]), utc=rnd.randrange(0, 4 * DAY, 10 * MINUTE),
                         offset=rnd.choice([None, None, -3600, 0, 7200]), place=rnd.choice("PQR")))
        row[7] = rnd.choice(["one", "two", ""])
        rows.append(tuple(row))
    return rows


def plain_sessions(rows):
    found = {}
    for user in {r[6] for r in rows} - {""}:
        runs = []
        for utc, place in sorted((r[0], r[4]) for r in rows if r[6] == user):
            if not runs or utc - runs[-1][-1][0] >= 30 * MINUTE:
                runs.append([])
            runs[-1].append((utc, place))
        for run in runs:
            found[user, run[0][0]] = (run[-1][0], len(run), len({p for _, p in run}))
    return found


def plain_history(rows):
    found = set()
    for user in {r[6] for r in rows} - {""}:
        names = {}
        for r in rows:
            if r[6] == user:
                names[r[0]] = min(names.get(r[0], r[7]), r[7])
        runs = []
        for utc, name in sorted(names.items()):
            if not runs or runs[-1][1] != name:
                runs.append((utc, name))
        found |= {(user, name, utc, after) for (utc, name), after in zip(runs, [r[0] for r in runs[1:]] + [None])}
    return found


@pytest.mark.parametrize("seed", range(3))
def test_offsets_match_plain_scan(make_tweets, seed):
    rows = random_messages(seed)
    want = []
    for r in rows:
        offset = r[8]
        if offset is None and r[6]:
            known = [(-e[0], e[8]) for e in rows if e[6] == r[6] and e[0] < r[0] and e[8] is not None]
            offset = min(known)[1] if known else None
        want.append((*r[:8], offset, *r[9:], offset != r[8]))
    got = posters.fill_offsets(make_tweets(rows).repartition(3)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("compact_after", [2, 16])
def test_history_is_the_same_for_any_delivery(spark, make_tweets, scratch, monkeypatch, compact_after):
    monkeypatch.setattr("tweetscope.plans.posters.COMPACT_AFTER", compact_after)
    rows = random_messages(3, 120)
    for i in range(5):
        update_name_history(spark, scratch, make_tweets(rows[i::5] + rows[:3]))
    assert {tuple(r) for r in read_name_history(spark, scratch).collect()} == plain_history(rows)


def test_no_messages(spark):
    none = spark.createDataFrame([], TWEET_DDL)
    assert posters.fill_offsets(none).collect() == []
    assert posters.sessions(posters.session_pieces(none)).collect() == []
    assert posters.name_history(posters.names_seen(none)).collect() == []
