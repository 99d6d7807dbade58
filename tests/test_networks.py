"""Frequent hashtag sets, place importance, shared audiences, guessed places and unusual hours against plain versions, on made-up messages."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.conftest import tweet
from tweetscope.operators import hashtags, hours, network


def test_hashtag_sets_match_brute_force(make_tweets, scratch):
    rnd = random.Random(2)
    tags = [f"#t{i}" for i in range(12)]
    texts = [" ".join(rnd.choices(tags, k=rnd.randint(0, 6)) + ["#", "word"]) for _ in range(150)]
    texts += ["#Ä #b #c #d #e #f"] * 3 + ["#ä #F #b #c #d #e"]
    rows = [tweet(text, utc=i) for i, text in enumerate(texts)]
    found = {}
    for text in texts:
        held = sorted({t for t in text.lower().split(" ") if len(t) > 1 and t[0] == "#"})
        for size in range(2, len(held) + 1):
            for chosen in combinations(held, size):
                found[chosen] = found.get(chosen, 0) + 1
    want = {(" ".join(s), len(s), n) for s, n in found.items() if n >= 4}
    got = hashtags.hashtag_sets(make_tweets(rows + rows[:40]), scratch, messages_per_use=50).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert hashtags.hashtag_sets(make_tweets([]), scratch + "/none").collect() == []


@pytest.mark.parametrize("places", [2, 40])
def test_importance_matches_dense_solution(spark, scratch, places):
    rnd = random.Random(places)
    flows = {(i, (i + 1) % places): 1 for i in range(places - 1)}  # a long path, and the last place has no way out
    flows |= {(rnd.randrange(places // 2), rnd.randrange(places)): rnd.randint(1, 9) for _ in range(places)}
    flows = {(a, b): n for (a, b), n in flows.items() if a != b}
    links = np.zeros((places, places))
    for (a, b), n in flows.items():
        links[b, a] = n
    out = links.sum(0)
    links[:, out == 0] = 1 / places
    links[:, out > 0] /= out[out > 0]
    want = np.linalg.solve(np.eye(places) - 0.85 * links, np.full(places, 0.15 / places))
    table = spark.createDataFrame([(str(a), str(b), n) for (a, b), n in flows.items()], "from_place string, to_place string, moves long")
    got = {int(r.place_name): r.importance for r in network.place_importance(table, scratch).collect()}
    assert [got[i] for i in range(places)] == pytest.approx(want, rel=1e-6)
    assert network.place_importance(table.limit(0), scratch + "/none").collect() == []


def test_outage_and_event_are_found(make_tweets):
    hour, week = 3_600_000, 168
    rows = [tweet(code="US", utc=(w * week + 5) * hour) for w in range(9) for _ in range(12 if w != 4 else 0)]
    rows += [tweet(code="FR", utc=(w * week + 5) * hour) for w in range(9) for _ in range(2 if w != 7 else 9)]
    rows += [tweet(code="NZ", utc=6 * hour)] * 2
    got = {tuple(r) for r in hours.unusual_hours(make_tweets(rows)).collect()}
    assert got == {("US", (4 * week + 5) * hour, 0, 12, 12), ("FR", (7 * week + 5) * hour, 9, 2, 2)}


def test_audiences_are_estimated_within_bounds(spark):
    """Places with 3,000 made-up posters each, of which two share from none to all."""
    common = {"A": range(0, 3000), "B": range(1000, 4000), "C": range(0, 3000), "D": range(9000, 9010), "E": range(9005, 9015)}
    rows = [(place, f"user{i}") for place, users in common.items() for i in users] + [("A", ""), ("D", "user9000")]
    tweets = spark.createDataFrame(rows, "place_name string, username string")
    exact = {(r.place_a, r.place_b): (r.shared_users, round(r.similarity, 4)) for r in network.audience_overlap(tweets).collect()}
    assert exact == {("A", "B"): (2000, 0.5), ("A", "C"): (3000, 1.0), ("B", "C"): (2000, 0.5), ("D", "E"): (5, 0.3333)}
    near = {(r.place_a, r.place_b): r for r in network.audience_overlap(tweets, compared=1500).collect()}
    assert near.keys() == exact.keys()
    for pair, (shared, similarity) in exact.items():
        assert abs(near[pair].shared_users - shared) < 0.1 * 4000 and abs(near[pair].similarity - similarity) < 0.12
        assert near[pair].similarity <= 1
    assert (near["D", "E"].shared_users, round(near["D", "E"].similarity, 4)) == (5, 0.3333)
