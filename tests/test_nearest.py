"""Nearest places against a comparison of all positions with all places, on made-up coordinates."""

import math
import random

import pytest

from tests.conftest import tweet
from tweetscope.operators import nearest

PLACES = "country_code string, place_type string, place_name string, latitude double, longitude double"


def plain_km(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def cluster(rnd, n, centre, spread):
    return [(max(-90.0, min(90.0, centre[0] + rnd.gauss(0, spread))), (centre[1] + rnd.gauss(0, spread) + 180) % 360 - 180) for _ in range(n)]


@pytest.mark.parametrize("places_at", [
    [(200, (48, 11), 0.05)],  # one crowded area, far from most positions
    [(40, (10, 179.99), 0.02), (40, (10, -179.99), 3)],
    [(30, (89.9, 0), 0.2), (5, (-90, 0), 0)],
    [(100, (0, 0), 60)],
    [(2, (0, 0), 1)],  # fewer places than asked for
])
def test_nearest_matches_brute_force(spark, places_at):
    rnd = random.Random(8)
    centres = [p for n, at, spread in places_at for p in cluster(rnd, n, at, spread)]
    places = [("US", "city", f"p{i}", *c) for i, c in enumerate(centres)]
    places += [("US", "city", "twin", *centres[0])]
    positions = {(0.0, 0.0), (90.0, 0.0), (-90.0, 12.5), (10.0, 180.0), (10.0, -180.0), centres[0]}
    positions |= set(cluster(rnd, 60, places_at[0][1], 0.1)) | set(cluster(rnd, 40, (0, 0), 70))
    got = nearest.nearest_places(spark.createDataFrame(sorted(positions), "latitude double, longitude double"),
                                 spark.createDataFrame(places, PLACES))
    found = {}
    for r in got.collect():
        found.setdefault((r.latitude, r.longitude), {})[r["rank"]] = r.distance_km, r.place_name
    assert found.keys() == positions
    for position, ranks in found.items():
        distances = {p[2]: plain_km(position, p[3:]) for p in places}
        want = sorted(distances.values())[:3]
        assert sorted(ranks) == [1, 2, 3][:len(want)]
        assert [ranks[i][0] for i in sorted(ranks)] == pytest.approx(want, abs=0.0011)
        assert all(abs(distances[name] - km) < 0.0011 for km, name in ranks.values())
        assert [ranks[i] for i in sorted(ranks)] == sorted(ranks.values())


def test_rows_off_the_globe_don_t_count(make_tweets):
    rows = [tweet(place="A", lat=10.0, lon=20.0), tweet(place="A", lat=20.0, lon=20.0), tweet(place="A", lat=95.0, lon=1.0),
            tweet(place="B", lat=float("nan"), lon=1.0)]
    assert [tuple(r) for r in nearest.place_centres(make_tweets(rows)).collect()] == [("US", "city", "A", 15.0, 20.0)]
    none = make_tweets([])
    assert nearest.nearest_places(none.select("latitude", "longitude"), nearest.place_centres(none)).collect() == []
