"""The network of places: importance by the moves between them, and audiences that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetscope.sources.store import write_parquet

DAMPING = 0.85
# Steps between two stored rounds; a stored round cuts the plan and survives a lost executor.
STEPS = 5


def place_importance(flows: DataFrame, work_dir: str, damping: float = DAMPING, tolerance: float = 1e-7) -> DataFrame:
    """``place_name, importance``: places reached from important places are important.

    ``flows`` has distinct ``from_place, to_place`` and ``moves``. A share
    ``damping`` of each place's importance goes to the places reached from it, by
    moves, and the rest to all places alike; so does all of it where nobody leaves.
    The importance of all places adds up to 1. Rounds are stored under ``work_dir``.

    What all places get alike is the same number for each, so it can be 1 until all
    values are scaled at the end. They start from the solution of a network that
    treats all places alike; each step corrects them by what the last correction
    passes on. All corrections to come are a smaller share of a place's value than
    the largest one now, so the rounds end once that is within ``tolerance``.
    """
    leaving = flows.groupBy(F.col("from_place").alias("place")).agg(F.sum("moves").alias("all_moves"))
    links = write_parquet(flows.join(leaving, F.col("from_place") == F.col("place")).select(
        "from_place", "to_place", (F.col("moves") / F.col("all_moves") * damping).alias("share")), f"{work_dir}/links")
    alike = 1 / (1 - damping)
    reached = links.select("from_place", F.lit(0.0).alias("share")).union(links.select("to_place", "share"))
    places = reached.groupBy(F.col("from_place").alias("place_name")).agg((1 + alike * F.sum("share") - alike).alias("added"))
    state = write_parquet(places.select("place_name", (alike + F.col("added")).alias("value"), "added"), f"{work_dir}/round-0")
    number = 0
    while (state.agg(F.max(F.abs("added"))).first()[0] or 0.0) > tolerance:
        for _ in range(STEPS):
            passed = links.join(state.select("place_name", "added"), F.col("from_place") == F.col("place_name")).groupBy(
                F.col("to_place").alias("place_name")).agg(F.sum(F.col("added") * F.col("share")).alias("now"))
            now = F.coalesce("now", F.lit(0.0))
            state = state.join(passed, "place_name", "left").select("place_name", (F.col("value") + now).alias("value"), now.alias("added"))
        number += 1
        state = write_parquet(state, f"{work_dir}/round-{number}")
    total = state.agg(F.sum("value")).first()[0] or 1.0
    return state.select("place_name", (F.col("value") / total).alias("importance"))


# Posters of a place that are compared, about: all of them in places with fewer.
POSTERS_COMPARED = 65_536
# Places whose audiences differ more than this in size share too little to be listed.
LEAST_SIMILARITY = 0.01


def audience_overlap(tweets: DataFrame, compared: int = POSTERS_COMPARED) -> DataFrame:
    """``place_a, place_b, shared_users, similarity`` of pairs of place names with common posters.

    ``similarity`` is the shared part of the posters of either place. Places with
    up to ``compared`` posters are compared exactly. Of larger ones only posters
    with a low hash count, the same in every place, and the number found in both
    is scaled up; its error is then below two percent of all posters of the pair
    (five standard deviations, at 65,536). Pairs of which one place has less than
    a hundredth of the other's posters are left out.
    """
    members = tweets.where("username <> ''").select("place_name", "username").distinct()
    sizes = members.groupBy("place_name").agg(F.count(F.lit(1)).alias("size"))
    share = F.least(F.lit(1.0), compared / F.col("size"))
    low = F.pmod(F.xxhash64("username"), F.lit(1 << 52)) / float(1 << 52)
    kept = members.join(sizes, "place_name").withColumn("share", share).where(low < F.col("share"))
    a, b = (kept.select("username", F.struct("place_name", "size", "share").alias(side)) for side in "ab")
    near = F.least("a.size", "b.size") >= LEAST_SIMILARITY * F.greatest("a.size", "b.size")
    found = a.join(b, "username").where((F.col("a.place_name") < F.col("b.place_name")) & near).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"))
    scaled = F.round(F.col("n") / F.least("a.share", "b.share")).cast("bigint")
    shared = F.least(scaled, F.col("a.size"), F.col("b.size"))
    return found.select(F.col("a.place_name").alias("place_a"), F.col("b.place_name").alias("place_b"), shared.alias("shared_users"),
                        (shared / (F.col("a.size") + F.col("b.size") - shared)).alias("similarity"))


# SQL statement (DuckDB dialect) of the exact overlap of all pairs listed.
AUDIENCE_OVERLAP_SQL = f"""
WITH m AS (SELECT DISTINCT place_name, username FROM geotweets WHERE username <> ''),
s AS (SELECT place_name, count(*) AS size FROM m GROUP BY 1),
p AS (SELECT a.place_name AS place_a, b.place_name AS place_b, count(*) AS shared_users
      FROM m a JOIN m b ON a.username = b.username AND a.place_name < b.place_name GROUP BY ALL)
SELECT place_a, place_b, shared_users, shared_users / (a.size + b.size - shared_users) AS similarity
FROM p JOIN s a ON a.place_name = place_a JOIN s b ON b.place_name = place_b
WHERE least(a.size, b.size) >= {LEAST_SIMILARITY} * greatest(a.size, b.size)
"""
