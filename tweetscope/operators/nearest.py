"""Nearest places of positions on the globe, exactly and without comparing all with all.

Positions and places are points on a unit sphere in three-dimensional space, cut
into cubes. So neither a pole nor longitude 180 is a special case. Cubes come in
levels, each four times as wide as the one before, from about 50 metres up to half
the globe. A cube with enough places in itself and the 26 around it bounds how far
the nearest ones can lie, and a second look one level up finds them all. Small
cubes answer for dense areas and large ones for empty areas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371
PLACE = ["country_code", "place_type", "place_name"]
LEVELS = 10
FINEST = 2**17  # finest cubes in one radius
SLACK = 1e-6  # in radii, above the rounding of distances
CUBE = ["level", "x", "y", "z"]


def on_globe(tweets: DataFrame) -> DataFrame:
    """Rows whose coordinates exist on the globe."""
    return tweets.where((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180))


def place_centres(tweets: DataFrame) -> DataFrame:
    """Plain mean coordinates of every place: country code, place type and name."""
    return on_globe(tweets).groupBy(*PLACE).agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance, rounded to metres."""
    a, b = F.radians(latitude), F.radians(other_latitude)
    half = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin((F.radians(other_longitude) - F.radians(longitude)) / 2) ** 2
    return F.round(F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM), 3)


def _with_point(df: DataFrame) -> DataFrame:
    """Add the point in space (``px, py, pz``) and its finest cube (``x, y, z``)."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    points = {"px": F.cos(latitude) * F.cos(longitude), "py": F.cos(latitude) * F.sin(longitude), "pz": F.sin(latitude)}
    return df.withColumns(points).withColumns({c: F.floor((F.col(f"p{c}") + 1) * FINEST) for c in "xyz"})


def _width(level: Column) -> Column:
    return F.pow(F.lit(4.0), level) / FINEST


def _levels(df: DataFrame) -> DataFrame:
    """Each row once for each level, with its cube there."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    rows = df.select(*[c for c in df.columns if c not in "xyz"], levels, *[F.col(c).alias(f"_{c}") for c in "xyz"])
    return rows.withColumns({c: F.expr(f"shiftright(_{c}, 2 * level)") for c in "xyz"}).drop("_x", "_y", "_z")


def _reach(df: DataFrame) -> DataFrame:
    """Each row once for its cube and each of the 26 around it."""
    steps = F.expr("explode(flatten(flatten(transform(sequence(-1, 1), a -> transform(sequence(-1, 1), "
                   "b -> transform(sequence(-1, 1), c -> struct(a, b, c)))))))")
    return df.withColumn("_step", steps).withColumns(
        {c: F.col(c) + F.col("_step")[s] for c, s in zip("xyz", "abc")}).drop("_step")


def nearest_places(positions: DataFrame, places: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` places nearest to each position, ties by country code, place type and name.

    ``positions`` has distinct ``latitude, longitude``, ``places`` also its three
    names. Returns both with ``rank`` and ``distance_km``; fewer rows for a position
    only where fewer places exist.
    """
    places = _with_point(places)
    positions = _with_point(positions)
    around = _reach(_levels(places.select(*PLACE, "latitude", "longitude", "px", "py", "pz", "x", "y", "z")))
    full = around.groupBy(*CUBE).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).select(*CUBE)

    # The finest full cube around each occupied finest cube; the widest level if there is none.
    occupied = positions.select("x", "y", "z").distinct()
    cubes = _levels(occupied.select("x", "y", "z", F.col("x").alias("fx"), F.col("y").alias("fy"), F.col("z").alias("fz")))
    level = cubes.join(full, CUBE).groupBy("fx", "fy", "fz").agg(F.min("level").alias("level"))
    level = occupied.join(level, (F.col("x") == F.col("fx")) & (F.col("y") == F.col("fy")) & (F.col("z") == F.col("fz")), "left").select(
        "x", "y", "z", F.coalesce("level", F.lit(LEVELS - 1)).alias("level"))

    # k places within two widths on each axis are at most 3.47 widths away: less than one width a level up.
    own = {f"c{c}": F.expr(f"shiftright({c}, 2 * level)") for c in "xyz"}
    searching = level.withColumns(own).select("level", "cx", "cy", "cz").distinct()
    up = F.least(F.col("level") + 1, F.lit(LEVELS - 1))
    keys = {"up": up, **{f"u{c}": F.expr(f"shiftright(c{c}, 2 * ({LEVELS - 1} > level)::int)") for c in "xyz"}}
    near = searching.withColumns(keys).join(
        around.withColumnsRenamed({"level": "_level", "x": "_x", "y": "_y", "z": "_z"}),
        (F.col("up") == F.col("_level")) & (F.col("ux") == F.col("_x")) & (F.col("uy") == F.col("_y")) & (F.col("uz") == F.col("_z")))

    # Of these, only places that can be among the nearest to some point of the cube go on.
    middle = [F.col(f"p{c}") + 1 - (F.col(f"c{c}") + 0.5) * _width(F.col("level")) for c in "xyz"]
    cube = ["level", "cx", "cy", "cz"]
    by_distance = Window.partitionBy(*cube).orderBy("far")
    near = near.withColumn("far", F.sqrt(sum((m * m for m in middle[1:]), middle[0] * middle[0]))).withColumn(
        "bound", F.nth_value("far", k).over(by_distance.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    near = near.where(F.col("bound").isNull() | (F.col("far") <= F.col("bound") + _width(F.col("level")) * 1.7321 + SLACK))
    candidates = near.groupBy(*cube).agg(F.collect_list(F.struct(*PLACE, "latitude", "longitude")).alias("candidates"))

    asked = positions.select("latitude", "longitude", "x", "y", "z").join(level, ["x", "y", "z"]).withColumns(own).join(candidates, cube)
    ranked = F.transform("candidates", lambda c: F.struct(
        distance_km(F.col("latitude"), F.col("longitude"), c["latitude"], c["longitude"]).alias("distance_km"), *[c[p].alias(p) for p in PLACE]))
    best = asked.select("latitude", "longitude", F.posexplode(F.slice(F.array_sort(ranked), 1, k)).alias("_at", "_place"))
    return best.select("latitude", "longitude", (F.col("_at") + 1).alias("rank"), *[F.col("_place")[p].alias(p) for p in PLACE],
                       F.col("_place")["distance_km"].alias("distance_km"))


# SQL statement (DuckDB dialect) of the three nearest places of each message position, comparing all with all.
NEAREST_PLACES_SQL = """
WITH t AS (SELECT * FROM geotweets WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
c AS (SELECT country_code, place_type, place_name, avg(latitude) AS la, avg(longitude) AS lo FROM t GROUP BY ALL),
p AS (SELECT DISTINCT latitude + 0 AS latitude, longitude + 0 AS longitude FROM t),
d AS (
  SELECT p.*, c.country_code, c.place_type, c.place_name,
         round(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(la - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(la)) * pow(sin(radians(lo - longitude) / 2), 2)))), 3) AS distance_km
  FROM p, c),
r AS (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude
                               ORDER BY distance_km, country_code, place_type, place_name) AS rank FROM d)
SELECT latitude, longitude, CAST(rank AS INTEGER) AS rank, country_code, place_type, place_name, distance_km
FROM r WHERE rank <= 3
"""
