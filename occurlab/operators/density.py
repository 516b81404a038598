"""Density clustering of places on the globe: areas of any shape in which events lie closely.

Events at the same coordinates have the same neighbours, so all work is on distinct positions. These
lie in cubic cells of three-dimensional space whose diagonal is the radius: positions of one cell are
always neighbours, and the cells need no exception at the poles or at longitude 180. That keeps the
number of compared pairs low however many events meet at one place:

* a cell with enough events is dense as a whole; only the few events of other cells are counted out,
  against the cells around them;
* dense cells are nodes of a graph, joined where a dense position of one is near one of the other.
  Most are joined without a comparison, because a cube of the same width cuts them both. Only cells that
  this leaves apart are compared, first by finer cells, which are surely near each other or surely not,
  and single positions only where that leaves it open.
"""

from __future__ import annotations

from itertools import product
from math import asin, sin, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occurlab.operators.components import connected_components
from occurlab.session import materialize

EARTH_KM = 6371.0
FINER = 8  # finer cells along one side of a cell
SLACK_KM = 1e-7  # distances that differ by less count as equal


def _cell_code(x: Column, y: Column, z: Column) -> Column:
    """One number for a cell; coordinates fit into 21 bits each."""
    half = 2 ** 20
    return ((x + half) * F.lit(2 ** 42) + (y + half) * F.lit(2 ** 21) + (z + half)).cast("long")


def _squared_gap(a: str, b: str) -> Column:
    gaps = [F.col(f"{a}.{axis}") - F.col(f"{b}.{axis}") for axis in "xyz"]
    return gaps[0] * gaps[0] + gaps[1] * gaps[1] + gaps[2] * gaps[2]


def _positions(events: DataFrame, key: str, lat: str, lon: str, side: float) -> DataFrame:
    """Distinct positions with their events (``n``, smallest key ``least``), place in space and cells."""
    found = events.where(F.col(lat).isNotNull() & F.col(lon).isNotNull() & F.col(key).isNotNull()).groupBy(
        F.col(lat).alias("lat"), F.col(lon).alias("lon")).agg(
        F.count(F.lit(1)).alias("n"), F.min(key).alias("least"))
    phi, theta = F.radians("lat"), F.radians("lon")
    found = found.withColumns({"x": EARTH_KM * F.cos(phi) * F.cos(theta),
                               "y": EARTH_KM * F.cos(phi) * F.sin(theta), "z": EARTH_KM * F.sin(phi)})
    return found.withColumns({
        "cell": _cell_code(*[F.floor(F.col(axis) / side) for axis in "xyz"]),
        "fine": F.struct(*[F.floor(F.col(axis) / (side / FINER)).alias(axis) for axis in "xyz"])})


def _cells_around(cells: DataFrame) -> DataFrame:
    """``cell`` and ``other`` for every two occupied cells that can hold neighbours, itself included."""
    steps = [(x * 2 ** 42 + y * 2 ** 21 + z) for x, y, z in product(range(-2, 3), repeat=3)]
    around = cells.select("cell", F.explode(F.array(*[F.col("cell") + F.lit(s) for s in steps])).alias("other"))
    return around.join(cells.select(F.col("cell").alias("other")), "other")


def dense_areas(events: DataFrame, key: str = "ev_id", lat: str = "latitude", lon: str = "longitude",
                radius_km: float = 10.0, least_events: int = 5) -> DataFrame:
    """``(key, hot_spot, dense)`` for every event in a dense area.

    An event is dense if at least ``least_events`` events, itself included, lie within ``radius_km``
    (great-circle distance). Dense events within that distance of each other share a hot spot, also
    through chains of them; it is named after its smallest dense key. Any other event within the
    radius of a dense event joins the hot spot of the nearest one (ties: the smallest key).
    """
    # The straight line through the Earth that belongs to the radius.
    reach = 2 * EARTH_KM * sin(min(radius_km / EARTH_KM / 2, asin(1.0)))
    # A little under the exact side, so that rounding never makes a cell wider than the radius.
    side = reach / sqrt(3) * (1 - 1e-9)
    near = (reach + SLACK_KM) ** 2
    positions = materialize(_positions(events, key, lat, lon, side))
    cells = materialize(positions.groupBy("cell").agg(F.sum("n").alias("events")))
    around = materialize(_cells_around(cells.select("cell")))

    full = F.col("events") >= least_events
    few = positions.join(cells.where(~full), "cell")
    counted = (few.alias("a").join(around, "cell").join(positions.withColumnRenamed("cell", "other").alias("b"), "other")
               .where(_squared_gap("a", "b") <= near).groupBy("a.lat", "a.lon").agg(F.sum("b.n").alias("_near"))
               .where(F.col("_near") >= least_events).select("lat", "lon"))
    dense = materialize(positions.join(cells.where(full).select("cell"), "cell", "left_semi")
                        .unionByName(few.select(*positions.columns).join(counted, ["lat", "lon"], "left_semi")))

    spots = dense.join(_connected_cells(dense, around, side, near), "cell").select(
        "lat", "lon", "least", "x", "y", "z", "cell", "component")
    names = spots.groupBy("component").agg(F.min("least").alias("hot_spot"))
    spots = materialize(spots.join(names, "component").drop("component"))

    others = few.join(dense.select("lat", "lon"), ["lat", "lon"], "left_anti")
    gap = _squared_gap("a", "b")
    nearest = (others.alias("a").join(around, "cell").join(spots.withColumnRenamed("cell", "other").alias("b"), "other")
               .where(gap <= near).groupBy("a.lat", "a.lon").agg(
                   F.min_by("b.hot_spot", F.struct(F.round(F.sqrt(gap), 7), "b.least")).alias("hot_spot")))
    found = spots.select("lat", "lon", "hot_spot", F.lit(True).alias("dense")).unionByName(
        nearest.withColumn("dense", F.lit(False)))
    return events.select(key, F.col(lat).alias("lat"), F.col(lon).alias("lon")).join(found, ["lat", "lon"]).select(
        key, "hot_spot", "dense")


def _shared_links(blocks: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between cells that are near without any comparison. A cube as wide as a cell, but
    half a cell further along some axes, holds only neighbours too, so all cells it cuts are linked."""
    moved = F.array(*[F.struct(F.lit(i).alias("moved"), _cell_code(*[
        F.floor((F.col(f"fine.{axis}") + F.lit(step * FINER // 2)) / FINER) for axis, step in zip("xyz", steps)]
    ).alias("cube")) for i, steps in enumerate(product((0, 1), repeat=3)) if any(steps)])
    # A cube cuts at most eight cells.
    cut = blocks.select("cell", F.inline(moved)).distinct().groupBy("moved", "cube").agg(F.collect_set("cell").alias("cells"))
    return cut.select(F.array_min("cells").alias("a"), F.explode("cells").alias("b")).where("a < b").distinct()


def _connected_cells(dense: DataFrame, around: DataFrame, side: float, near: float) -> DataFrame:
    """``(cell, component)`` for every cell with dense positions; cells with such positions within reach of
    each other share a component, also through chains of them."""
    fine = side / FINER
    # Dealt by cell, so that the cubes of a cell's blocks are reduced to a few before they move on.
    blocks = materialize(dense.select("cell", "fine").repartition("cell").distinct())
    joined = connected_components(_shared_links(blocks)).toDF("cell", "area")
    areas = materialize(blocks.select("cell").distinct().join(joined, "cell", "left")
                        .select("cell", F.coalesce("area", "cell").alias("area")))
    # Only cells of different areas are compared, until one link between the two areas is found.
    pairs = materialize(around.where("cell < other").join(areas, "cell")
                        .join(areas.toDF("other", "other_area"), "other").where("area <> other_area")
                        .select("cell", "other", F.least("area", "other_area").alias("a"),
                                F.greatest("area", "other_area").alias("b")))
    met = (pairs.join(blocks, "cell")
           .join(blocks.select(F.col("cell").alias("other"), F.col("fine").alias("other_fine")), "other"))
    apart = [F.abs(F.col(f"fine.{axis}") - F.col(f"other_fine.{axis}")) for axis in "xyz"]
    # Two points lie at most (steps + 1) and at least (steps - 1) finer sides apart along each axis.
    most = sum(((d + 1) * (d + 1) for d in apart[1:]), (apart[0] + 1) * (apart[0] + 1)) * fine * fine
    gaps = [F.greatest(d - 1, F.lit(0)) for d in apart]
    least = sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]) * fine * fine
    met = materialize(met.where(least <= near).select(
        "cell", "other", "a", "b", "fine", "other_fine", (most <= near).alias("sure")))
    sure = materialize(met.where("sure").select("a", "b").distinct())
    # Only areas that nothing links yet are compared position by position.
    open_blocks = met.join(sure, ["a", "b"], "left_anti")
    here = dense.select("cell", "fine", F.struct("x", "y", "z").alias("here"))
    there = dense.select(F.col("cell").alias("other"), F.col("fine").alias("other_fine"),
                         F.struct("x", "y", "z").alias("there"))
    close = (open_blocks.join(here, ["cell", "fine"]).join(there, ["other", "other_fine"])
             .where(_squared_gap("here", "there") <= near).select("a", "b").distinct())
    merged = connected_components(sure.union(close)).withColumnRenamed("node", "area")
    return areas.join(merged, "area", "left").select("cell", F.coalesce("component", "area").alias("component"))


def area_summary(members: DataFrame, events: DataFrame, key: str = "ev_id", lat: str = "latitude",
                 lon: str = "longitude") -> DataFrame:
    """Centre (mean direction from the Earth's centre), events and dense events of every hot spot."""
    phi, theta = F.radians(lat), F.radians(lon)
    means = members.join(events.select(key, lat, lon), key).groupBy("hot_spot").agg(
        F.avg(F.cos(phi) * F.cos(theta)).alias("x"), F.avg(F.cos(phi) * F.sin(theta)).alias("y"),
        F.avg(F.sin(phi)).alias("z"), F.count(F.lit(1)).alias("events"),
        F.count_if("dense").alias("dense_events"))
    return means.select(
        "hot_spot", F.degrees(F.atan2("z", F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y")))).alias(lat),
        F.degrees(F.atan2("y", "x")).alias(lon), "events", "dense_events")
