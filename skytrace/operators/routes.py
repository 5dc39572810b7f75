"""Airfields found from where aircraft take off and land, and the flights between them."""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import sin, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .separation import SPHERE_RADIUS_M
from .sessions import sessionize

#: Movements at most this far apart share an airfield.
AIRFIELD_REACH_M = 5000.0
#: Each step compares cells this many times smaller than the last.
_FINER = 8
_AXES = ("x", "y", "z")


def _saved(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _boxes(points: DataFrame, *cells: Column) -> DataFrame:
    """The bounds of the points in each cell and their smallest offset."""
    bounds = [f(axis).alias(f"{axis}_{name}") for axis in _AXES for f, name in ((F.min, "low"), (F.max, "high"))]
    boxes = points.groupBy(*cells).agg(F.min("msg_offset").alias("first"), *bounds)
    return boxes.withColumn("box", F.struct(*[f"{axis}_{end}" for axis in _AXES for end in ("low", "high")])).drop(
        *[f"{axis}_{end}" for axis in _AXES for end in ("low", "high")]
    )


def _between(a: str, b: str, least: bool) -> Column:
    """The least or greatest distance that a point of box ``a`` can have from one of box ``b``."""

    def along(axis: str) -> Column:
        low, high = (lambda box: F.col(f"{box}.{axis}_low")), (lambda box: F.col(f"{box}.{axis}_high"))
        if least:
            return F.greatest(low(a) - high(b), low(b) - high(a), F.lit(0.0))
        return F.greatest(high(a) - low(b), high(b) - low(a))

    return F.sqrt(reduce(Column.__add__, [along(axis) * along(axis) for axis in _AXES]))


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest node that each of ``nodes`` can reach: columns ``node, root``.

    Every step takes the smallest root among a node's neighbours and then that
    root's own root, so a chain of nodes needs a number of steps that grows far
    more slowly than its length.
    """
    links = _saved(links.union(links.select("b", "a")).distinct())
    roots = nodes.select("node", F.col("node").alias("root"))
    while True:
        near = links.join(roots, links.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        lowered = roots.join(near, roots.node == near.a, "left").select("node", "root", F.least("root", "near").alias("lower"))
        lowered = _saved(lowered)
        above = lowered.select(F.col("node").alias("above"), F.col("lower").alias("jump"))
        jumped = _saved(lowered.join(above, F.col("lower") == F.col("above")).select("node", "root", F.least("lower", "jump").alias("next")))
        roots = jumped.select("node", F.col("next").alias("root"))
        if jumped.where("next != root").isEmpty():
            return roots


def airfields(movements: DataFrame, reach_m: float = AIRFIELD_REACH_M) -> DataFrame:
    """Give every movement its airfield: columns ``msg_offset, airfield``, the smallest offset of the airfield.

    Movements at most ``reach_m`` apart share an airfield, and so do movements
    linked by a chain of such pairs. ``movements`` have a unique ``msg_offset`` and
    a position.

    A busy airfield has very many movements, so they are never compared pair by
    pair. Space is cut into cubes so small that all movements in one are linked.
    Whether two neighbouring cubes are linked mostly follows from the bounds of
    their movements. Where it does not, the bounds of ever smaller cells are
    compared, down to single positions.
    """
    reach = 2 * SPHERE_RADIUS_M * sin(reach_m / (2 * SPHERE_RADIUS_M))
    side = reach / sqrt(3) * (1 - 1e-9)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    on_sphere = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    points = _saved(movements.select("msg_offset", *[(v * SPHERE_RADIUS_M).alias(a) for v, a in zip(on_sphere, _AXES)]))

    def cell(level: int) -> Column:
        return F.struct(*[F.floor(F.col(a) / (side / _FINER**level)).alias(a) for a in _AXES])

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = pairs.withColumns({"least": _between("a_box", "b_box", True), "most": _between("a_box", "b_box", False)})
        return _saved(pairs.where(F.col("least") <= reach).drop("a_box", "b_box"))

    def side_of_pair(boxes: DataFrame, name: str) -> DataFrame:
        return boxes.select(*[F.col(c).alias(f"{name}_{c}") for c in boxes.columns])

    cubes = _saved(_boxes(points, cell(0).alias("cell")))
    ahead = [step for step in product(range(-2, 3), repeat=3) if step > (0, 0, 0)]
    steps = F.array(*[F.struct(*[F.lit(n).alias(a) for n, a in zip(step, _AXES)]) for step in ahead])
    a = side_of_pair(cubes, "a").withColumn("step", F.explode(steps))
    a = a.withColumn("b_cell", F.struct(*[(F.col(f"a_cell.{x}") + F.col(f"step.{x}")).alias(x) for x in _AXES])).drop("step")
    pairs = compared(a.join(side_of_pair(cubes, "b"), "b_cell").withColumnsRenamed({"a_first": "a", "b_first": "b"}))

    links, level = pairs.select("a", "b").limit(0), 0
    while True:
        linked = pairs.where(F.col("most") <= reach).select("a", "b").distinct()
        links = links.union(linked)
        unclear = pairs.where(F.col("most") > reach).join(linked, ["a", "b"], "left_anti").select("a", "b", "a_cell", "b_cell")
        if unclear.isEmpty():
            break
        level += 1
        finer = _boxes(points, cell(level - 1).alias("cell"), cell(level).alias("finer")).drop("first")
        pairs = unclear.join(side_of_pair(finer, "a"), "a_cell").join(side_of_pair(finer, "b"), "b_cell")
        pairs = compared(pairs.drop("a_cell", "b_cell").withColumnsRenamed({"a_finer": "a_cell", "b_finer": "b_cell"}))

    roots = _components(cubes.select(F.col("first").alias("node")), links)
    of_cube = cubes.join(roots, F.col("first") == F.col("node")).select("cell", F.col("root").alias("airfield"))
    return points.withColumn("cell", cell(0)).join(of_cube, "cell").select("msg_offset", "airfield")


def route_traffic(movements: DataFrame) -> DataFrame:
    """Flights, aircraft and mean duration for every pair of airfields of departure and arrival.

    ``movements`` are take-offs and landings with the ``msg_offset`` of their
    observation. They are read several times, so they are best materialized first.
    A flight is a take-off with the landing that follows it.
    """
    located = movements.where("latitude between -90 and 90 and longitude between -180 and 180")
    fields = _saved(airfields(located))
    places = located.select(F.col("msg_offset").alias("airfield"), "latitude", "longitude")
    ends = fields.join(places, "airfield")

    in_order = sessionize(movements, ["icao24"], "event_time", 0, 86400, carry=("movement", "msg_offset"))
    flights = in_order.where("movement = 'LANDING' and prev.movement = 'TAKEOFF'").select(
        "icao24",
        F.col("prev.msg_offset").alias("from_offset"),
        F.col("msg_offset").alias("to_offset"),
        ((F.unix_micros("event_time") - F.unix_micros("prev.time")) / F.lit(1e6)).alias("seconds"),
    )
    for end in ("from", "to"):
        renamed = {"msg_offset": f"{end}_offset", **{c: f"{end}_{c}" for c in ("airfield", "latitude", "longitude")}}
        flights = flights.join(ends.withColumnsRenamed(renamed), f"{end}_offset")
    return flights.groupBy("from_airfield", "to_airfield").agg(
        *[F.first(c).alias(c) for c in ("from_latitude", "from_longitude", "to_latitude", "to_longitude")],
        F.count("*").alias("flights"),
        F.countDistinct("icao24").alias("aircraft"),
        F.avg("seconds").alias("mean_duration_seconds"),
    )
