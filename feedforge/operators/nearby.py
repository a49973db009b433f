"""Searches by distance on the earth's surface, without comparing all pairs.

Points are placed in space on a sphere, where straight distances rise with those along the
surface and grid cells are cubes, so poles and the date line need no special care.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.operators.components import connect

EARTH_RADIUS = 6_371_000.0
AXES = ("x", "y", "z")
# Cells of the nearest-neighbour search as powers of two to an axis, from about 800 km to 200 m.
LEVELS = (4, 7, 10, 13, 16)
# Room for rounding when bounds are compared.
_SLACK = 1e-12


def valid_position(lat: Column, lon: Column) -> Column:
    """Whether both are set and in range; (0, 0) stands for an unknown position."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))


def with_space(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add the point's place on the unit sphere, ``x``, ``y`` and ``z``."""
    north, east = F.radians(lat), F.radians(lon)
    return df.withColumns({"x": F.cos(north) * F.cos(east), "y": F.cos(north) * F.sin(east), "z": F.sin(north)})


def distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(F.lit(1.0), half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2))))


def near_any(df: DataFrame, others: DataFrame, metres: float, keys: tuple[str, ...] = (), less: str | None = None,
             matched: bool = True) -> DataFrame:
    """Rows of ``df`` within ``metres`` of some row of ``others``, or with ``matched`` false the
    rest, rows without a position among them.

    Both have ``lat`` and ``lon``.  The other row must have equal ``keys``, and a smaller value of
    the column ``less``, when given.  Cells are as wide as the distance, so only a row's own cell
    and those around it can hold a match.
    """
    width = 2 * math.sin(min(metres / EARTH_RADIUS, math.pi) / 2) + _SLACK
    cell = lambda axis: F.floor(F.col(axis) / width)
    places = others.groupBy("lat", "lon", *keys).agg(F.min(less or F.lit(0)).alias("__least"))
    around = with_space(places).withColumns({"__lat": F.col("lat"), "__lon": F.col("lon"), **{f"__{k}": F.col(k) for k in keys}})
    for axis in AXES:
        around = around.withColumn(f"__{axis}", F.explode(F.sequence(cell(axis) - 1, cell(axis) + 1)))
    around = around.select("__least", "__lat", "__lon", *[f"__{c}" for c in (*keys, *AXES)])
    own = with_space(df).withColumns({f"__own_{a}": cell(a) for a in AXES}).drop(*AXES)
    match = distance(F.col("lat"), F.col("lon"), F.col("__lat"), F.col("__lon")) <= metres
    for mine, theirs in [(f"__own_{a}", f"__{a}") for a in AXES] + [(k, f"__{k}") for k in keys]:
        match = match & (F.col(mine) == F.col(theirs))
    if less:
        match = match & (F.col("__least") < F.col(less))
    return own.join(around, match, "left_semi" if matched else "left_anti").drop(*[f"__own_{a}" for a in AXES])


# Parts of a cell to an axis when groups are formed; cell numbers take 21 bits an axis.
_PARTS = 8
_SIDE = 1 << 21


def with_neighbours(df: DataFrame, metres: float, name: str) -> DataFrame:
    """Add the long column ``name``, equal for rows joined by a chain of positions that are at
    most ``metres`` (12 or more) apart.  ``df`` has valid ``lat`` and ``lon``.

    Cells are so small that all their points are neighbours; only cells are linked.  Whether two
    cells have neighbours follows from the bounds of their parts, and positions are compared only
    between parts for which the bounds leave it open, so crowded places don't give all pairs.
    """
    # A cell asks for many others, which Spark's size estimates leave out: without the hints it
    # may broadcast a table many times larger than all positions.
    reach = 2 * math.sin(metres / EARTH_RADIUS / 2)
    width = reach / math.sqrt(3) * (1 - 1e-6)
    if 2 / width >= _SIDE:
        raise ValueError("positions less than 12 m apart can't be told by cells")
    near, far = (reach * reach * f for f in (1 + 1e-6, 1 - 1e-6))
    number = lambda values, base: (values[0] * base + values[1]) * base + values[2]
    cells = [F.floor((F.col(a) + 1) / width) for a in AXES]
    parts = [F.floor((F.col(a) + 1) / width * _PARTS) - c * _PARTS for a, c in zip(AXES, cells)]
    located = with_space(df.select("lat", "lon").distinct()).withColumns({"cell": number(cells, _SIDE), "part": number(parts, _PARTS)})
    boxes = located.groupBy("cell", "part").agg(*[f(a).alias(f"{a}{i}") for a in AXES for i, f in enumerate((F.min, F.max))])
    boxes = boxes.groupBy("cell").agg(F.collect_list(F.struct("part", *[f"{a}{i}" for a in AXES for i in (0, 1)])).alias("boxes"))

    around = [number(d, _SIDE) for d in itertools.product(range(-2, 3), repeat=3)]
    asked = boxes.select(F.col("cell").alias("a"), F.explode(F.array(*[F.col("cell") + d for d in around if d > 0])).alias("b"))
    pairs = asked.join(boxes.select(F.col("cell").alias("b"), F.col("boxes").alias("theirs")).hint("merge"), "b").join(
        boxes.select(F.col("cell").alias("a"), F.col("boxes").alias("own")).hint("merge"), "a")
    gap = lambda p, q: sum(F.pow(F.greatest(p[f"{a}0"] - q[f"{a}1"], q[f"{a}0"] - p[f"{a}1"], F.lit(0.0)), 2) for a in AXES)
    span = lambda p, q: sum(F.pow(F.greatest(p[f"{a}1"] - q[f"{a}0"], q[f"{a}1"] - p[f"{a}0"]), 2) for a in AXES)
    certain = F.exists("own", lambda p: F.exists("theirs", lambda q: span(p, q) <= far))
    unsure = F.flatten(F.transform("own", lambda p: F.transform(
        F.filter("theirs", lambda q: gap(p, q) <= near), lambda q: F.struct(p["part"].alias("own"), q["part"].alias("theirs")))))
    # A null stands for neighbours that need no comparison.
    pairs = pairs.select("a", "b", F.explode(F.when(certain, F.array(F.lit(None))).otherwise(unsure)).alias("parts"))
    side = lambda cell, part, suffix: located.select(
        F.col("cell").alias(cell), F.col("part").alias(part), F.col("lat").alias(f"lat{suffix}"), F.col("lon").alias(f"lon{suffix}"))
    first, second = side("a", "own", 1), side("b", "theirs", 2)
    compared = pairs.filter("parts IS NOT NULL").select("a", "b", "parts.*").join(first.hint("merge"), ["a", "own"])
    apart = distance(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    compared = compared.join(second.hint("merge"), (compared["b"] == second["b"]) & (compared["theirs"] == second["theirs"]) & (apart <= metres), "left_semi")
    roots = connect(pairs.filter("parts IS NULL").select("a", "b").union(compared.select("a", "b")))
    groups = located.join(roots.hint("merge"), located["cell"] == roots["node"], "left").select("lat", "lon", F.coalesce("root", "cell").alias(name))
    return df.join(groups.hint("merge"), ["lat", "lon"])


def _cell(level: int) -> Column:
    """Number of the cube that holds a point, of ``2 ** level`` to an axis."""
    side = 1 << level
    number = F.lit(0).cast("long")
    for axis in AXES:
        number = number * side + F.least(F.floor((F.col(axis) + 1) / 2 * side), F.lit(side - 1))
    return number


def _bounds(box: Column) -> tuple[Column, Column]:
    """Least and greatest squared distance from the point (x, y, z) to any point of a box."""
    near, far = F.lit(0.0), F.lit(0.0)
    for axis in AXES:
        below, above = box[f"{axis}0"] - F.col(axis), F.col(axis) - box[f"{axis}1"]
        near = near + F.pow(F.greatest(below, above, F.lit(0.0)), 2)
        far = far + F.pow(F.greatest(F.abs(below), F.abs(above)), 2)
    return near, far


def nearest(queries: DataFrame, points: DataFrame, k: int, order: tuple[str, ...]) -> DataFrame:
    """The ``k`` nearest ``points`` of every position in ``queries``, fewer if there are fewer.

    Both have ``lat`` and ``lon``.  Returns one row for each distinct position and ``rank``, with
    ``distance_m`` and ``point`` (the other columns of ``points``); ties go by the columns
    ``order``, which tell all points apart.

    Search goes from large cells to small ones.  A cell is left out once enough points are
    certain to be nearer than all of its own, so each position keeps a few cells a level,
    however far off or crowded its neighbours are.
    """
    values = [c for c in points.columns if c not in ("lat", "lon")]
    # Of points at one place only the first k can count.
    ranked = points.select("lat", "lon", F.struct(*order, *[c for c in values if c not in order]).alias("point"))
    places = with_space(_least(ranked, ["lat", "lon"], "point", k).withColumnRenamed("least", "here"))
    places = places.withColumns({f"cell{level}": _cell(level) for level in LEVELS})

    box = [f(a).alias(f"{a}{i}") for a in AXES for i, f in enumerate((F.min, F.max))]

    def cells(level: int, *parent: str) -> DataFrame:
        grouped = places.groupBy(f"cell{level}", *parent).agg(*box, F.sum(F.size("here")).alias("points"))
        return grouped.select(F.struct(F.col(f"cell{level}").alias("cell"), *[f"{a}{i}" for a in AXES for i in (0, 1)], "points").alias("box"), *parent)

    # The sphere's surface meets a limited number of the largest cells.
    top = cells(LEVELS[0]).agg(F.collect_list("box").alias("boxes"))
    asked = with_space(queries.select("lat", "lon").distinct())
    open_cells = asked.select("*", F.explode(top.scalar()).alias("box"))
    for upper, level in zip(LEVELS, LEVELS[1:] + (None,)):
        near, far = _bounds(F.col("box"))
        open_cells = open_cells.withColumns({"near": near, "far": far})
        # Within the farthest reach of k cells, or of one cell with k points, there are k points.
        reach = open_cells.groupBy("lat", "lon", *AXES).agg(
            F.collect_list(F.struct("near", "far", F.col("box.cell").alias("cell"), (F.col("box.points") >= k).alias("full"))).alias("cells"))
        enough = F.least(F.get(F.array_sort(F.transform("cells", lambda c: c["far"])), k - 1),
                         F.array_min(F.transform("cells", lambda c: F.when(c["full"], c["far"]))))
        # The bound is a column before the cells are taken apart, so it is worked out once for all of them.
        reach = reach.withColumn("enough", enough).select("lat", "lon", *AXES, "enough", F.explode("cells").alias("c"))
        reach = reach.filter(F.coalesce(F.col("c.near") <= F.col("enough") + _SLACK, F.lit(True))).select(
            "lat", "lon", *AXES, F.col("c.cell").alias(f"cell{upper}"))
        if level:
            open_cells = reach.join(cells(level, f"cell{upper}"), f"cell{upper}").drop(f"cell{upper}")
    found = reach.select("lat", "lon", f"cell{upper}").join(
        places.select(F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "here", f"cell{upper}"), f"cell{upper}")
    found = found.select("lat", "lon", distance(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")).alias("distance_m"),
                         F.explode("here").alias("point"))
    best = _least(found.select("lat", "lon", F.struct("distance_m", "point").alias("match")), ["lat", "lon"], "match", k)
    return best.select("lat", "lon", F.posexplode("least").alias("pos", "match")).select(
        "lat", "lon", (F.col("pos") + 1).alias("rank"), "match.distance_m", "match.point")


def _least(rows: DataFrame, keys: list[str], value: str, k: int) -> DataFrame:
    """The ``k`` least values of each group, sorted, as ``least``."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(value))
    few = rows.withColumn("__place", place).filter(F.col("__place") <= k)
    return few.groupBy(*keys).agg(F.array_sort(F.collect_list(value)).alias("least"))
