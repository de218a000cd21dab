"""Joins by distance on the globe, by cells.

Places are put on the globe in space (x, y, z in km) and into cubes there. Unlike cells of latitude
and longitude, cubes are of one size everywhere, and whatever lies within a cube's side of a
place lies in one of the 27 cubes around it. Each cube is cut into small cells. Most questions are
settled between a place and a cell, of which there are few; only for the cells that a
circle cuts are single places compared. So a crowded cell never meets another place by place
unless the distance between the two leaves it open.

Places at the same spot should be merged before they are joined.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockroll.sources.sinks import stored

EARTH_KM = 6371.0
CELLS_PER_CUBE = 4  # along each side
XYZ = ("x", "y", "z")
CUBE, CELL = [f"cube_{a}" for a in XYZ], [f"cell_{a}" for a in XYZ]


def is_valid(lat: Column, lon: Column) -> Column:
    """Whether both are numbers on the globe; NaN and null are not."""
    return F.coalesce(F.abs(lat) <= 90, F.lit(False)) & F.coalesce(F.abs(lon) <= 180, F.lit(False))


def in_space(lat: Column, lon: Column) -> list[Column]:
    """x, y and z in km of a latitude and longitude in degrees, to the micrometre, so that a
    place has the same ones however it is written (180 and -180 degrees, say)."""
    a, b = F.radians(lat), F.radians(lon)
    return [F.round(EARTH_KM * c, 9).alias(n) for c, n in zip((F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)), XYZ)]


def chord(km: float) -> float:
    """The straight distance between places whose great-circle distance is ``km``."""
    return 2 * EARTH_KM * math.sin(min(km / EARTH_KM, math.pi) / 2)


def diagonal(side: float) -> float:
    """Of a cell in cubes with this side."""
    return side / CELLS_PER_CUBE * math.sqrt(3)


def with_cells(places: DataFrame, side: float) -> DataFrame:
    """Adds the cube of each place (cube_x, ...) and its cell (cell_x, ...)."""
    cells = [F.floor(F.col(a) / (side / CELLS_PER_CUBE)).alias(c) for a, c in zip(XYZ, CELL)]
    rows = places.select("*", *cells)
    return rows.select("*", *[F.floor(F.col(c) / CELLS_PER_CUBE).alias(k) for c, k in zip(CELL, CUBE)])


def around(rows: DataFrame) -> DataFrame:
    """``rows`` once for each of the 27 cubes around their own, which take its place."""
    steps = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    for c in CUBE:
        rows = rows.withColumn("_step", F.explode(steps)).withColumn(c, F.col(c) + F.col("_step")).drop("_step")
    return rows


def distance(a: str, b: str) -> Column:
    """The straight distance between the places in struct columns ``a`` and ``b``."""
    return F.sqrt(sum(((F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) ** 2 for c in XYZ), F.lit(0.0)))


def middle(side: float) -> Column:
    """The middle of the row's cell."""
    return F.struct(*[((F.col(c) + 0.5) * (side / CELLS_PER_CUBE)).alias(a) for a, c in zip(XYZ, CELL)])


def nearest(asked: DataFrame, known: DataFrame, key: str, label: str, start_km: float = 8.0) -> DataFrame:
    """(key, label) of the nearest place in ``known`` (x, y, z, label) for each row of ``asked``
    (key, x, y, z). Among equally near places the smallest label counts.

    Searches in cubes of ``start_km``, and for what is left in cubes eight times as large, until
    they hold the globe. In each cube only cells that may hold the nearest place are opened.
    """
    found, left, side = None, stored(asked), start_km
    known = stored(known)
    while not left.isEmpty():
        places = with_cells(known, side)
        cells = places.select(*CUBE, *CELL).distinct().withColumn("middle", middle(side))
        half = diagonal(side) / 2
        far = distance("at", "middle")
        reach = (around(with_cells(left, side)).select(key, F.struct(*XYZ).alias("at"), *CUBE)
                 .join(cells, CUBE).select(key, "at", *CELL, far.alias("far")).where(F.col("far") <= side + half))
        reach = stored(reach)
        least = reach.groupBy(key).agg((F.min("far") + half).alias("least"))
        near = (reach.join(least, key).where(F.col("far") - half <= F.col("least"))
                .join(places.select(*CELL, F.struct(*XYZ).alias("place"), label), CELL)
                .withColumn("far", distance("at", "place")).where(F.col("far") <= side)
                .groupBy(key).agg(F.min(F.struct("far", label)).alias("best")).select(key, F.col(f"best.{label}").alias(label)))
        near = stored(near)
        found = near if found is None else found.unionByName(near)
        left = stored(left.join(near, key, "left_anti"))
        if side > 2 * EARTH_KM:
            break
        side *= 8
    return found if found is not None else asked.select(key).join(known.select(label), F.lit(False))
