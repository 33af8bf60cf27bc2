"""An exact similarity self-join on two thresholds: great-circle distance and name edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    col,
    cos,
    count,
    explode,
    expr,
    floor,
    least,
    levenshtein,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    when,
)

from fieldlake.operators.joins import join_on
from fieldlake.operators.reuse import shared

EARTH_RADIUS_METRES = 6_371_000.0

# Grid cell width in search radii, chosen so that most points' search areas overlap only a few cells.
_CELL_SIZE_IN_RADII = 6

# Cells with up to this many points are compared exhaustively. Denser cells are also blocked by name segment.
DENSE_CELL_THRESHOLD = 32


def haversine_metres(left: Column, right: Column) -> Column:
    """Return the haversine distance between two structs of `latitude` and `longitude` in degrees."""

    def haversine_term(name: str) -> Column:
        return F.pow(sin(radians(right[name] - left[name]) / 2), 2)

    cos_lat_product = cos(radians(left["latitude"])) * cos(radians(right["latitude"]))
    haversine = haversine_term("latitude") + cos_lat_product * haversine_term(
        "longitude"
    )
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(least(haversine, lit(1.0))))


def _to_cartesian() -> dict[str, Column]:
    """Return Earth-centred Cartesian coordinates in metres, avoiding edge cases at the poles and antimeridian."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "_x": EARTH_RADIUS_METRES * cos(latitude) * cos(longitude),
        "_y": EARTH_RADIUS_METRES * cos(latitude) * sin(longitude),
        "_z": EARTH_RADIUS_METRES * sin(latitude),
    }


def _hash_segment(
    index: int, max_edits: int, length_diff: int = 0, shift: int = 0
) -> Column:
    """Hash the substring at the position of segment `index` in a name `length_diff` shorter, offset by `shift`."""
    length = f"(length(name) - {length_diff})"
    start, end = (
        f"({length} * {boundary} div {max_edits + 1})"
        for boundary in (index, index + 1)
    )
    return expr(
        f"xxhash64({length}, {index}, substring(name, int({start}) + {shift + 1}, int({end} - {start})))"
    )


def _index_segments(max_edits: int) -> Column:
    """Split a name into `max_edits + 1` hashed segments, so that at least one is unaffected by the edits."""
    return array(*(_hash_segment(index, max_edits) for index in range(max_edits + 1)))


def _probe_segments(max_edits: int) -> Column:
    """Hash every substring that could match an unedited segment of a similar name of equal or shorter length.

    The bounds on the shift are from Li, Deng, Wang and Feng, "Pass-Join", 2011.
    """
    return array_distinct(
        array(
            *(
                _hash_segment(index, max_edits, length_diff, shift)
                for length_diff in range(max_edits + 1)
                for index in range(max_edits + 1)
                for shift in range(-index, index + 1)
                if abs(length_diff - shift) <= max_edits - index
            )
        )
    )


def find_similar_neighbours(
    points: DataFrame, group_column: str, max_metres: float, max_edits: int
) -> DataFrame:
    """Return every pair of points in the same group within `max_metres` and `max_edits`, exactly once.

    `points` must have a unique `point_id`, plus `latitude`, `longitude` and `name`, all non-null. The result
    contains both full records as the structs `one` and `other`, with `metres` and `name_edits`.

    Candidate pairs are blocked by the grid cells within the search radius and, in dense cells, also by a
    shared name segment. Neither filter drops a true match, and there is no cap on matches per point.
    """
    points = shared(points)
    cell_size = _CELL_SIZE_IN_RADII * max_metres
    radius = max_metres * 1.001
    axes = _to_cartesian()
    cell_keys = [group_column, *axes]
    point_struct = struct(*points.columns)

    home_cells = points.select(
        group_column,
        "name",
        point_struct.alias("one"),
        *(floor(coord / cell_size).alias(axis) for axis, coord in axes.items()),
    )
    search_cells = points.withColumn("other", point_struct)
    for axis, coord in axes.items():
        cell_range = sequence(
            floor((coord - radius) / cell_size), floor((coord + radius) / cell_size)
        )
        search_cells = search_cells.withColumn(axis, explode(cell_range))
    dense_cells = (
        home_cells.groupBy(*cell_keys)
        .agg((count("*") > DENSE_CELL_THRESHOLD).alias("_crowded"))
        .where("_crowded")
    )

    def add_blocking_keys(
        df: DataFrame, point_column: str, segments: Column
    ) -> DataFrame:
        blocks = when(col("_crowded"), segments).otherwise(array(lit(0)))
        return join_on(df, dense_cells, cell_keys, "left").select(
            *cell_keys, explode(blocks).alias("_block"), point_column
        )

    candidate_pairs = join_on(
        add_blocking_keys(home_cells, "one", _probe_segments(max_edits)),
        add_blocking_keys(search_cells, "other", _index_segments(max_edits)),
        [*cell_keys, "_block"],
    )
    left, right = col("one"), col("other")
    return (
        candidate_pairs.where(
            "(length(other.name), other.point_id) < (length(one.name), one.point_id)"
        )
        .select(
            left,
            right,
            haversine_metres(left, right).alias("metres"),
            levenshtein(left["name"], right["name"], max_edits).alias("name_edits"),
        )
        .where((col("metres") <= max_metres) & (col("name_edits") >= 0))
        .distinct()
    )
