"""Spatial self-join for finding pairs of points within a given distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridloom.functions.geo import EARTH_RADIUS_KM, great_circle_km
from gridloom.operators.joins import skew_safe_join
from gridloom.session import get_task_count

PLACES_PER_TILE = 500

_AXES = {
    "x": "cos(radians(lat)) * cos(radians(lon))",
    "y": "cos(radians(lat)) * sin(radians(lon))",
    "z": "sin(radians(lat))",
}


def find_nearby_pairs(
    points: DataFrame, radius_km: float, places_per_tile: int = PLACES_PER_TILE
) -> DataFrame:
    """Return all pairs of points (`id`, `lat`, `lon`) at most `radius_km` apart, as `id_a` < `id_b` and `distance_km`.

    Points are binned into a 3D grid, so the poles and the date line need no special handling, and each point
    probes only the cells within its search radius. Dense cells are salted into tiles that run as separate tasks.
    """
    # Add a one-metre tolerance so that floating-point error cannot drop a pair exactly at the radius.
    search_radius = (radius_km + 0.001) / EARTH_RADIUS_KM
    cell_keys = list(_AXES)

    def to_cell_index(coordinate: str) -> str:
        return f"floor(({coordinate}) / {2 * search_radius}D)"

    build_side = points.selectExpr(
        "id AS id_b",
        "lat AS lat_b",
        "lon AS lon_b",
        *(f"{to_cell_index(expr)} AS {axis}" for axis, expr in _AXES.items()),
    )
    tile_counts = build_side.groupBy(*cell_keys).agg(
        F.expr(f"ceil(count(*) / {places_per_tile}) AS n_tiles")
    )
    build_side = skew_safe_join(build_side, tile_counts, cell_keys).withColumn(
        "tile", F.expr("pmod(xxhash64(id_b), n_tiles)")
    )

    probe_side = points
    for axis, expr in _AXES.items():
        cell_range = f"sequence({to_cell_index(f'{expr} - {search_radius}D')}, {to_cell_index(f'{expr} + {search_radius}D')})"
        probe_side = probe_side.selectExpr("*", f"explode({cell_range}) AS {axis}")
    probe_side = skew_safe_join(probe_side, tile_counts, cell_keys).selectExpr(
        *cell_keys,
        "id AS id_a",
        "lat AS lat_a",
        "lon AS lon_a",
        "explode(sequence(0L, n_tiles - 1)) AS tile",
    )
    return (
        probe_side.repartition(get_task_count(points.sparkSession), *cell_keys, "tile")
        .join(build_side.hint("shuffle_hash"), [*cell_keys, "tile"])
        .where("id_a < id_b")
        .withColumn("distance_km", great_circle_km("lat_a", "lon_a", "lat_b", "lon_b"))
        .where(col("distance_km") <= radius_km)
        .select("id_a", "id_b", "distance_km")
    )
