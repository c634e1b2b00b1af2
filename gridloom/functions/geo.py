"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the haversine distance between coordinates in degrees: exactly 0 if equal, null if any is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return expr(
        f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(if({haversine} > 1, 1, {haversine})))"
    )
