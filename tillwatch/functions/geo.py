"""Distances and speeds between location points (structs of ``event_time``, ``lat`` and ``lon``)."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.clock import hours_between

EARTH_RADIUS_KM = 6371.0
MAX_PLAUSIBLE_KMH = 900


def location_point() -> Column:
    """Return a struct of the current row's event time and coordinates."""
    return struct("event_time", "lat", "lon")


def has_position(point: Column) -> Column:
    """Return whether both coordinates are non-null and finite. The result is never null."""
    # Spark orders NaN above infinity, so the comparison excludes both.
    return coalesce(
        (F.abs(point["lat"]) < math.inf) & (F.abs(point["lon"]) < math.inf), lit(False)
    )


def has_valid_position(point: Column) -> Column:
    """Like :func:`has_position`, but also reject (0, 0), which terminals send when they have no GPS fix."""
    return has_position(point) & ((point["lat"] != 0) | (point["lon"] != 0))


def distance_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in km, or null if either point lacks finite coordinates."""

    def haversine(axis: str) -> Column:
        return F.pow(sin((radians(destination[axis]) - radians(origin[axis])) / 2), 2)

    cos_lat_product = cos(radians(origin["lat"])) * cos(radians(destination["lat"]))
    hav_central_angle = haversine("lat") + cos_lat_product * haversine("lon")
    # Floating-point error can push the term just outside [0, 1], where the inverse haversine is NaN.
    clamped = least(greatest(hav_central_angle, lit(0.0)), lit(1.0))
    return when(
        has_position(origin) & has_position(destination),
        2 * EARTH_RADIUS_KM * asin(sqrt(clamped)),
    )


def speed_kmh(distance: Column, origin: Column, destination: Column) -> Column:
    """Return the speed in km/h needed to cover ``distance`` between two points, or null if no time elapsed."""
    return try_divide(
        distance, F.abs(hours_between(origin["event_time"], destination["event_time"]))
    )
