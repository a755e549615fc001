"""Coordinates, bounding boxes and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerogrid.defaults import Box
from aerogrid.schemas import COORDINATE

EARTH_RADIUS_KM = 6371.0
MICRO_PER_DEGREE = 1_000_000

# Column names returned by :func:`unit_vector`.
AXES = ("x", "y", "z")

# The smallest magnitude that overflows three integer digits when rounded to six decimal places.
_COORDINATE_LIMIT = 999.9999995


def fits_coordinate(degrees: Column) -> Column:
    """Check whether a number fits the coordinate type. False for null, NaN and infinity."""
    return (
        degrees.isNotNull()
        & (degrees > -_COORDINATE_LIMIT)
        & (degrees < _COORDINATE_LIMIT)
    )


def as_coordinate(degrees: Column) -> Column:
    """Round degrees half up to six decimal places to remove float noise; null on overflow."""
    return degrees.try_cast(COORDINATE)


def to_micro_degrees(degrees: Column) -> Column:
    """Return :func:`as_coordinate` in integer microdegrees, for keys of very large tables.

    Casting a double to a decimal goes through a string and dominates scan time, so the cast is
    used only for the rare values near a rounding tie, where float arithmetic could round wrongly.
    """
    scaled = degrees * MICRO_PER_DEGREE
    rounded = F.rint(scaled)
    is_safe_to_round = fits_coordinate(degrees) & (F.abs(scaled - rounded) < 0.499)
    exact = (as_coordinate(degrees) * MICRO_PER_DEGREE).cast("int")
    return F.when(is_safe_to_round, rounded.cast("int")).otherwise(exact)


def from_micro_degrees(micro_degrees: Column) -> Column:
    """Convert integer microdegrees to a decimal coordinate.

    Casting a microsecond interval to decimal seconds is exact and far cheaper than decimal
    multiplication.
    """
    return (F.expr("INTERVAL '0.000001' SECOND") * micro_degrees).cast(COORDINATE)


def encode_point(lat_micro: Column, lon_micro: Column) -> Column:
    """Pack a point in microdegrees into one bigint that sorts by latitude, then longitude."""
    return F.shiftleft(lat_micro.cast("bigint"), 32) + lon_micro.cast("bigint")


def in_box(lat: Column, lon: Column, box: Box, bound_type: str = "double") -> Column:
    """Check whether a point is inside ``box``. False, never null, for a null or NaN coordinate.

    The predicate is pushed down to a Parquet scan when ``bound_type`` matches the coordinate type.
    """
    south, north, west, east = (
        F.lit(bound).cast(bound_type)
        for bound in (box.south, box.north, box.west, box.east)
    )
    has_coordinates = lat.isNotNull() & lon.isNotNull()
    return has_coordinates & lat.between(south, north) & lon.between(west, east)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance between two points in degrees; null if any input is null."""
    phi1, lam1, phi2, lam2 = map(F.radians, (lat1, lon1, lat2, lon2))
    hav_angle = _haversine(phi2 - phi1) + F.cos(phi1) * F.cos(phi2) * _haversine(
        lam2 - lam1
    )
    # Float error can push the sum just outside [0, 1]. Clamping skips nulls, hence the null check.
    half_angle = F.asin(F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), hav_angle))))
    return F.when(
        (phi1 + lam1 + phi2 + lam2).isNotNull(), half_angle * (2 * EARTH_RADIUS_KM)
    )


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), 2)


def unit_vector(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert a point to a 3D unit vector, avoiding edge cases at the poles and antimeridian."""
    phi, lam = F.radians(lat), F.radians(lon)
    return {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}
