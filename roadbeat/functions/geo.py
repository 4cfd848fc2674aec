"""Geospatial helpers for ``"latitude,longitude"`` strings, distances and grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# Validate ranges with a regex, since casting to double would round 90.00000000000000001 to 90 and accept it.
_LATITUDE = r"-?0*([0-8]?[0-9](\.[0-9]+)?|90(\.0+)?)"
_LONGITUDE = r"-?0*((1[0-7]|[0-9])?[0-9](\.[0-9]+)?|180(\.0+)?)"


def is_valid_location(point: str) -> Column:
    """Check whether the entire string is an in-range ``latitude,longitude`` pair in plain decimal notation."""
    return F.col(point).rlike(rf"\A{_LATITUDE},{_LONGITUDE}\z")


def latitude_text(point: str) -> Column:
    """Extract the latitude substring from a location."""
    return F.substring_index(point, ",", 1)


def longitude_text(point: str) -> Column:
    """Extract the longitude substring from a location."""
    return F.substring_index(point, ",", -1)


def floor_hundredths(decimal_text: Column) -> Column:
    """Compute ``floor(100 * x)`` exactly from a decimal string. Floating-point error would put 30.07 in cell 3006."""
    integer_part, fractional_part = (
        F.regexp_extract(decimal_text, r"([0-9]+)\.?([0-9]*)", group)
        for group in (1, 2)
    )
    hundredths = F.concat(integer_part, F.rpad(fractional_part, 2, "0")).try_cast("int")
    has_remainder = fractional_part.rlike("^..0*[1-9]").cast("int")
    return F.when(decimal_text.startswith("-"), -hundredths - has_remainder).otherwise(
        hundredths
    )


def parse_coordinates(point: str) -> tuple[Column, Column]:
    """Parse a location into latitude and longitude in degrees. Both are null if the location is invalid."""
    latitude, longitude = (
        extract(point).try_cast("double") for extract in (latitude_text, longitude_text)
    )
    return F.when(is_valid_location(point), latitude), F.when(
        is_valid_location(point), longitude
    )


def z_order(point: str) -> Column:
    """Return a location's Z-order (Morton) code at about 10-metre resolution, or null if the location is invalid."""
    latitude, longitude = parse_coordinates(point)
    # Parsing binary digits as base 4 inserts a zero between adjacent bits, so the two axes can be interleaved.
    lat_bits, lon_bits = (
        F.conv(F.bin(F.floor(degrees * 10_000)), 4, 10).cast("bigint")
        for degrees in (latitude + 90, longitude + 180)
    )
    return 2 * lat_bits + lon_bits


def haversine_distance_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres between coordinates in degrees. Equal coordinates give exactly 0."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    half_chord = F.sqrt(
        lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    )
    return (
        2 * EARTH_RADIUS_M * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def to_cartesian_m(latitude: Column, longitude: Column) -> list[Column]:
    """Convert to Earth-centred x, y and z in metres, which avoids grid discontinuities at the poles and date line."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return [
        EARTH_RADIUS_M * axis
        for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    ]
