"""Geospatial expressions for coordinates in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def position(latitude: str, longitude: str) -> Column:
    """Return a ``(lat, lon)`` struct, or null if a coordinate is missing or out of range."""
    lat, lon = F.col(latitude), F.col(longitude)
    return F.when(
        lat.between(-90, 90) & lon.between(-180, 180),
        F.struct(lat.alias("lat"), lon.alias("lon")),
    )


def haversine_km(origin: Column, destination: Column) -> Column:
    """Return the great-circle distance using the haversine formula, which is numerically stable at short range."""
    sin_half_dlat = F.sin(F.radians(destination["lat"] - origin["lat"]) / 2)
    sin_half_dlon = F.sin(F.radians(destination["lon"] - origin["lon"]) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(origin["lat"]))
        * F.cos(F.radians(destination["lat"]))
        * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def cartesian_km(point: Column) -> tuple[Column, Column, Column]:
    """Convert a position to Earth-centred x, y and z, avoiding edge cases at the poles and the antimeridian."""
    lat = F.radians(point["lat"])
    lon = F.radians(point["lon"])
    xy_radius = EARTH_RADIUS_KM * F.cos(lat)
    return xy_radius * F.cos(lon), xy_radius * F.sin(lon), EARTH_RADIUS_KM * F.sin(lat)
