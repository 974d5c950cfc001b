"""Great-circle distances between points given in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for all distances.
EARTH_RADIUS_M = 6371008.8
# Metres per mile as the distance reports count them (not 1609.344).
METRES_PER_MILE = 1609.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_metres(lat1, lon1, lat2, lon2) -> Column:
    """Metres between two points on a sphere; NULL if any coordinate is NULL.

    The inner term is clamped to 1 so rounding never makes ``asin`` NaN.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(h))


def miles_between(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle metres divided by 1609, not rounded."""
    return haversine_metres(lat1, lon1, lat2, lon2) / F.lit(METRES_PER_MILE)
