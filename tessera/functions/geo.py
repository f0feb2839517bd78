"""Distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree used by the flat-earth distance below.
KM_PER_DEGREE = 111.0


def planar_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Flat approximation ``111 * sqrt(dlat^2 + dlon^2)`` in km, not a great-circle distance."""
    return F.lit(KM_PER_DEGREE) * F.sqrt(F.pow(lat1 - lat2, 2) + F.pow(lon1 - lon2, 2))
