"""Great-circle distance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in km used by the station analyses.
EARTH_RADIUS_KM = 6367.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``a`` is capped at 1 so rounding can never push ``asin`` out of its domain.
    A null coordinate gives a null distance.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    capped = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(capped))


def haversine_matrix_km(left: np.ndarray, right: np.ndarray, radius_km: float = EARTH_RADIUS_KM) -> np.ndarray:
    """``haversine_km`` between every two rows (latitude, longitude) of two arrays."""
    (phi1, lmb1), (phi2, lmb2) = np.radians(left).T[:, :, None], np.radians(right).T[:, None, :]
    a = np.sin((phi2 - phi1) / 2) ** 2 + np.cos(phi1) * np.cos(phi2) * np.sin((lmb2 - lmb1) / 2) ** 2
    return 2 * radius_km * np.arcsin(np.sqrt(np.minimum(a, 1.0)))
