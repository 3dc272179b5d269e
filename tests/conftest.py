import datetime as dt
import os
import tempfile

import pytest

from stormcell.session import build_session
from stormcell.sources.tables import READINGS_SCHEMA, STATIONS_SCHEMA


@pytest.fixture(scope="session")
def spark():
    # Tables that outlive a job start empty in every test run.
    state = tempfile.mkdtemp(prefix="stormcell-tests-")
    session = build_session("local[4]", shuffle_partitions=8, extra={"spark.checkpoint.dir": state})
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


LOADED = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def make_readings(spark, rows):
    """Readings from (station, 'YYYY-MM-DD', time, value[, quality[, loaded_at]]) tuples."""
    full = []
    for r in rows:
        station, day, time, value = r[:4]
        quality = r[4] if len(r) > 4 else "G"
        loaded = r[5] if len(r) > 5 else LOADED
        full.append((station, dt.date.fromisoformat(day), time, value, quality, loaded))
    return spark.createDataFrame(full, READINGS_SCHEMA)


def make_stations(spark, rows):
    """Stations from (station, latitude, longitude) tuples, other columns filled in."""
    start = dt.datetime(1900, 1, 1)
    full = [(s, f"Station {s}", 2.0, lat, lon, start, None, 100.0) for s, lat, lon in rows]
    return spark.createDataFrame(full, STATIONS_SCHEMA)
