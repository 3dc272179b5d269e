"""Typed readers for the input tables and raw reading files."""

from stormcell.sources.tables import (
    READINGS_SCHEMA,
    STATIONS_SCHEMA,
    read_table,
    read_readings,
    read_stations,
)
