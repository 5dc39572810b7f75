"""The aircraft registry: who operates which aircraft, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import read_table

REGISTRY_TABLE = "aircraft_registry"


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    """``entry_id, icao24, aircraft_type, operator, valid_from``, values unchanged."""
    return read_table(spark, folder, REGISTRY_TABLE).select("entry_id", "icao24", "aircraft_type", "operator", "valid_from")
