"""The country dimension: ``country, region, continent``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import COUNTRY_SCHEMA
from .tables import read_table

COUNTRY_TABLE = "country_regions"


def read_country_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension table of a table folder, values unchanged."""
    return read_table(spark, folder, COUNTRY_TABLE, COUNTRY_SCHEMA)


def read_country_csv(spark: SparkSession, path: str) -> DataFrame:
    """The dimension from a CSV file with a header, read with its declared schema.

    Blank lines give no row; repeated rows and repeated countries are kept.
    """
    return (
        spark.read.schema(COUNTRY_SCHEMA)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
