"""Alerts and the landings that follow them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A landing later than this has nothing to do with an alert.
LANDING_SECONDS = 1800


def landings_after(alerts: DataFrame, landings: DataFrame, within_seconds: int = LANDING_SECONDS) -> DataFrame:
    """Every alert with the earliest landing of its aircraft in the ``within_seconds`` after it, if there is one.

    ``landings`` has ``icao24, event_time, latitude, longitude``. Both sides meet
    by aircraft and stretch of time, so an aircraft that raises many alerts is
    spread over as many keys as it has stretches.
    """
    span = within_seconds * 1_000_000

    def stretch(time: str) -> Column:
        return F.floor(F.unix_micros(F.col(time)) / span)

    landing = F.struct(F.col("event_time").alias("time"), "latitude", "longitude")
    by_stretch = (
        landings.select("icao24", F.explode(F.array(stretch("event_time"), stretch("event_time") - 1)).alias("stretch"), landing.alias("landing"))
        .groupBy("icao24", "stretch")
        .agg(F.sort_array(F.collect_list("landing")).alias("landings"))
    )
    seconds = lambda landing: (F.unix_micros(landing["time"]) - F.unix_micros("api_event_time")) / F.lit(1e6)
    following = F.filter("landings", lambda landing: (seconds(landing) > 0) & (seconds(landing) <= within_seconds))
    joined = alerts.withColumn("stretch", stretch("api_event_time")).join(by_stretch, ["icao24", "stretch"], "left")
    return joined.withColumn("landing", F.get(following, 0)).select(
        *alerts.columns,
        F.col("landing.time").alias("landing_time"),
        seconds(F.col("landing")).alias("seconds_to_landing"),
        F.col("landing.latitude").alias("landing_latitude"),
        F.col("landing.longitude").alias("landing_longitude"),
    )
