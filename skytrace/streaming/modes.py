"""Starting a stream job by the name of its mode."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from . import jobs

MODES = ("console", "country-summary", "enriched-summary", "latest-positions", "alerts")


def start_mode(
    mode: str,
    messages: DataFrame,
    output: str,
    checkpoint: str,
    load_dimension: Callable[[], DataFrame] | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the job of one of ``MODES``; only ``enriched-summary`` needs ``load_dimension``."""
    if mode == "enriched-summary":
        if load_dimension is None:
            raise ValueError("enriched-summary needs a country dimension")
        return jobs.start_enriched_summary_job(messages, output, checkpoint, load_dimension, available_now)
    starters = {
        "console": jobs.start_console_job,
        "country-summary": jobs.start_country_summary_job,
        "latest-positions": jobs.start_position_log_job,
        "alerts": jobs.start_alerts_job,
    }
    if mode not in starters:
        raise ValueError(f"unknown mode {mode}; choose one of {', '.join(MODES)}")
    return starters[mode](messages, output, checkpoint, available_now)
