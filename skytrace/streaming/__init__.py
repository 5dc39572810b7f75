"""Structured Streaming jobs over the message log, and their sinks."""

from .jobs import (
    run_to_end,
    start_alert_episodes_job,
    start_alerts_job,
    start_console_job,
    start_country_summary_job,
    start_emergency_codes_job,
    start_enriched_summary_job,
    start_latest_state_job,
    start_position_history_job,
    start_position_log_job,
    start_quarantine_job,
    start_summary_partials_job,
    start_watermarked_summary_job,
)

__all__ = [
    "run_to_end",
    "start_alert_episodes_job",
    "start_alerts_job",
    "start_console_job",
    "start_country_summary_job",
    "start_emergency_codes_job",
    "start_enriched_summary_job",
    "start_latest_state_job",
    "start_position_history_job",
    "start_position_log_job",
    "start_quarantine_job",
    "start_summary_partials_job",
    "start_watermarked_summary_job",
]
