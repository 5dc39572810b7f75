"""Defaults of the pipeline, each overridable by a keyword argument."""

from __future__ import annotations

# Event-time bucket of the summaries and the lateness bound of the stateful summary.
WINDOW_DURATION = "1 minute"
WATERMARK_DELAY = "2 minutes"
WATERMARK_DELAY_SECONDS = 120

# Alert thresholds: metres and metres per second.
LOW_ALTITUDE_MAX_M = 500.0
LOW_ALTITUDE_MIN_SPEED_MPS = 70.0
HIGH_SPEED_MIN_MPS = 300.0

# States kept per poll by the producer, and per poll in a saved sample.
PUBLISH_CAP = 500
SAMPLE_CAP = 25

# Message bus defaults.
DEFAULT_BOOTSTRAP_SERVERS = "localhost:9092"
DEFAULT_TOPIC = "aircraft_states_raw"

# Names of the output tables and their folders under an output root.
SUMMARY_DIR = "country_summary"
ENRICHED_SUMMARY_DIR = "country_summary_enriched"
POSITION_LOG_DIR = "latest_aircraft"
ALERTS_DIR = "alerts"

# Report sizes.
TOP_COUNTRIES = 12
TOP_POSITIONS = 15
RECENT_ALERTS = 25

# Fallback values used by the reports and alert key.
UNKNOWN_PLACE = "Unknown"
UNKNOWN_KEY = "unknown"
