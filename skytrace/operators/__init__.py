"""DataFrame-to-DataFrame operators. Each works on batch input; those used by the
stream jobs also work on streaming DataFrames."""

from .alerts import (
    AlertRule,
    alert_counts_by_country,
    alert_episodes,
    alert_instants,
    default_rules,
    high_speed_rule,
    low_altitude_rule,
    raise_alerts,
)
from .flights import flight_instants, flight_segments, positioned_airborne
from .parsing import (
    airborne_states,
    identified_states,
    parse_messages,
    parsed_columns,
    quarantined_messages,
    summarizable_states,
)
from .positions import latest_state_per_aircraft, position_candidates, position_log
from .quality import duplicate_messages, late_observations
from .sessions import sessionize
from .traffic import (
    approx_distinct_aircraft,
    country_summary,
    distinct_aircraft_per_window,
    enrich_summary,
    grid_density,
    hourly_and_daily_rollup,
    minute_windows,
    rollup_summary,
    summary_partials,
)

__all__ = [
    "AlertRule",
    "airborne_states",
    "alert_counts_by_country",
    "alert_episodes",
    "alert_instants",
    "approx_distinct_aircraft",
    "country_summary",
    "default_rules",
    "distinct_aircraft_per_window",
    "duplicate_messages",
    "enrich_summary",
    "flight_instants",
    "flight_segments",
    "grid_density",
    "high_speed_rule",
    "hourly_and_daily_rollup",
    "identified_states",
    "late_observations",
    "latest_state_per_aircraft",
    "low_altitude_rule",
    "minute_windows",
    "parse_messages",
    "parsed_columns",
    "position_candidates",
    "position_log",
    "positioned_airborne",
    "quarantined_messages",
    "raise_alerts",
    "rollup_summary",
    "sessionize",
    "summarizable_states",
    "summary_partials",
]
