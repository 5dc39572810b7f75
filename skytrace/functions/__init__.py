"""Column expressions shared by the operators: time, text, numbers and records."""

from .numeric import marker_size, nan_to_null, speed_label
from .records import parse_record, parse_whole_object, quotes_number, record_json, record_struct, whole_object_members
from .timefmt import epoch_to_instant, epoch_to_iso, event_date, instant_to_iso, parse_instant, run_time

__all__ = [
    "epoch_to_instant",
    "epoch_to_iso",
    "event_date",
    "instant_to_iso",
    "marker_size",
    "nan_to_null",
    "parse_instant",
    "parse_record",
    "parse_whole_object",
    "quotes_number",
    "record_json",
    "record_struct",
    "run_time",
    "speed_label",
    "whole_object_members",
]
