"""Time expressions: ISO-8601 text to instants and back, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import ColumnOrName, to_col

# ISO-8601 with a zone offset ("+00:00" or "Z") and an optional fraction of 1-9 digits.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

_SECONDS_PER_DAY = 86400
_MICROS_PER_SECOND = 1_000_000
# The first second of year 1 and the last of year 9999: what four-digit years can show.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def parse_instant(text: ColumnOrName) -> Column:
    """Read ISO-8601 text with an offset as a timestamp.

    Empty text, text without an offset, and anything else that is not an
    instant gives null; nothing throws, whatever the ANSI setting.
    """
    return F.try_to_timestamp(to_col(text), F.lit(ISO_INSTANT_PATTERN))


def _utc_text(seconds: Column) -> Column:
    tod = F.pmod(seconds, F.lit(_SECONDS_PER_DAY))
    day = ((seconds - tod) / F.lit(_SECONDS_PER_DAY)).try_cast("int")
    date_text = F.date_from_unix_date(day).cast("string")
    clock = F.format_string(
        "%02d:%02d:%02d",
        (tod / 3600).cast("int"),
        (F.pmod(tod, F.lit(3600)) / 60).cast("int"),
        F.pmod(tod, F.lit(60)).cast("int"),
    )
    return F.concat(date_text, F.lit("T"), clock)


def epoch_to_iso(epoch_seconds: ColumnOrName) -> Column:
    """Epoch seconds as ``yyyy-MM-ddTHH:mm:ss+00:00``.

    Null stays null, and so does any number outside the years 1 to 9999, such as
    an epoch in milliseconds.
    """
    seconds = to_col(epoch_seconds).cast("long")
    return F.when(_has_date(seconds), F.concat(_utc_text(seconds), F.lit("+00:00")))


def epoch_to_instant(epoch_seconds: ColumnOrName) -> Column:
    """Epoch seconds as a timestamp; null outside the years 1 to 9999."""
    seconds = to_col(epoch_seconds).cast("long")
    return F.when(_has_date(seconds), F.timestamp_seconds(seconds))


def _has_date(seconds: Column) -> Column:
    return seconds.between(_FIRST_SECOND, _LAST_SECOND)


def instant_to_iso(instant: ColumnOrName) -> Column:
    """A timestamp as ISO-8601 UTC text with offset ``+00:00``.

    Microseconds are written, as six digits, only when they are not zero.
    """
    micros = F.unix_micros(to_col(instant))
    frac = F.pmod(micros, F.lit(_MICROS_PER_SECOND))
    seconds = ((micros - frac) / F.lit(_MICROS_PER_SECOND)).cast("long")
    fraction = F.when(frac != 0, F.format_string(".%06d", frac)).otherwise(F.lit(""))
    return F.when(micros.isNotNull(), F.concat(_utc_text(seconds), fraction, F.lit("+00:00")))


def run_time(now: Column | None = None) -> Column:
    """The clock of a run: ``now`` if given, else the query's current timestamp."""
    return now if now is not None else F.current_timestamp()


def event_date(time: ColumnOrName) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(to_col(time)) / 86400).cast("int"))
