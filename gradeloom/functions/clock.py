"""Wall-clock time functions, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeloom.functions.columns import first_match
from gradeloom.functions.numbers import clip_magnitude
from gradeloom.functions.text import split_part
from gradeloom.policy import Policy

_ZONED_TIME = r"(?s)\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d.{4}\z"
_TIME_OF_DAY = r"\A(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?\z"
_TWELVE_HOUR_TIME = r"(?i)\A(?:0?[1-9]|1[0-2]):[0-5]\d [AP]M\z"

# The span of the full timestamp range, enough to reach either bound from any timestamp.
_MAX_DURATION_SECONDS = (datetime.max - datetime.min).total_seconds()


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a Python date or datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_interval(seconds: Column | int) -> Column:
    """Convert a possibly fractional number of seconds to an interval."""
    return F.expr("INTERVAL '1' SECOND") * seconds


def to_bounded_interval(seconds: Column) -> Column:
    """Convert finite seconds to an interval, clipped so it can safely be added to a timestamp."""
    return to_interval(clip_magnitude(seconds, _MAX_DURATION_SECONDS))


def clamp_timestamp(ts: Column) -> Column:
    """Clamp a timestamp to the supported range of years 1 to 9999."""
    min_ts = timestamp_ntz_literal(datetime.min)
    max_ts = timestamp_ntz_literal(datetime.max)
    return F.when(ts < min_ts, min_ts).when(ts > max_ts, max_ts).otherwise(ts)


def parse_submitted_time(text: Column) -> Column:
    """``2022-10-11 10:20:00 EDT`` as a timestamp; the zone is cut off and not applied."""
    return F.when(
        text.rlike(_ZONED_TIME), F.substring(text, 1, 19).try_cast("timestamp_ntz")
    )


def parse_time_of_day(text: Column) -> Column:
    """Parse a time like ``9:40`` or ``09:40:30`` into seconds since midnight."""
    padded = F.concat(text, F.lit(":00"))
    hours, minutes, seconds = (
        split_part(padded, ":", n).try_cast("int") for n in (1, 2, 3)
    )
    return F.when(text.rlike(_TIME_OF_DAY), hours * 3600 + minutes * 60 + seconds)


def format_time_of_day(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``."""
    dummy_ts = timestamp_ntz_literal(date(2000, 1, 1)) + to_interval(seconds)
    return F.substring_index(dummy_ts.cast("string"), " ", -1)


def parse_hour(text: Column) -> Column:
    """Extract the hour (0-23) from a 12-hour time such as ``02:10 pm``."""
    hour_mod_12 = split_part(text, ":", 1).try_cast("int") % 12
    pm_offset = F.when(text.rlike("[pP]"), 12).otherwise(0)
    return F.when(text.rlike(_TWELVE_HOUR_TIME), hour_mod_12 + pm_offset)


def slot_start(day: Column, hour: Column, policy: Policy) -> Column:
    """Return the slot start time for a day number and hour, accounting for rescheduled days."""
    overrides = [
        (day == planned, actual) for planned, actual in policy.moved_days.items()
    ]
    actual_day = first_match(overrides).otherwise(day) if overrides else day
    return timestamp_ntz_literal(policy.week_start) + F.make_dt_interval(
        actual_day, hour
    )


def due_time(start: Column, sign_out_seconds: Column, policy: Policy) -> Column:
    """Return a student's deadline: their sign-out time on the slot's date, else the slot's end.

    A sign-out after the end extends the slot, which is how staff grant extra time.
    """
    slot_end = start + to_interval(policy.slot_minutes * 60)
    sign_out_ts = start.cast("date").cast("timestamp_ntz") + to_interval(
        sign_out_seconds
    )
    return F.when(F.isnull(sign_out_seconds), slot_end).otherwise(sign_out_ts)


def seconds_past(ts: Column, cutoff: Column) -> Column:
    """Return the seconds from ``cutoff`` to ``ts``, or null if ``ts`` is not after ``cutoff``."""
    return F.when(ts > cutoff, F.timestamp_diff("MICROSECOND", cutoff, ts) / 1e6)


def period_number(ts: Column, minutes: int) -> Column:
    """Return the chronological index of the ``minutes``-long tumbling window containing ``ts``."""
    return F.floor(
        F.timestamp_diff("MINUTE", timestamp_ntz_literal(date.min), ts) / minutes
    )


def format_run_timestamp(ts: Column) -> Column:
    """Format a timestamp as ``yyyyMMddTHHmmss``, the prefix of output names."""
    return F.translate(F.substring(ts.cast("string"), 1, 19), " -:", "T")
