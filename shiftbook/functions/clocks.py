"""Time-of-day parsing, formatting and arithmetic.

A clock time has three representations: an HHMM integer in punches (605), a string in attendance
rows ('06:05'), and minutes since midnight (365) for arithmetic. Instants are UTC epoch minutes, so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440

# Matches 00:00 to 23:59 as HH:MM, or as HHMM with optional leading zeros. Allows space padding.
_VALID_CLOCK_PATTERN = r"^ *(?:(?:[01]\d|2[0-3]):?[0-5]\d|\d?[0-5]\d|\d) *\z"


def is_time_of_day(clock: Column) -> Column:
    """Check whether an HHMM integer is a valid time from 00:00 to 23:59."""
    return clock.between(0, 2359) & (clock % 100 < 60)


def format_clock(clock: Column) -> Column:
    """Format an HHMM integer as a zero-padded HH:MM string, e.g. 5 becomes '00:05'."""
    return F.overlay(F.lpad(clock.cast("string"), 4, "0"), F.lit(":"), 3, 0)


def clock_to_minutes(clock: Column) -> Column:
    """Convert an HHMM integer to minutes since midnight."""
    return clock - (clock / 100).cast("int") * 40


def format_minutes(minutes: Column) -> Column:
    """Format minutes since midnight as a zero-padded HH:MM string."""
    return format_clock(minutes + (minutes / 60).cast("int") * 40)


def clock_hour(text: Column) -> Column:
    """Extract the hour from an HH:MM string."""
    return F.substring(text, 1, 2).try_cast("int")


def is_parsable_clock(text: Column) -> Column:
    """Check whether a string is a valid time, e.g. '06:05', '0605' or '605  ', but not '03:0'."""
    return text.rlike(_VALID_CLOCK_PATTERN)


def parse_clock_digits(text: Column) -> Column:
    """Parse an already validated time string into an HHMM integer."""
    return F.replace(F.trim(text), F.lit(":"), F.lit("")).try_cast("int")


def read_clock(text: Column) -> Column:
    """Parse a time string into an HHMM integer, returning null if it is blank or malformed."""
    return F.when(is_parsable_clock(text), parse_clock_digits(text))


def signed_minute_diff(minutes: Column, origin: Column) -> Column:
    """Return the shortest signed difference in minutes, wrapping at midnight (-720 to 719)."""
    half_day = MINUTES_PER_DAY // 2
    return F.pmod(minutes - origin + half_day, F.lit(MINUTES_PER_DAY)) - half_day


def epoch_minute(day: Column, minutes: Column) -> Column:
    """Convert a date and an offset in minutes from its start to epoch minutes."""
    return F.unix_date(day).cast("long") * MINUTES_PER_DAY + minutes


def epoch_minute_to_timestamp(epoch_minutes: Column) -> Column:
    """Convert epoch minutes to a timestamp."""
    return F.timestamp_seconds(epoch_minutes * 60)
