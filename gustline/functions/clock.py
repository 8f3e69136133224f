"""Date and time arithmetic in the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def count_whole_steps(elapsed_micros: Column, step: timedelta) -> Column:
    """Return the number of whole steps in a duration, using exact integer division."""
    return F.call_function("div", elapsed_micros, F.lit(to_micros(step)))


def phase(timestamp: Column | str, step: timedelta) -> Column:
    """Return a timestamp's offset within its step, in microseconds.

    Timestamps with the same phase are a whole number of steps apart.
    """
    return F.pmod(F.unix_micros(timestamp), F.lit(to_micros(step)))


def step_start(timestamp: Column | str, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of `step` since the Unix epoch (midnight UTC)."""
    return F.timestamp_micros(F.unix_micros(timestamp) - phase(timestamp, step))


def step_number(timestamp: Column | str, step: timedelta) -> Column:
    """Return the index of the step containing a timestamp, counted from the Unix epoch."""
    return count_whole_steps(F.unix_micros(timestamp) - phase(timestamp, step), step)


def hour_start(timestamp: Column | str) -> Column:
    return step_start(timestamp, timedelta(hours=1))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def hours_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(timedelta(hours=1))
