"""Test running aggregates, run detection and interval operators against plain Python loops."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gustline.operators.intervals import interval_totals, mark_covered
from gustline.operators.ordered import with_running_columns, find_runs
from gustline.operators.series import Series
from tests.rows import at, make_df, values

SERIES = Series(keys=("key",), time="time")
SCHEMA = "key string, time timestamp, x int"
INTERVAL_SCHEMA = "id int, key string, start timestamp, end timestamp"


def _make_points() -> list[tuple]:
    """Build two time-ordered series with many rows per minute, plus a single-row series."""
    rng = random.Random(0)
    points = [("lone", at(0), None)]
    for key in ("many", "more"):
        x = None
        for second in sorted(rng.sample(range(900), 120)):
            x = rng.choice([None, 1, 2]) if rng.random() < 0.15 else x
            points.append((key, at(seconds=second), x))
    return points


def _make_intervals() -> list[tuple]:
    early_ts = _make_points()[10][1]
    late_ts = _make_points()[70][1]
    bounds = [
        (early_ts, late_ts),
        (early_ts, late_ts),
        (at(0), early_ts),
        (late_ts, None),
    ]
    bounds += [(late_ts, early_ts), (early_ts, early_ts), (None, late_ts)]
    intervals = [(key, *pair) for key in ("many", "absent", None) for pair in bounds]
    return [(interval_id, *interval) for interval_id, interval in enumerate(intervals)]


def _covers(interval: tuple, point: tuple) -> bool:
    (_, key, start, end), (point_key, time, _) = interval, point
    return (
        key == point_key
        and start is not None
        and start <= time
        and (end is None or time < end)
    )


def test_running_sum_and_last_non_null_value(any_skew):
    expected, state = [], {}
    for key, time, x in _make_points():
        total, latest = state.get(key, (0, None))
        state[key] = total + (x or 0), x or latest
        expected.append((key, time, *state[key]))
    sums = {"total": F.coalesce("x", F.lit(0))}
    latest = {"latest": F.col("x")}
    actual_df = with_running_columns(
        make_df(SCHEMA, _make_points()), SERIES, sums, latest
    )
    assert values(actual_df, "key", "time", "total", "latest") == expected


@pytest.mark.parametrize("min_length", [1, 4])
def test_runs_end_on_value_change_or_time_gap(any_skew, min_length):
    max_gap, runs = timedelta(seconds=20), []
    for key, time, x in _make_points():
        if (
            runs
            and (runs[-1][0], runs[-1][3]) == (key, x)
            and time - runs[-1][2] <= max_gap
        ):
            runs[-1] = key, runs[-1][1], time, x, runs[-1][4] + 1
        else:
            runs.append((key, time, time, x, 1))
    actual_df = find_runs(
        make_df(SCHEMA, _make_points()), SERIES, "x", max_gap, min_length=min_length
    )
    expected = [run for run in runs if run[4] >= min_length]
    assert values(actual_df, "key", "first_ts", "last_ts", "x", "length") == expected


def test_interval_totals_include_row_in_every_covering_interval(any_skew):
    points = _make_points()
    expected = [
        (
            interval[0],
            sum(point[2] or 0 for point in points if _covers(interval, point)),
        )
        for interval in _make_intervals()
    ]
    intervals_df = make_df(INTERVAL_SCHEMA, _make_intervals())
    points_df = make_df(SCHEMA, points)
    actual_df = interval_totals(
        intervals_df, points_df, SERIES, "id", "start", "end", {"total": F.col("x")}
    )
    assert values(actual_df, "id", "total") == expected


def test_mark_covered_does_not_duplicate_rows_in_overlapping_intervals(any_skew):
    selected_intervals = _make_intervals()[:2]
    expected = [
        (*point[:2], any(_covers(interval, point) for interval in selected_intervals))
        for point in _make_points()
    ]
    intervals_df = make_df(INTERVAL_SCHEMA, _make_intervals())
    points_df = make_df(SCHEMA, _make_points())
    actual_df = mark_covered(
        points_df, intervals_df, SERIES, "start", "end", {"covered": F.col("id") < 2}
    )
    assert values(actual_df, "key", "time", "covered") == expected
