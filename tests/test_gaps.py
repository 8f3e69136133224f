import random
from datetime import timedelta

import pytest

from gustline.operators import gaps
from gustline.operators.series import parse_frequency
from gustline.plans import silver
from gustline.schema import HOURLY, MEASURES, TURBINE_DAY
from tests.compare import assert_same_rows
from tests.rows import at, reading, make_readings, values


def _null_reading(hour):
    return reading(hour, None, speed=None, direction=None)


def test_grid_is_aligned_to_first_reading_and_does_not_cross_midnight():
    hours_by_turbine = {
        "on the hour": [0, 1, 3],
        "quarter past": [0.25, 2.25],
        "second off": [0, 1 + 1 / 3600, 2],
        "overnight": [20, 27],
        "repeated": [5, 5, 6],
    }
    df = make_readings(
        *[
            reading(hour, turbine=name)
            for name in hours_by_turbine
            for hour in hours_by_turbine[name]
        ]
    )
    assert values(
        gaps.missing_intervals(df, HOURLY), "turbine_id", "missing_timestamp"
    ) == [
        ("on the hour", at(2)),
        ("quarter past", at(1.25)),
        ("second off", at(1)),
    ]


def test_expected_grid_flags_observed_timestamps():
    grid_df = gaps.expected_grid(
        make_readings(*map(reading, [0, 0, 1, 1.25])), HOURLY.every("30 minutes")
    )
    assert values(grid_df, "expected_timestamp", "is_observed", "max_ts") == [
        (at(0), True, at(1.25)),
        (at(0.5), False, at(1.25)),
        (at(1), True, at(1.25)),
    ]


def test_three_row_gap_is_imputed_and_four_row_gap_stays_null(any_skew):
    imputed_df = silver.imputed(
        make_readings(reading(0, 3.0), reading(4, 5.0), reading(9, 7.0))
    )
    columns = "timestamp", "power_output", "is_imputed", "source_file"
    assert values(imputed_df.filter("is_missing_row"), *columns) == [
        *[(at(hour), 3.0, True, None) for hour in (1, 2, 3)],
        *[(at(hour), None, False, None) for hour in (5, 6, 7, 8)],
    ]


def test_off_grid_reading_splits_long_gap(any_skew):
    df = make_readings(
        reading(0, 1.0), reading(2.2, 9.0), reading(2.5, 2.0), reading(6, 3.0)
    )
    assert values(silver.imputed(df).filter("is_imputed"), "power_output") == [
        1,
        1,
        2,
        2,
        2,
    ]


def test_single_pass_imputation_matches_stepwise_result(any_skew):
    rng = random.Random(0)
    df = make_readings(
        *[
            reading(quarter_hour / 4, rng.random(), turbine=turbine)
            for turbine, count in {"A": 2, "B": 15, "C": 90}.items()
            for quarter_hour in rng.sample(range(200), count)
        ]
    )
    missing_df = gaps.missing_intervals(df, HOURLY)
    stepwise_df = gaps.forward_fill(
        gaps.insert_placeholders(df, missing_df, HOURLY), HOURLY, 2
    )
    assert_same_rows(gaps.impute(df, HOURLY, 2), stepwise_df)

    counts_df = gaps.daily_counts(gaps.phase_counts(df, HOURLY), HOURLY).filter(
        "missing_count > 0"
    )
    expected_df = missing_df.groupBy(TURBINE_DAY).count()
    assert values(counts_df, *TURBINE_DAY, "missing_count") == values(
        expected_df, *TURBINE_DAY, "count"
    )


def test_forward_fill_uses_last_non_null_value_per_measure(any_skew):
    df = make_readings(
        _null_reading(0),
        reading(1, 1.0, speed=5.0, direction=None),
        reading(2, 2.0, speed=None, direction=None),
        _null_reading(100),
    )
    filled_df = gaps.forward_fill(df, HOURLY, max_gap_rows=1)
    assert values(
        filled_df, "timestamp", *MEASURES, "is_missing_row", "is_imputed"
    ) == [
        (at(0), None, None, None, True, False),
        (at(1), 5.0, None, 1.0, False, False),
        (at(2), None, None, 2.0, False, False),
        (at(100), 5.0, None, 2.0, True, True),
    ]


def test_frequency_requires_positive_number_and_unit():
    assert parse_frequency(" 10 Minutes") == timedelta(minutes=10)
    for frequency in ("hourly", "1 hour) x", "0 seconds"):
        with pytest.raises(ValueError):
            HOURLY.every(frequency)
