"""Test type casting, deduplication and validation. The malformed inputs are synthetic."""

import math
from datetime import date

from pyspark.sql import functions as F

from gustline.functions.parsing import data_group_of, parse_number, parse_timestamp
from gustline.operators.dedup import deduplicate
from gustline.plans import silver
from gustline.schema import SAMPLE_SCHEMA
from tests.rows import (
    DAY,
    INF,
    NAN,
    at,
    make_bronze_df,
    make_df,
    reading,
    make_readings,
    values,
)


def _parse_texts(parser, texts) -> dict:
    df = make_df("text string", [(text,) for text in texts])
    return dict(df.select("text", parser("text")).collect())


def test_parse_timestamp_converts_iso_formats_to_utc():
    expected = {
        "2025-03-01": at(0),
        "2025-03-01 10:30": at(10.5),
        " 2025-03-01T10:30:00 ": at(10.5),
        "2025-03-01T10:30:00Z": at(10.5),
        "2025-03-01T12:30+02:00": at(10.5),
        "2025-02-28T23:00:00-05:00": at(4),
        "2025-03-01 00:00:00.1234569": at(microseconds=123456),
    }
    assert _parse_texts(parse_timestamp, expected) == expected


def test_parse_timestamp_returns_null_for_malformed_input():
    texts = [
        None,
        "",
        " ",
        "now",
        "2025",
        "10:30",
        "1:30-05:00",
        "01/03/2025 10:00",
        "01-03-2025",
    ]
    texts += ["2025-02-30", "2025-03-01 24:00:00", "2025-03"]
    assert set(_parse_texts(parse_timestamp, texts).values()) == {None}


def test_parse_number_handles_sign_exponent_and_whitespace():
    expected = {
        "5": 5,
        "+2.5": 2.5,
        " -3 ": -3,
        "1.5E+1": 15,
        "Infinity": INF,
        "-INFINITY": -INF,
    }
    parsed = _parse_texts(parse_number, [*expected, "nAn"])
    assert math.isnan(parsed.pop("nAn"))
    assert parsed == expected


def test_parse_number_returns_null_for_malformed_input():
    texts = [None, "", " ", "1,5", "err", "5 MW", "12F", "3d ", "--", "to infinity"]
    assert set(_parse_texts(parse_number, texts).values()) == {None}


def test_data_group_is_first_number_after_prefix():
    expected = {
        "data_group_07.csv": "07",
        "resend_2_data_group_8_was_data_group_3.csv": "8",
        "data_group_5/part-0.csv": "5",
        "Data_Group_1.csv": "",
    }
    assert _parse_texts(data_group_of, expected) == expected


def test_standardize_casts_fields_and_preserves_extra_columns():
    bronze_df = make_bronze_df(reading("2025-03-01T23:00:00-02:00", 2.5, turbine=" a"))
    row = silver.standardize(bronze_df.withColumn("note", F.lit("kept"))).first()
    assert (row.timestamp, row.date) == (at(25), date(2025, 3, 2))
    assert (row.turbine_id, row.power_output, row.note) == (" a", 2.5, "kept")


def test_standardize_accepts_already_typed_fields():
    typed_df = silver.standardize(
        make_readings(reading(1, 2.5)).withColumn("turbine_id", F.lit(7))
    )
    assert values(typed_df, "turbine_id", "date", "power_output") == [("7", DAY, 2.5)]


def test_deduplication_keeps_lowest_reading_regardless_of_order_or_group(any_skew):
    duplicates = [
        reading(1, 3.0),
        reading(1, None),
        reading(1, NAN),
        reading(1, 2.0, group="2"),
        reading("2025-03-01T03:00:00+02:00", 2.0, group="10"),
    ]
    for rows in (duplicates, duplicates[::-1] * 2):
        deduped_df = silver.survivors(make_bronze_df(*rows))
        assert values(deduped_df, "data_group", "power_output") == [("10", 2.0)]


def test_deduplication_keeps_lowest_reading_even_if_invalid():
    deduped_df = silver.survivors(make_bronze_df(reading(1, 2.0), reading(1, -1.0)))
    assert silver.filter_valid(deduped_df).isEmpty()
    assert values(silver.filter_quarantined(deduped_df), "quarantine_reason") == [
        "negative_power_output"
    ]


def test_rows_with_missing_keys_are_not_deduplicated(any_skew):
    rows = [
        reading(None),
        reading("soon"),
        reading(1, turbine=None),
        reading(1, turbine=""),
    ]
    assert silver.survivors(make_bronze_df(*rows * 2)).count() == 8


def test_deduplicate_keeps_lowest_row_by_default():
    df = make_df(
        "k int, a int, b string",
        [(1, None, "a"), (1, 5, "z"), (1, 5, "b"), (2, 9, None)],
    )
    assert values(deduplicate(df, ["k"]), "k", "a", "b") == [(1, 5, "b"), (2, 9, None)]


def test_deduplicate_by_arrival_keeps_earliest_sample_regardless_of_measurements():
    def make_sample(sample_id, received_hour, power):
        return sample_id, "1", "A", at(0), 8.0, 180.0, power, at(received_hour)

    samples_df = make_df(
        SAMPLE_SCHEMA,
        [make_sample(1, 2, 1.0), make_sample(9, 1, 1.0), make_sample(5, 1, -7.0)],
    )
    assert values(silver.deduplicate_by_arrival(samples_df), "sample_id") == [5]


def test_quarantine_reason_is_first_failed_validation_rule():
    cases = {
        "missing_timestamp": reading(None, turbine=None),
        "missing_turbine_id": reading(0, turbine=None, speed=None),
        "missing_wind_speed": reading(0, speed=None, direction=None),
        "missing_wind_direction": reading(0, None, direction=None),
        "missing_power_output": reading(0, None, speed=-1.0),
        "negative_wind_speed": reading(0, speed=-INF, direction=-1.0),
        "wind_speed_out_of_range": reading(0, speed=NAN, direction=-1.0),
        "negative_wind_direction": reading(0, -1.0, direction=-0.1),
        "wind_direction_out_of_range": reading(0, -1.0, direction=360.1),
        "negative_power_output": reading(0, -0.001),
        "power_output_out_of_range": reading(0, 10.001),
    }
    readings_df = make_readings(*[(reason, *row[1:]) for reason, row in cases.items()])
    actual = values(
        silver.filter_quarantined(readings_df), "data_group", "quarantine_reason"
    )
    assert actual == [(reason, reason) for reason in sorted(cases)]
    assert silver.filter_valid(readings_df).isEmpty()


def test_boundary_values_are_valid():
    readings_df = make_readings(
        reading(0, 0.0, speed=-0.0, direction=0.0),
        reading(1, 10.0, speed=60.0, direction=360.0),
    )
    assert silver.filter_valid(readings_df).count() == 2
    assert silver.filter_quarantined(readings_df).isEmpty()
