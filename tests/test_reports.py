"""Test report boundary conditions, which real data rarely hits exactly."""

import math
import zoneinfo
from datetime import UTC, date, datetime, timedelta

from gustline.reports import anomalies, availability, faults, fleet, production, quality
from gustline.sources.archive import SCHEMAS
from tests.rows import DAY, at, make_df, reading, make_readings, values


def _make_registry(*turbines: str, zone=lambda turbine: None):
    rows = [(turbine, "1", 1, zone(turbine), None, None) for turbine in turbines]
    return make_df(SCHEMAS["turbine_registry"], rows)


def _make_readings_with_expected_power(*rows: tuple):
    models_df = make_df(
        SCHEMAS["turbine_models"], [(1, "made up", 5.0, [0.0, 2.0, 4.0])]
    )
    return fleet.with_expected_power(
        make_readings(*rows), fleet.get_rated_turbines(_make_registry("A"), models_df)
    )


def test_circular_mean_wraps_at_north_and_is_null_for_opposite_directions():
    directions = {0: 350.0, 0.5: 10.0, 1: 90.0, 1.5: 270.0, 2: 359.9999999}
    df = make_readings(
        *[reading(hour, direction=angle) for hour, angle in directions.items()]
    )
    means = values(production.hourly_means(df), "hour_start", "avg_wind_direction")
    assert means == [(at(0), 0), (at(1), None), (at(2), 0)]


def test_sectors_and_speed_bins_include_lower_bound():
    angles = [345.0, 360.0, math.nextafter(15, 0), 15.0, math.nextafter(345, 0)]
    wind_rose_df = production.wind_rose(
        make_readings(*[reading(0, direction=angle) for angle in angles])
    )
    assert values(wind_rose_df, "sector", "share") == [(0, 0.6), (1, 0.2), (11, 0.2)]

    speeds = [math.nextafter(0.25, 0), 0.25, 0.75]
    curve_df = production.measured_power_curve(
        make_readings(*[reading(0, speed=speed) for speed in speeds])
    )
    assert values(curve_df, "speed_bin") == [0, 0.5, 1]


def test_local_day_has_25_hours_when_dst_ends():
    df = make_readings(
        *[reading(datetime(2025, 10, 25) + timedelta(hours=hour)) for hour in range(72)]
    )
    daily_df = production.summarize_by_local_day(
        df, _make_registry("A", zone=lambda _: "Europe/Berlin")
    )
    assert (date(2025, 10, 26), 25) in values(daily_df, "local_date", "reading_count")


def test_all_iana_time_zones_are_supported():
    zones = sorted(zoneinfo.available_timezones() - {"Factory", "localtime"})
    df = make_readings(*[reading(4, turbine=zone) for zone in zones])
    daily_df = production.summarize_by_local_day(
        df, _make_registry(*zones, zone=lambda turbine: turbine)
    )
    utc_time = at(4).replace(tzinfo=UTC)
    expected = [
        (zone, utc_time.astimezone(zoneinfo.ZoneInfo(zone)).date()) for zone in zones
    ]
    assert values(daily_df, "time_zone", "local_date") == expected


def test_reporting_gap_must_exceed_90_minutes():
    gaps_df = availability.reporting_gaps(
        make_readings(*map(reading, [0, 1.5, 3.25, 72]))
    )
    assert values(gaps_df, "gap_hours", "whole_days_missing") == [(1.75, 0), (68.75, 2)]


def test_outage_requires_under_half_of_turbines_reporting_and_spans_midnight():
    turbines_by_hour = {22: "AB", 23: "A", 24: ""}
    rows = [
        reading(hour, turbine=turbine)
        for hour in range(48)
        for turbine in turbines_by_hour.get(hour, "ABCD")
    ]
    outages_df = availability.detect_farm_outages(
        make_readings(*rows), _make_registry(*"ABCD")
    )
    assert values(outages_df, "started_at", "ended_at", "max_silent_count") == [
        (at(23), at(25), 4)
    ]


def test_alert_thresholds_are_exclusive_and_non_reporting_farm_triggers_volume_drop():
    schema = (
        "data_group string, date date, valid_record_count bigint, quarantine_record_count bigint, "
        "missing_interval_count bigint"
    )
    counts = [
        ("at the limits", DAY, 342, 18, 38),
        ("at the limits", DAY + timedelta(days=1), 171, 0, 0),
        ("falls silent", DAY, 3, 1, 3),
        ("undated", None, 0, 9, 0),
    ]
    assert values(
        quality.build_quality_alerts(make_df(schema, counts)), "alert", "metric"
    ) == [
        ("high_missing", 0.5),
        ("high_quarantine", 0.25),
        ("volume_drop", 0),
    ]


def test_power_curve_is_interpolated_but_not_extrapolated():
    readings_df = _make_readings_with_expected_power(
        *[reading(speed, 2.0, speed=speed) for speed in (0.25, 0.5, 2.0, 2.01)]
    )
    assert values(readings_df, "expected_power") == [0.5, 1, 4]
    anomalies_df = anomalies.power_curve_anomalies(readings_df)
    assert values(anomalies_df, "wind_speed", "kind") == [(0.25, "over"), (2, "under")]


def test_lost_energy_is_not_double_counted_for_overlapping_faults():
    power_by_hour = {0: 0.0, 1: 1.0, 1.5: 3.0, 2: 5.0, 30: 3.0}
    readings_df = _make_readings_with_expected_power(
        *[reading(hour, power, speed=2.0) for hour, power in power_by_hour.items()]
    )
    entries = [("Pitch", at(0), at(1)), ("icing", at(0), at(1.5)), (None, at(2), None)]
    fault_log_df = make_df(
        SCHEMAS["fault_log"],
        [(fault_id, "A", *entry, None) for fault_id, entry in enumerate(entries)],
    )
    columns = "cause", "fault_is_open", "hours", "lost_mwh", "unassessed_hours"
    assert values(faults.compute_lost_energy(readings_df, fault_log_df), *columns) == [
        ("icing", False, 0.5, 1.5, 0),
        ("none_logged", False, 0.5, 0.5, 0),
        ("other", True, 2, 1, 27),
        ("pitch", False, 1, 4, 0),
    ]


def test_misspelt_id_is_matched_only_if_unambiguous():
    turbine_ids = ["WT1", "wt1", " WT 1 ", "ＷＴ１", "WT9", "Wt2"]
    df = make_readings(*[reading(0, turbine=turbine) for turbine in turbine_ids])
    matches_df = quality.find_misspelt_ids(df, _make_registry("WT1", "WT2", "wt2"))
    assert dict(values(matches_df, "turbine_id", "registered_id")) == dict.fromkeys(
        turbine_ids[1:4], "WT1"
    )
