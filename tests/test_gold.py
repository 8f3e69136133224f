from gustline.operators.gaps import missing_intervals
from gustline.plans import gold, silver
from gustline.schema import HOURLY
from tests.compare import assert_same_rows
from tests.rows import DAY, INF, at, make_df, reading, make_readings, values

STATISTICS = "min_power", "max_power", "avg_power", "std_power", "reading_count"
COUNTS = "valid_record_count", "quarantine_record_count", "missing_interval_count"


def _make_daily_readings(turbine, *powers):
    return [reading(hour, power, turbine=turbine) for hour, power in enumerate(powers)]


def _make_mixed_readings():
    return make_readings(
        *_make_daily_readings("A", 1.0, 1.1, INF, 1.0, 1.1, 1.0, 1.1, 9.0),
        reading(20, 50.0),
        reading(None),
        reading(3, turbine=None, group=""),
    )


def test_daily_statistics_use_sample_standard_deviation():
    df = make_readings(
        *_make_daily_readings("A", 2.0, 6.0, 4.0), *_make_daily_readings("B", 7.0)
    )
    stats_df = gold.POWER_ANOMALY_RULE.daily_statistics(df)
    assert values(stats_df, *STATISTICS) == [(2, 6, 4, 2, 3), (7, 7, 7, None, 1)]


def test_is_anomaly_with_precomputed_statistics():
    cases = [
        (7.0, 0.5, True),
        (6.0, 0.5, False),
        (7.0, None, False),
        (None, None, False),
        (None, 0.0, None),
        (7.0, 0.0, False),
    ]
    schema = "power_output double, std_power double, expected boolean, avg_power double"
    df = make_df(schema, [(*case, 5.0) for case in cases])
    flagged_df = df.withColumn("is_anomaly", gold.POWER_ANOMALY_RULE.is_anomaly())
    assert flagged_df.filter("is_anomaly IS DISTINCT FROM expected").collect() == []


def test_days_with_constant_power_or_five_readings_have_no_anomalies(any_skew):
    df = make_readings(
        *_make_daily_readings("constant", *[0.7] * 24),
        *_make_daily_readings("five", *[1.0] * 4, 9.0),
        *_make_daily_readings("six", *[1.0] * 5, 9.0),
    )
    summary_df = gold.daily_summary(df)
    assert values(summary_df, "turbine_id", "anomaly_count") == [
        ("constant", 0),
        ("five", 0),
        ("six", 1),
    ]


def test_imputed_rows_affect_average_and_unfilled_rows_only_affect_count():
    df = make_readings(reading(0, 1.0), reading(3, 5.0), reading(8, 7.0))
    assert values(gold.daily_summary(df), "avg_power", "reading_count") == [(3.0, 9)]


def test_forward_filled_anomaly_is_also_flagged():
    df = make_readings(*_make_daily_readings("A", *[1.0] * 20, 9.0), reading(22))
    actual = values(gold.anomalies(df), "timestamp", "is_imputed", "anomaly_count")
    assert actual == [(at(20), False, 2), (at(21), True, 2)]


def test_ledger_retains_quarantined_rows_without_affecting_valid_rows(any_skew):
    df = _make_mixed_readings()
    ledger_df = gold.ledger(df)
    quarantined_df = silver.filter_quarantined(df)
    assert_same_rows(
        ledger_df.filter("quarantine_reason IS NULL").drop("quarantine_reason"),
        gold.flagged_series(silver.filter_valid(df)),
    )
    rejected_df = ledger_df.filter("quarantine_reason IS NOT NULL AND NOT is_anomaly")
    assert_same_rows(rejected_df.select(quarantined_df.columns), quarantined_df)


def test_table_based_and_single_pass_quality_counts_match():
    df = _make_mixed_readings()
    valid_df = silver.filter_valid(df)
    input_dfs = (
        valid_df,
        silver.filter_quarantined(df),
        missing_intervals(valid_df, HOURLY),
    )
    for quality_df in (
        gold.quality_summary(*input_dfs),
        gold.quality_from_deduplicated(df),
    ):
        assert values(quality_df, "data_group", "date", *COUNTS) == [
            ("", DAY, 0, 1, 0),
            ("1", None, 0, 1, 0),
            ("1", DAY, 7, 2, 1),
        ]
