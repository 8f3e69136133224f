"""Test approximate aggregations and random sampling against exact results."""

from collections import Counter

import numpy as np
import pandas as pd

from gustline.operators.sampling import stratified_sample
from gustline.queries import reports
from gustline.reports.quality import QUANTILES
from gustline.schema import MEASURES, READING_KEY
from tests.compare import assert_same_rows, run_reference_sql, to_pandas
from tests.rows import make_df, values


def _archives(data_root, odd_archive):
    """Return the edge-case archive and one large enough for the sketches to be approximate."""
    return odd_archive, data_root / "sf0.01"


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_root, odd_archive
):
    for archive in _archives(data_root, odd_archive):
        valid_pdf = to_pandas(run_reference_sql(archive, "silver_valid_readings"))
        readings_by_farm = {
            "all": valid_pdf,
            **dict(list(valid_pdf.groupby("data_group"))),
        }
        estimates = reports.approx_measure_quantiles(spark, str(archive)).collect()
        assert len(estimates) == len(readings_by_farm) * len(MEASURES)
        for row in estimates:
            sorted_values = np.sort(readings_by_farm[row.data_group][row.measure])
            assert row.reading_count == len(sorted_values)
            for name, probability in QUANTILES.items():
                ranks = np.flatnonzero(sorted_values == row[name]) + 1
                assert (
                    min(abs(ranks - probability * len(sorted_values)))
                    <= 0.001 * len(sorted_values) + 1
                )


def test_approx_distinct_counts_are_within_five_percent(spark, data_root, odd_archive):
    for archive in _archives(data_root, odd_archive):
        typed_pdf = to_pandas(
            run_reference_sql(archive, "standardize_readings")
        ).dropna(subset=READING_KEY)
        readings_by_period = {
            (period, start.date()): period_pdf
            for period, freq in {"day": "D", "week": "W", "month": "M"}.items()
            for start, period_pdf in typed_pdf.groupby(
                typed_pdf.timestamp.dt.to_period(freq).dt.start_time
            )
        }
        estimates = reports.approx_reporting_counts(spark, str(archive)).collect()
        assert sorted(row[:2] for row in estimates) == sorted(readings_by_period)
        for row in estimates:
            period_pdf = readings_by_period[row[:2]]
            turbine_count = period_pdf.turbine_id.nunique()
            reading_count = len(period_pdf.drop_duplicates(READING_KEY))
            assert row.row_count == len(period_pdf)
            assert abs(row.turbine_estimate - turbine_count) <= max(
                2, 0.05 * turbine_count
            )
            assert abs(row.reading_estimate - reading_count) <= max(
                2, 0.05 * reading_count
            )


def test_audit_sample_covers_every_quarantine_reason(spark, flooded_archive):
    def to_multiset(pdf: pd.DataFrame) -> Counter:
        return Counter(map(tuple, pdf[quarantined_pdf.columns].astype(str).to_numpy()))

    quarantined_pdf = to_pandas(
        run_reference_sql(flooded_archive, "silver_quarantine_readings")
    )
    sample_pdf = to_pandas(
        reports.quarantine_audit_sample(spark, str(flooded_archive), size=8)
    )
    assert to_multiset(sample_pdf) < to_multiset(quarantined_pdf)
    for (
        reason,
        population_count,
    ) in quarantined_pdf.quarantine_reason.value_counts().items():
        stratum_pdf = sample_pdf[sample_pdf.quarantine_reason == reason]
        assert sorted(stratum_pdf.draw_no) == list(
            range(1, min(8, population_count) + 1)
        )
        assert set(stratum_pdf.population_count) == {population_count}


def test_sample_depends_on_seed_but_not_on_row_order_or_partitioning():
    rows = [(None if x % 2 else "even", x) for x in range(200)]

    def sample_rows(rows, seed, num_partitions=1):
        partitioned_df = make_df("stratum string, x int", rows).repartition(
            num_partitions
        )
        return stratified_sample(partitioned_df, "stratum", 10, seed)

    assert_same_rows(
        sample_rows(rows, seed=1), sample_rows(rows[::-1], seed=1, num_partitions=5)
    )
    assert values(sample_rows(rows, seed=1), "x") != values(
        sample_rows(rows, seed=2), "x"
    )


def test_duplicate_rows_are_sampled_independently():
    df = make_df("stratum int, x int", [(0, -1)] * 3000 + [(0, x) for x in range(1000)])
    sampled_values = values(stratified_sample(df, "stratum", 400, seed=0), "x")
    assert len(sampled_values) == 400
    assert 0.68 < sampled_values.count(-1) / 400 < 0.82
