"""Test robust statistics against brute-force reference implementations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.operators import clipping, robust, skew
from gustline.operators.robust import huber_slope, prepare_median
from gustline.queries import reports
from tests.compare import run_reference_sql, to_pandas
from tests.rows import make_df, values

RNG = np.random.default_rng(0)
GROUPS = {
    "constant": np.full(9, 0.7),
    "even": RNG.normal(size=12),
    "masked": np.array([1.0, 1.1] * 6 + [3.0, 30.0]),
    "pair": np.array([1.0, 2.0]),
    "single": np.array([4.0]),
}


def _make_grouped_df(groups: dict):
    return make_df(
        "key string, x double", [(key, x) for key in groups for x in groups[key]]
    )


def _assert_clipping_matches_reference(groups: dict) -> None:
    clipped_df = clipping.sigma_clip(_make_grouped_df(groups), "key", ["key"], "x")
    actual = {row.key: row for row in clipped_df.collect()}
    for key, inliers in groups.items():
        iterations, row = 0, actual[key]
        while len(inliers) > 1 and any(
            is_outlier := abs(inliers - inliers.mean()) > 2 * inliers.std(ddof=1) + 1e-9
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        assert row[1:4] == (iterations, len(inliers), len(groups[key]) - len(inliers))
        assert row.avg == pytest.approx(inliers.mean())
        assert row.std == (
            pytest.approx(inliers.std(ddof=1)) if len(inliers) > 1 else None
        )


def _slope_by_bisection(x, y, delta) -> float:
    low, high = -1e6, 1e6
    for _ in range(100):
        slope = (low + high) / 2
        is_too_low = np.sum(x * np.clip(y - slope * x, -delta, delta)) > 0
        low, high = (slope, high) if is_too_low else (low, slope)
    return slope


def test_prepare_median_preserves_exact_median(any_skew):
    prepared_df = prepare_median(
        _make_grouped_df(GROUPS), "key", ["key"], "x", "central"
    )
    medians_df = prepared_df.groupBy("key").agg(F.median("central"))
    assert dict(medians_df.collect()) == pytest.approx(
        {key: np.median(GROUPS[key]) for key in GROUPS}
    )


def test_sigma_clip_iterates_until_convergence(any_skew):
    _assert_clipping_matches_reference(GROUPS)


def test_sigma_clip_is_exact_with_coarse_initial_histogram(set_conf, monkeypatch):
    set_conf(skew.MAX_KEY_ROWS, 2)
    monkeypatch.setattr(clipping, "_CELLS", 16)
    rng = np.random.default_rng(1)
    samples_with_outlier = np.append(rng.normal(size=3_000), 1e6)
    _assert_clipping_matches_reference(
        {"far": samples_with_outlier, None: rng.exponential(size=3_000)}
    )


def test_huber_slope_is_robust_to_zero_outliers_with_coarse_search_grid(
    any_skew, monkeypatch
):
    monkeypatch.setattr(robust, "_CELLS", 8)
    rng = np.random.default_rng(2)
    x = np.append(rng.uniform(0.1, 3, 200), 1e-12)
    y = np.where(rng.random(x.size) < 0.1, 0, 0.9 * x) + rng.normal(0, 0.05, x.size)
    points = [("many", *point) for point in zip(x, y, strict=True)] + [
        ("one", 2.0, 1.0)
    ]
    df = make_df("key string, x double, y double", points)
    fitted_df = huber_slope(df, "key", F.col("x"), F.col("y"), F.lit(0.1))
    assert values(fitted_df, "key", "row_count", "slope") == [
        ("many", x.size, pytest.approx(_slope_by_bisection(x, y, 0.1), abs=1e-9)),
        ("one", 1, pytest.approx(0.5)),
    ]


def test_performance_factors_minimise_huber_loss(spark, flooded_archive):
    assessed_pdf = to_pandas(
        run_reference_sql(flooded_archive, "assessed_readings")
    ).query("expected_power > 0")
    expected = {
        (turbine, len(turbine_pdf)): _slope_by_bisection(
            turbine_pdf.expected_power,
            turbine_pdf.power_output,
            0.05 * turbine_pdf.rated_power.iloc[0],
        )
        for turbine, turbine_pdf in assessed_pdf.groupby("turbine_id")
        if len(turbine_pdf) >= 24
    }
    factors = reports.robust_performance_factor(spark, str(flooded_archive)).collect()
    assert {row[:2]: row.performance_factor for row in factors} == pytest.approx(
        expected, abs=1e-9
    )
