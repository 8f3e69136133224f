"""Test model accuracy on held-out data and check for data leakage."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gustline.cli import main
from gustline.models import training
from gustline.models.profiles import MEAN_PROFILES
from gustline.plans.tables import VALID
from gustline.queries import inputs, models
from gustline.schema import READING_KEY, TURBINE_DAY
from tests.compare import (
    copy_archive_with_changes,
    assert_same_rows,
    load_into_duckdb,
    run_reference_sql,
    to_pandas,
)
from tests.rows import make_df, values

CUTOFF = pd.Timestamp(models.TRAINING_CUTOFF).tz_localize(None)
SERIES_KEYS = ["data_group", "turbine_id"]
# Halves the power of valid readings without affecting their validity or which duplicate is kept.
HALVE_POWER_SQL = """
    UPDATE raw_readings SET power_output = (power_output::DOUBLE / 2)::VARCHAR
    WHERE try_cast(power_output AS DOUBLE) BETWEEN 0 AND 10 AND {}
"""


@pytest.fixture
def fleet(data_root) -> Path:
    """Return an archive large enough to measure model accuracy."""
    return data_root / "sf0.01"


def _read_metrics(warehouse, model: str) -> dict[str, float]:
    return dict(
        values(
            warehouse.read(training.METRICS).where(f"model = '{model}'"),
            "metric",
            "value",
        )
    )


def _run_query(spark, query, archive: Path, key_columns: list[str]) -> pd.DataFrame:
    result_pdf = to_pandas(query(spark, str(archive)))
    return result_pdf.set_index(
        key_columns, drop=False, verify_integrity=True
    ).sort_index()


def _keys(pdf: pd.DataFrame, key_columns: list[str]) -> list[tuple]:
    return sorted(pdf[key_columns].itertuples(index=False, name=None))


def _expected_valid_readings(archive: Path) -> pd.DataFrame:
    return to_pandas(run_reference_sql(archive, "silver_valid_readings"))


def _area_under_roc(score: pd.Series, label: pd.Series) -> float:
    positives, negatives = label.sum(), (~label).sum()
    return (score.rank()[label].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def _is_held_out(valid_pdf: pd.DataFrame) -> pd.Series:
    split_key = valid_pdf.timestamp.dt.day + valid_pdf.turbine_id.str[-1].map(ord)
    return (split_key % 10 == 0) & valid_pdf.timestamp.dt.hour.between(9, 14)


def test_power_curve_mae_is_at_most_a_quarter_of_mean_baseline(
    spark, fleet, query_warehouse
):
    train_pdf = _expected_valid_readings(fleet).query("timestamp < @CUTOFF")
    result_pdf = _run_query(spark, models.learned_power_curve, fleet, READING_KEY)
    turbine_means = result_pdf.turbine_id.map(
        train_pdf.groupby("turbine_id").power_output.mean()
    )
    baseline_mae = (
        (result_pdf.power_output - turbine_means.fillna(train_pdf.power_output.mean()))
        .abs()
        .mean()
    )
    mae = (result_pdf.power_output - result_pdf.predicted_power).abs().mean()
    assert mae <= 0.25 * baseline_mae
    expected_metrics = {
        "row_count": len(result_pdf),
        "mean_abs_error": mae,
        "baseline_error": baseline_mae,
    }
    assert _read_metrics(query_warehouse, "power_curve") == pytest.approx(
        expected_metrics
    )


def test_power_curve_scores_all_post_cutoff_readings_without_target_leakage(
    spark, flooded_archive, tmp_path
):
    test_pdf = _expected_valid_readings(flooded_archive).query("timestamp >= @CUTOFF")
    result_pdf = _run_query(
        spark, models.learned_power_curve, flooded_archive, READING_KEY
    )
    assert list(result_pdf.index) == _keys(test_pdf, READING_KEY)
    assert result_pdf.predicted_power.between(0, 10).all()

    modified_archive = copy_archive_with_changes(
        flooded_archive, tmp_path, HALVE_POWER_SQL.format("timestamp >= '2025-11-04'")
    )
    rerun_pdf = _run_query(
        spark, models.learned_power_curve, modified_archive, READING_KEY
    )
    assert not np.allclose(rerun_pdf.power_output, result_pdf.power_output)
    assert np.allclose(rerun_pdf.predicted_power, result_pdf.predicted_power)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_anomaly_scores_detect_closed_faults(spark, data_root, scale):
    result_pdf = to_pandas(
        models.learned_power_anomalies(spark, str(data_root / scale))
    )
    faults_pdf = pd.read_parquet(data_root / scale / "fault_log.parquet").drop(
        columns="note"
    )
    in_closed_fault_pdf = (
        result_pdf.reset_index()
        .merge(faults_pdf)
        .query("started_at <= timestamp < ended_at")
    )
    # Exclude faults that were never closed: they span weeks of normal readings that should not be flagged.
    eval_pdf = result_pdf[
        ~result_pdf.in_fault | result_pdf.index.isin(in_closed_fault_pdf["index"])
    ].query("wind_speed >= 6")
    assert _area_under_roc(eval_pdf.anomaly_score, eval_pdf.in_fault) >= 0.97


def test_anomaly_scores_cover_all_readings_and_ignore_fault_log(
    spark, flooded_archive, tmp_path
):
    valid_pdf = _expected_valid_readings(flooded_archive)
    result_pdf = _run_query(
        spark, models.learned_power_anomalies, flooded_archive, READING_KEY
    )
    assert list(result_pdf.index) == _keys(valid_pdf, READING_KEY)
    assert result_pdf.anomaly_score.between(0, np.inf, inclusive="left").all()
    joined_pdf = valid_pdf.merge(
        load_into_duckdb(flooded_archive).table("fault_log").df(), on="turbine_id"
    )
    in_fault_pdf = joined_pdf.query(
        "started_at <= timestamp and not ended_at <= timestamp"
    )
    assert set(result_pdf.index[result_pdf.in_fault]) == set(
        _keys(in_fault_pdf, READING_KEY)
    )

    modified_archive = copy_archive_with_changes(
        flooded_archive, tmp_path, "DELETE FROM fault_log"
    )
    rerun_pdf = _run_query(
        spark, models.learned_power_anomalies, modified_archive, READING_KEY
    )
    assert (
        np.allclose(rerun_pdf.anomaly_score, result_pdf.anomaly_score)
        and not rerun_pdf.in_fault.any()
    )


def test_forecast_beats_persistence_baseline(spark, fleet, query_warehouse):
    result_pdf = _run_query(
        spark, models.next_hour_power_forecast, fleet, [*SERIES_KEYS, "hour_start"]
    )
    error_norm = np.linalg.norm(result_pdf.forecast_power - result_pdf.actual_power)
    baseline_norm = np.linalg.norm(result_pdf.previous_power - result_pdf.actual_power)
    assert error_norm <= 0.99 * baseline_norm
    expected_metrics = {
        "rms_error": error_norm / len(result_pdf) ** 0.5,
        "baseline_error": baseline_norm / len(result_pdf) ** 0.5,
    }
    actual_metrics = _read_metrics(query_warehouse, "next_hour_power")
    assert actual_metrics == pytest.approx(
        {"row_count": len(result_pdf), **expected_metrics}
    )


def test_forecast_has_no_leakage_from_target_hour_or_later(
    spark, flooded_archive, tmp_path
):
    key_columns = [*SERIES_KEYS, "hour_start"]
    hourly_pdf = to_pandas(run_reference_sql(flooded_archive, "hourly_means"))
    lagged_pdf = hourly_pdf.assign(
        hour_start=hourly_pdf.hour_start + pd.Timedelta(hours=1)
    )
    joined_pdf = hourly_pdf.merge(
        lagged_pdf, on=key_columns, suffixes=("", "_before")
    ).query("hour_start >= @CUTOFF")
    result_pdf = _run_query(
        spark, models.next_hour_power_forecast, flooded_archive, key_columns
    )
    assert list(result_pdf.index) == _keys(joined_pdf, key_columns)
    expected_pdf = joined_pdf.sort_values(key_columns)[
        ["avg_power", "avg_power_before"]
    ]
    assert np.allclose(result_pdf[["actual_power", "previous_power"]], expected_pdf)
    assert result_pdf.forecast_power.between(0, 10).all()

    modified_archive = copy_archive_with_changes(
        flooded_archive, tmp_path, HALVE_POWER_SQL.format("timestamp >= '2025-11-05'")
    )
    rerun_pdf = _run_query(
        spark, models.next_hour_power_forecast, modified_archive, key_columns
    )
    is_unchanged = np.isclose(rerun_pdf.forecast_power, result_pdf.forecast_power)
    assert (
        is_unchanged[result_pdf.hour_start <= "2025-11-05"].all()
        and not is_unchanged.all()
    )


def test_gap_estimates_beat_forward_fill_baseline(spark, fleet, query_warehouse):
    valid_pdf = _expected_valid_readings(fleet).sort_values("timestamp")
    result_pdf = to_pandas(models.learned_long_gap_fill(spark, str(fleet))).sort_values(
        "timestamp"
    )
    eval_pdf = pd.merge_asof(
        result_pdf[result_pdf.is_hidden],
        valid_pdf[~_is_held_out(valid_pdf)],
        "timestamp",
        by=SERIES_KEYS,
    )
    eval_pdf = eval_pdf.dropna(subset="power_output")
    mae = (eval_pdf.estimated_power - eval_pdf.actual_power).abs().mean()
    baseline_mae = (eval_pdf.power_output - eval_pdf.actual_power).abs().mean()
    assert mae <= 0.7 * baseline_mae
    expected_metrics = {
        "row_count": len(eval_pdf),
        "mean_abs_error": mae,
        "baseline_error": baseline_mae,
    }
    assert _read_metrics(query_warehouse, "long_gaps") == pytest.approx(
        expected_metrics
    )


def test_fault_risk_is_higher_on_day_before_fault(spark, fleet, query_warehouse):
    result_pdf = _run_query(
        spark, models.fault_risk_prediction, fleet, ["turbine_id", "date"]
    )
    assert _area_under_roc(result_pdf.risk, result_pdf.fault_next_day) >= 0.75
    expected_auc = _area_under_roc(result_pdf.risk.round(4), result_pdf.fault_next_day)
    assert _read_metrics(query_warehouse, "fault_risk") == pytest.approx(
        {"area_under_roc": expected_auc}
    )


def test_area_under_roc_counts_ties_as_half_and_requires_both_classes():
    scored_df = make_df(
        "score double, label boolean",
        [(0.9, True), (0.5, True), (0.5, False), (0.1, False)],
    )
    for df, expected_auc in ((scored_df, 0.875), (scored_df.where("label"), None)):
        assert (
            training.area_under_roc(df, F.col("score"), F.col("label")).first()[0]
            == expected_auc
        )


@pytest.mark.parametrize(
    "model, query, result",
    [
        ("fault_risk", models.fault_risk_prediction, ["turbine_id", "date", "risk"]),
        (
            "next_hour_power",
            models.next_hour_power_forecast,
            [*SERIES_KEYS, "hour_start", "forecast_power"],
        ),
    ],
)
def test_score_command_uses_model_saved_by_train_command(
    spark, odd_archive, warehouse, tmp_path, model, query, result
):
    warehouse.replace(VALID, inputs.read_valid(spark, str(odd_archive)))
    fault_args = ["--faults", str(odd_archive / "fault_log.parquet")]
    main(["train", model, warehouse.location, str(CUTOFF.date()), *fault_args])
    main(
        [
            "score",
            model,
            warehouse.location,
            *fault_args,
            "--output",
            str(tmp_path / "scores"),
        ]
    )
    expected_df = query(spark, str(odd_archive)).select(result)
    scores_df = spark.read.parquet(str(tmp_path / "scores")).join(
        expected_df, result[:-1], "semi"
    )
    assert_same_rows(scores_df.select(result), expected_df)


def test_fault_risk_has_no_leakage_from_later_days(spark, flooded_archive, tmp_path):
    key_columns = ["turbine_id", "date"]
    turbine_days_pdf = (
        _expected_valid_readings(flooded_archive)
        .query("timestamp >= @CUTOFF")
        .drop_duplicates(key_columns)
    )
    result_pdf = _run_query(
        spark, models.fault_risk_prediction, flooded_archive, key_columns
    )
    assert list(result_pdf.index) == _keys(turbine_days_pdf, key_columns)
    assert result_pdf.risk.between(0, 1).all()

    modified_archive = copy_archive_with_changes(
        flooded_archive,
        tmp_path,
        HALVE_POWER_SQL.format("timestamp >= '2025-11-05'"),
        "INSERT INTO fault_log VALUES (900, 'WT3', ' GEARBOX ', '2025-11-05 23:00', NULL, NULL)",
        "INSERT INTO fault_log VALUES (901, 'WT4', 'icing', '2025-11-05 23:00', NULL, NULL)",
    )
    rerun_pdf = _run_query(
        spark, models.fault_risk_prediction, modified_archive, key_columns
    )
    assert list(rerun_pdf.index[rerun_pdf.fault_next_day]) == [("WT3", CUTOFF.date())]
    is_first_day = result_pdf.date == CUTOFF.date()
    assert np.allclose(rerun_pdf.risk[is_first_day], result_pdf.risk[is_first_day])


def _check_distances_and_get_spread_ratio(warehouse, archive: Path) -> float:
    """Verify centroid distances by brute force and return the fraction of unexplained variance."""
    hourly_pdf = to_pandas(run_reference_sql(archive, "hourly_means"))
    hourly_pdf = hourly_pdf.assign(
        date=hourly_pdf.hour_start.dt.date, hour=hourly_pdf.hour_start.dt.hour
    )
    power_pdf = hourly_pdf.pivot(
        index=TURBINE_DAY, columns="hour", values="avg_power"
    ).dropna()
    profiles_pdf = power_pdf.div(power_pdf.max(axis=1), axis=0).dropna().sort_index()
    result_pdf = _run_query(
        warehouse.spark, models.daily_profile_clusters, archive, TURBINE_DAY
    )
    assert list(result_pdf.index) == list(profiles_pdf.index) and set(
        result_pdf.cluster_no
    ) <= set(range(6))

    centroids_pdf = profiles_pdf.groupby(result_pdf.cluster_no.to_numpy()).mean()
    stored_centroids = dict(
        values(warehouse.read(MEAN_PROFILES), "cluster_no", "mean_profile")
    )
    assert list(stored_centroids) == list(centroids_pdf.index) and np.allclose(
        list(stored_centroids.values()), centroids_pdf
    )
    assigned_centroids = centroids_pdf.loc[result_pdf.cluster_no].to_numpy()
    assert np.allclose(
        result_pdf.distance,
        np.linalg.norm(profiles_pdf - assigned_centroids, axis=1),
        atol=1e-6,
    )
    distance_matrix = np.linalg.norm(
        profiles_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    )
    assert np.mean(result_pdf.distance <= distance_matrix.min(axis=1) + 1e-6) >= 0.95
    return np.sum(result_pdf.distance**2) / np.sum(
        (profiles_pdf - profiles_pdf.mean()).to_numpy() ** 2
    )


def test_clusters_explain_at_least_45_percent_of_variance(fleet, query_warehouse):
    assert _check_distances_and_get_spread_ratio(query_warehouse, fleet) <= 0.55


def test_clustering_handles_small_edge_case_dataset(flooded_archive, query_warehouse):
    assert _check_distances_and_get_spread_ratio(query_warehouse, flooded_archive) < 1
