"""Test the streaming jobs with late-arriving samples, duplicates, failures and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gustline.cli import main
from gustline.plans.tables import BRONZE
from gustline.schema import SAMPLE_SCHEMA
from gustline.scratch import create_scratch_dir
from gustline.sources.warehouse import Update
from gustline.streaming import feed, status, views
from tests.rows import DAY, HEADER, make_arrow_table, at, to_csv_text, reading, values


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def _make_sample(sample_id, minute, power=1.0, turbine="A", received=None):
    event_time = None if minute is None else at(minutes=minute)
    return (
        sample_id,
        "1",
        turbine,
        event_time,
        8.0,
        180.0,
        power,
        at(minutes=received or minute or 0),
    )


def _write_samples(folder: Path, *samples) -> None:
    filename = f"{len(list(folder.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(SAMPLE_SCHEMA, samples), folder / filename)


def _catch_up(warehouse, folder: Path, *maintained_views) -> None:
    feed.maintain_views(warehouse, str(folder), maintained_views).awaitTermination()


def test_late_samples_update_all_live_tables(warehouse, folder):
    def read_view(view, *columns):
        return values(warehouse.read(view.table), *columns)

    baseline_samples = [_make_sample(n, 10 * n) for n in range(6)]
    _write_samples(
        folder,
        *baseline_samples,
        _make_sample(8, 80, 9.0),
        _make_sample(9, 90, -1.0, turbine="B"),
    )
    main(["live", str(folder), warehouse.location])
    assert read_view(views.MISSING, "missing_timestamp") == [
        at(minutes=60),
        at(minutes=70),
    ]
    assert read_view(views.ANOMALIES, "sample_id") == [8]

    duplicate = _make_sample(10, 90, 5.0, turbine="B", received=9_001)
    _write_samples(folder, _make_sample(6, 60, 9.0, received=9_000), duplicate)
    main(["live", str(folder), warehouse.location])
    assert read_view(views.MISSING, "missing_timestamp") == [at(minutes=70)]
    assert read_view(views.IMPUTED, "is_imputed", "power_output")[-2:] == [
        (False, 9.0),
        (True, 9.0),
    ]
    assert read_view(views.ANOMALIES, "sample_id") == []
    assert read_view(views.DAILY_SUMMARY, "turbine_id", "avg_power") == [("A", 3.0)]
    assert read_view(
        views.QUALITY, "valid_record_count", "quarantine_record_count"
    ) == [(8, 1)]
    assert read_view(views.FARM_HOURS, "late_count", "sample_count") == [(0, 6), (1, 1)]
    assert values(warehouse.read(views.LATE_SAMPLES), "sample_id") == [6]
    columns = "turbine_id", "last_received_at", "last_valid_ts", "is_silent"
    assert values(warehouse.read(status.STATUS), *columns) == [
        ("A", at(minutes=9_000), at(minutes=80), False),
        ("B", at(minutes=9_001), None, True),
    ]


def _count_rows_written(warehouse, table) -> int:
    files = Path(warehouse.snapshot().data_folder(table)).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_batch_writes_only_affected_data(warehouse, folder):
    def run_batch_and_count_writes(minutes: range, turbines: range) -> int:
        count_before = _count_rows_written(warehouse, views.IMPUTED.table)
        _write_samples(
            folder,
            *[
                _make_sample(m * 999 + t, m, turbine=f"T{t}")
                for m in minutes
                for t in turbines
            ],
        )
        _catch_up(warehouse, folder, views.IMPUTED)
        return _count_rows_written(warehouse, views.IMPUTED.table) - count_before

    assert run_batch_and_count_writes(range(0, 600, 10), range(100)) == 6000
    assert run_batch_and_count_writes(range(610, 611), range(100)) == 200
    assert run_batch_and_count_writes(range(305, 306), range(1)) < 0.05 * 6200
    assert warehouse.read(views.IMPUTED.table).count() == 6201


def test_backlog_is_batched_with_bounded_folder_count_and_filter_pushdown(
    warehouse, folder
):
    for batch in range(20):
        _write_samples(
            folder,
            _make_sample(batch, 30 * batch),
            _make_sample(100 + batch, 0, received=30 * batch + 1),
        )
    feed.maintain_views(warehouse, str(folder), max_batch_bytes=1).awaitTermination()
    snapshot = warehouse.snapshot()
    assert snapshot.progress == {"maintain_views": 19}
    assert values(snapshot.read(feed.SAMPLES), "timestamp") == [
        at(n / 2) for n in range(20)
    ]
    assert len(snapshot.folders(feed.SAMPLES)) < 8

    latest_df = snapshot.read(feed.SAMPLES).filter("sample_id = 19")
    _, affected_df = feed.read_samples_in_affected_hours(
        snapshot, latest_df, ["turbine_id"]
    )
    assert values(affected_df, "sample_id") == [18, 19]
    plan = affected_df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp" in plan.partition("PushedFilters")[2]


def test_failed_batch_is_applied_exactly_once_after_restart(warehouse, folder):
    def simulate_outage(update, new_samples):
        raise OSError("made-up outage")

    _write_samples(folder, _make_sample(1, 0))
    _catch_up(warehouse, folder)
    _write_samples(folder, _make_sample(2, 10), _make_sample(3, None))
    with pytest.raises(StreamingQueryException):
        _catch_up(warehouse, folder, simulate_outage)
    assert values(warehouse.read(feed.SAMPLES), "sample_id") == [1]
    _catch_up(warehouse, folder)
    assert values(warehouse.read(feed.SAMPLES), "sample_id") == [1, 2, 3]


def test_replay_of_published_but_uncheckpointed_batch_is_idempotent(
    warehouse, folder, monkeypatch
):
    original_publish = Update.publish

    def publish_and_fail(update):
        original_publish(update)
        raise OSError("made-up outage")

    _write_samples(folder, _make_sample(1, 0), _make_sample(2, None))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Update, "publish", publish_and_fail)
        feed.route_samples(warehouse, str(folder)).awaitTermination()
    _write_samples(folder, _make_sample(3, 10))
    main(["route", str(folder), warehouse.location])
    assert values(warehouse.read(feed.VALID_SAMPLES), "sample_id") == [1, 3]
    assert values(warehouse.read(feed.QUARANTINED_SAMPLES), "sample_id") == [2]


def test_new_view_is_backfilled_from_existing_samples(warehouse, folder):
    _write_samples(folder, _make_sample(1, 0, turbine="early"))
    _catch_up(warehouse, folder)
    _write_samples(folder, _make_sample(2, 10, turbine="late"))
    _catch_up(warehouse, folder, views.DAILY_SUMMARY)
    summary_df = warehouse.read(views.DAILY_SUMMARY.table)
    assert values(summary_df, "turbine_id", "date") == [("early", DAY), ("late", DAY)]


def test_duplicate_only_batch_leaves_view_unchanged(warehouse, folder):
    for sample_id in (1, 2):
        _write_samples(folder, _make_sample(sample_id, 0, received=sample_id))
        _catch_up(warehouse, folder, views.QUALITY)
    assert values(warehouse.read(views.QUALITY.table), "valid_record_count") == [1]


def test_batch_cleans_up_only_its_own_scratch_dirs(spark, warehouse, folder):
    scratch_root = Path(create_scratch_dir(spark, "unrelated")).parent
    dirs_before = set(scratch_root.iterdir())
    for sample_id in (1, 2):
        _write_samples(folder, _make_sample(sample_id, 10 * sample_id))
        _catch_up(warehouse, folder, views.QUALITY)
    assert set(scratch_root.iterdir()) == dirs_before


def test_ingest_skips_already_processed_files(warehouse, folder):
    for filename in ("data_group_1_a.csv", "data_group_1_b.csv", "data_group_1_a.csv"):
        (folder / filename).write_text(f"{HEADER}\n{to_csv_text(reading(0))}")
        main(["ingest", str(folder), warehouse.location])
    ingested_df = warehouse.read(BRONZE).dropna(subset="snapshot_ingestion_ts")
    assert values(ingested_df, "source_file") == [
        "data_group_1_a.csv",
        "data_group_1_b.csv",
    ]
