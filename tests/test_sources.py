"""Test reading, publishing and compacting warehouse tables. All data is synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from gustline.plans.scope import Scope
from gustline.sources import named_tables
from gustline.sources.warehouse import Table
from tests.rows import DAY, make_df, values

PARTITIONED_TABLE = Table("daily", "Numbers by date.")
UNPARTITIONED_TABLE = Table("plain", "Numbers in one piece.", by_date=False)
NEXT_DAY = date(2025, 3, 2)


def _make_numbers_df(*rows):
    return make_df("date date, x int", rows)


def test_multi_table_update_is_atomic(warehouse):
    warehouse.replace(PARTITIONED_TABLE, _make_numbers_df((DAY, 1)))
    with pytest.raises(KeyboardInterrupt), warehouse.update() as update:
        update.replace_all(
            {
                PARTITIONED_TABLE: _make_numbers_df((DAY, 2)),
                UNPARTITIONED_TABLE: _make_numbers_df((DAY, 2)),
            }
        )
        assert values(update.read(PARTITIONED_TABLE), "x") == [2]
        raise KeyboardInterrupt
    assert values(warehouse.read(PARTITIONED_TABLE), "x") == [1]
    assert warehouse.snapshot().tables() == [PARTITIONED_TABLE]
    with pytest.raises(LookupError):
        warehouse.read(UNPARTITIONED_TABLE)


def test_previous_snapshot_remains_readable_after_overwrite(warehouse):
    previous_df = warehouse.replace(PARTITIONED_TABLE, _make_numbers_df((DAY, 1)))
    assert warehouse.replace(PARTITIONED_TABLE, _make_numbers_df()).collect() == []
    assert values(previous_df, "x") == [1]


def test_concurrent_write_conflict_rejects_later_commit(warehouse):
    with pytest.raises(FileExistsError), warehouse.update() as stale_update:
        stale_update.replace(UNPARTITIONED_TABLE, _make_numbers_df((DAY, 1)))
        warehouse.replace(UNPARTITIONED_TABLE, _make_numbers_df((DAY, 2)))
    assert values(warehouse.read(UNPARTITIONED_TABLE), "x") == [2]


def test_latest_snapshot_is_found_even_after_older_manifests_are_deleted(warehouse):
    for version in range(1, 103):
        with warehouse.update() as update:
            update.progress["job"] = version
        assert warehouse.snapshot().progress == {"job": version}
    for manifest in sorted(Path(warehouse.location).rglob("*.json"))[:-1]:
        manifest.unlink()
    assert warehouse.snapshot().progress == {"job": 102}


def test_only_specified_date_partitions_are_read_or_overwritten(warehouse):
    warehouse.replace(
        PARTITIONED_TABLE, _make_numbers_df((DAY, 1), (NEXT_DAY, 2), (None, 3))
    )
    unchanged_files = warehouse.read(PARTITIONED_TABLE, [NEXT_DAY]).inputFiles()
    with warehouse.update() as update:
        update.replace_region(
            PARTITIONED_TABLE, _make_numbers_df((DAY, 4)), [DAY, None]
        )
    assert values(warehouse.read(PARTITIONED_TABLE), "date", "x") == [
        (DAY, 4),
        (NEXT_DAY, 2),
    ]
    assert (
        len(unchanged_files) == 1
        and unchanged_files[0] in warehouse.read(PARTITIONED_TABLE).inputFiles()
    )


def test_compaction_retires_folders_without_deleting_them(warehouse):
    for x in range(3):
        with warehouse.update() as update:
            update.append(PARTITIONED_TABLE, _make_numbers_df((DAY, x)))
    assert warehouse.retired_folders() == []
    warehouse.compact(PARTITIONED_TABLE)
    assert values(warehouse.read(PARTITIONED_TABLE), "x") == [0, 1, 2]
    assert len(warehouse.read(PARTITIONED_TABLE).inputFiles()) == 1
    assert [Path(folder).exists() for folder in warehouse.retired_folders()] == [
        True
    ] * 3


def test_repeated_scoped_updates_preserve_original_files_and_limit_folder_count(
    spark, warehouse
):
    fleet_df = spark.range(200).selectExpr(
        f"DATE '{DAY}' date", "string(id) turbine_id", "0 x"
    )
    original_files = warehouse.replace(PARTITIONED_TABLE, fleet_df).inputFiles()
    expected = dict.fromkeys(map(str, range(200)), 0)
    for version in range(1, 11):
        affected_df = fleet_df.filter(
            f"turbine_id IN ('7', '{version + 10}', '{version + 100}')"
        )
        replacement_df = affected_df.filter("length(turbine_id) < 3").selectExpr(
            "date", "turbine_id", f"{version} x"
        )
        with warehouse.update() as update:
            Scope(affected_df, ["turbine_id", "date"]).replace(
                update, PARTITIONED_TABLE, replacement_df
            )
        expected |= {"7": version, str(version + 10): version}
        del expected[str(version + 100)]
    assert values(warehouse.read(PARTITIONED_TABLE), "turbine_id", "x") == sorted(
        expected.items()
    )
    assert set(original_files) < set(warehouse.read(PARTITIONED_TABLE).inputFiles())
    assert len(warehouse.snapshot().folders(PARTITIONED_TABLE)) == 4


def test_catalog_and_parquet_reads_return_published_rows_or_raise(spark, warehouse):
    warehouse.replace(PARTITIONED_TABLE, _make_numbers_df((DAY, 0)))
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{warehouse.location}/daily")
    with warehouse.update() as update:
        update.properties[named_tables.SCHEMA] = "farm"
    for rows in ([(DAY, 1), (None, 2)], [], [(DAY, 3), (NEXT_DAY, 4)]):
        with warehouse.update() as update:
            update.replace_all(
                {
                    PARTITIONED_TABLE: _make_numbers_df(*rows),
                    UNPARTITIONED_TABLE: _make_numbers_df(*rows),
                }
            )
        for name in ("daily", "plain"):
            for df in (
                spark.table(f"farm.{name}"),
                spark.read.parquet(f"{warehouse.location}/{name}"),
            ):
                assert values(df, "x", "date") == [row[::-1] for row in rows]

    copied_files = set(Path(warehouse.location, "daily").rglob("*.parquet"))
    with warehouse.update() as update:
        update.replace_region(PARTITIONED_TABLE, _make_numbers_df((DAY, 5)), [DAY])
    assert values(spark.table("farm.daily"), "x") == [4, 5]
    assert [file.parent.name for file in copied_files if file.exists()] == [
        f"date={NEXT_DAY}"
    ]
