"""Test the jobs' shuffle counts, write volume and rows per task. All readings are synthetic."""

import gzip
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from gustline.models import long_gaps
from gustline.operators import skew
from gustline.plans import bronze, gold, silver, tables
from gustline.plans.scope import Scope
from gustline.plans.settings import Settings
from gustline.queries import reports, steps
from gustline.session import configure
from gustline.sources import replay
from gustline.sources.archive import SCHEMAS
from tests.compare import assert_same_rows
from tests.rows import at, make_df, values


def _make_raw_records(
    spark: SparkSession, turbines: int = 40, hours: int = 72
) -> DataFrame:
    return spark.range(turbines * hours, numPartitions=2).selectExpr(
        f"string(timestamp_seconds(1740787200 + id % {hours} * 3600)) AS timestamp",
        f"concat('T', id DIV {hours}) AS turbine_id",
        "string(pmod(hash(id, 1), 200) / 10) AS wind_speed",
        "string(pmod(hash(id, 2), 360)) AS wind_direction",
        "string(pmod(hash(id, 3), 300) / 100) AS power_output",
        f"concat('data_group_', id DIV {hours * 5}, '.csv') AS source_file",
    )


@pytest.fixture
def shuffles(monkeypatch) -> list[set[str]]:
    """Record the input columns of each shuffle planned for a Parquet write."""
    shuffle_columns = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        df = writer._df
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plan = explain(df._jdf.queryExecution(), "formatted")
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan):
            shuffle_columns.append(set(re.findall(r"(\w+)#", columns)))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return shuffle_columns


@pytest.fixture
def written_readings(monkeypatch) -> list[int]:
    """Record the row count of each Parquet file written with typed readings."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path, **kwargs):
        original_write(writer, path, **kwargs)
        if ("power_output", "double") in writer._df.dtypes:
            row_counts.extend(
                [pq.read_metadata(file).num_rows for file in Path(path).rglob("part-*")]
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return row_counts


@pytest.fixture
def large_partitions(set_conf) -> None:
    """Configure AQE to coalesce into large shuffle partitions, with a low rows-per-task target."""
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    set_conf("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    set_conf(skew.INITIAL_PARTITIONS, 8)
    set_conf(skew.TASK_ROWS, 500)


@pytest.fixture
def large_splits(set_conf, large_partitions) -> None:
    """Extend `large_partitions` so that a single task scans all files of a small table."""
    set_conf("spark.sql.files.maxPartitionBytes", "128m")
    set_conf("spark.sql.files.minPartitionNum", 1)


def _write_archive(spark: SparkSession, folder: Path, turbines: int) -> str:
    """Write a three-day archive for a single-model fleet, with one five-hour fault per turbine."""
    turbine_ids = [f"T{n}" for n in range(turbines)]
    rows_by_table = {
        "turbine_registry": [
            (turbine_id, "0", 1, "UTC", None, None) for turbine_id in turbine_ids
        ],
        "turbine_models": [(1, "M", 3.0, [3.0] * 26)],
        "fault_log": [
            (n, turbine_id, "pitch", at(2), at(7), None)
            for n, turbine_id in enumerate(turbine_ids)
        ],
    }
    for table_name, rows in rows_by_table.items():
        make_df(SCHEMAS[table_name], rows).write.parquet(
            f"{folder}/{table_name}.parquet"
        )
    _make_raw_records(spark, turbines).write.parquet(f"{folder}/raw_readings.parquet")
    return str(folder)


def _sum_per_task(df: DataFrame, value_expr: str) -> list[float]:
    """Return the sum of the SQL expression `value_expr` for each Spark partition."""
    task_df = df.selectExpr("spark_partition_id() AS task", f"{value_expr} AS amount")
    return values(task_df.groupBy("task").sum("amount"), "sum(amount)")


def _rows_sorted_per_task(df: DataFrame) -> list[int]:
    """Return per-task row counts for each Sort node in the physical plan. AQE must be disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    row_counts = []
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Sort":
            row_counts += [
                partition.size()
                for partition in node.execute().toJavaRDD().glom().collect()
            ]
    return row_counts


def _count_shuffles_with_columns(shuffles: list[set[str]], *columns: str) -> int:
    return sum(not shuffle_columns.isdisjoint(columns) for shuffle_columns in shuffles)


def test_export_writes_one_part_file_per_source(spark, tmp_path):
    replay.export_records(_make_raw_records(spark).repartition(8), str(tmp_path))
    assert len(list(tmp_path.rglob("part-*"))) == 8


@pytest.mark.parametrize(
    "broadcast_bytes, joins_by_shuffle", [(2_000, False), (10, True)]
)
def test_scope_with_many_dates_filters_exactly_and_broadcasts_below_threshold(
    spark, set_conf, tmp_path, shuffles, broadcast_bytes, joins_by_shuffle
):
    set_conf(skew.MAX_BROADCAST_BYTES, broadcast_bytes)
    df = spark.range(600).selectExpr(
        "id",
        "if(id % 2 = 0, 'A', NULL) AS turbine_id",
        "if(id < 2, NULL, date_from_unix_date(int(id DIV 2) - 150)) AS date",
    )
    scope = Scope(df.filter("id % 3 = 0"), ["turbine_id", "date"])
    assert values(scope.select(df), "id") == list(range(0, 600, 3))
    assert values(scope.exclude_by_date(df), "id") == [n for n in range(600) if n % 3]
    scope.exclude_by_date(df).write.parquet(str(tmp_path / "others"))
    assert bool(_count_shuffles_with_columns(shuffles, "id")) == joins_by_shuffle


def test_rows_per_task_stay_bounded_as_input_grows(spark, set_conf):
    set_conf(skew.TASK_ROWS, 1_000)
    set_conf(skew.INITIAL_PARTITIONS, 8)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    for row_count in (8_000, 64_000):
        df = spark.range(row_count).selectExpr("id", "id DIV 10 AS key")
        task_df = skew.apply_colocated(df, "key", skew.unchanged).selectExpr(
            "spark_partition_id() task"
        )
        assert max(values(task_df.groupBy("task").count(), "count")) < 2_000


def test_configure_defaults_to_small_partition_sizes(spark):
    conf = configure(spark).conf
    assert conf.get("spark.sql.files.maxPartitionBytes") == "8m"
    assert conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"


def test_gap_model_builds_examples_in_one_shuffle(spark, warehouse, shuffles):
    imputed_df = silver.trusted(
        bronze.from_records(_make_raw_records(spark)), silver.imputed
    )
    long_gaps.train_and_fill(warehouse, imputed_df, long_gaps.is_held_out())
    assert _count_shuffles_with_columns(shuffles, "known_power", "known") == 1


def test_lost_energy_aggregation_has_bounded_task_size(
    spark, tmp_path, large_partitions
):
    hours = _sum_per_task(
        reports.lost_energy_by_cause(spark, _write_archive(spark, tmp_path, 160)),
        "hours",
    )
    assert sum(hours) == 160 * 72 and max(hours) < 1_500


def test_archive_replay_has_bounded_task_size(spark, tmp_path, large_splits):
    _make_raw_records(spark, 160).write.option("maxRecordsPerFile", 240).parquet(
        str(tmp_path / "archive")
    )
    replay.export_records(
        spark.read.parquet(str(tmp_path / "archive")), str(tmp_path / "input")
    )
    rows_per_task = Counter()
    for file in (tmp_path / "input").rglob("part-*"):
        rows_per_task[file.name.split("-")[1]] += (
            gzip.decompress(file.read_bytes()).count(b"\n") - 1
        )
    assert rows_per_task.total() == 160 * 72 and max(rows_per_task.values()) < 1_000


@pytest.mark.parametrize("chosen", [None, "3", "5000"])
def test_counted_scans_restores_session_config_after_failure(spark, set_conf, chosen):
    set_conf(skew.TASK_ROWS, 10)
    if chosen:
        set_conf(skew.SCAN_PARTITIONS, chosen)
    with pytest.raises(InterruptedError), skew.counted_scans(spark.range(1_000)):
        assert int(spark.conf.get(skew.SCAN_PARTITIONS)) >= max(100, int(chosen or 0))
        raise InterruptedError
    assert spark.conf.get(skew.SCAN_PARTITIONS, None) == chosen


def test_hourly_means_have_bounded_task_size(spark, tmp_path, large_partitions):
    counts = _sum_per_task(
        reports.hourly_means(spark, _write_archive(spark, tmp_path, 160)),
        "reading_count",
    )
    assert sum(counts) == 160 * 72 and max(counts) < 1_500


def test_missing_turbine_ids_do_not_skew_trusted_readings(spark, set_conf):
    set_conf(skew.MAX_KEY_ROWS, 100)
    raw_df = _make_raw_records(spark).replace(
        {"T1": "", "T2": None}, subset="turbine_id"
    )
    trusted_df = silver.trusted(bronze.from_records(raw_df))
    assert (
        skew.is_known_unskewed(trusted_df, "turbine_id")
        and trusted_df.count() == 38 * 72
    )


@pytest.mark.parametrize("turbines", [1, 200])
def test_forward_fill_has_bounded_task_size(
    spark, tmp_path, set_conf, large_partitions, turbines
):
    set_conf(skew.MAX_KEY_ROWS, 500)
    spark.range(12_000).selectExpr(
        "id AS sample_id",
        "'1' AS data_group",
        f"concat('T', id DIV {12_000 // turbines}) AS turbine_id",
        "timestamp_seconds(id * 10) AS timestamp",
        "if(id % 4 = 0, double(id), NULL) AS power_output",
    ).write.parquet(str(tmp_path / "sensor_samples.parquet"))
    filled_df = steps.forward_fill_samples(spark, str(tmp_path))
    correct_counts = _sum_per_task(
        filled_df, "int(power_output = sample_id - sample_id % 4)"
    )
    assert sum(correct_counts) == 12_000 and max(correct_counts) < 1_500


def test_anomaly_detection_has_bounded_task_size(spark, large_partitions):
    flagged_df = silver.trusted(
        bronze.from_records(_make_raw_records(spark, 160)), gold.flagged_series
    )
    evaluated_counts = _sum_per_task(flagged_df, "int(is_anomaly IS NOT NULL)")
    assert sum(evaluated_counts) == 160 * 72 and max(evaluated_counts) < 1_500


def test_key_exceeding_rows_per_task_target_is_detected_as_hot(spark, set_conf):
    set_conf(skew.TASK_ROWS, 100_000)
    set_conf(skew.INITIAL_PARTITIONS, 8)
    df = spark.range(1_600_000).selectExpr("if(id < 150000, -1, id % 1000) AS key")
    assert skew.hot_keys(df, "key").values == ["-1"]


def test_sigma_clipped_baseline_has_bounded_task_size(
    spark, tmp_path, large_partitions
):
    baseline_df = reports.sigma_clipped_baseline(
        spark, _write_archive(spark, tmp_path, 160)
    )
    counts = _sum_per_task(baseline_df, "kept_count + removed_count")
    assert sum(counts) == 160 * 72 and max(counts) < 1_500


@pytest.mark.parametrize("choose", [silver.trusted, silver.survivors])
def test_deduplicating_colocated_hot_key_has_bounded_sort_size(
    spark, set_conf, large_partitions, choose
):
    set_conf("spark.sql.adaptive.enabled", "false")
    hot_key_df = _make_raw_records(spark, turbines=1, hours=6_000)
    resent_df = hot_key_df.filter("wind_direction < 30").withColumn(
        "wind_speed", F.lit("5.0")
    )
    missing_timestamp_df = hot_key_df.filter("wind_direction < 3").withColumn(
        "timestamp", F.lit("")
    )
    exact_duplicates_df = spark.range(4_000, numPartitions=40).select(
        *map(F.lit, hot_key_df.first())
    )
    bronze_df = bronze.from_records(
        hot_key_df.union(resent_df)
        .union(missing_timestamp_df)
        .union(exact_duplicates_df)
    )
    expected_df = choose(bronze_df)
    set_conf(skew.MAX_KEY_ROWS, 500)
    actual_df = choose(bronze_df)
    assert_same_rows(actual_df, expected_df)
    assert max(_rows_sorted_per_task(actual_df)) < 1_500
