"""Ingestion reports: malformed files, late data, parse failures, duplicates and heavy hitters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions import csv_lines
from gustline.functions.clock import month_start, week_start
from gustline.functions.parsing import data_group_of, parse_number, parse_timestamp
from gustline.operators import skew
from gustline.plans import silver
from gustline.schema import CSV_FIELDS, MEASURES, READING_KEY
from gustline.scratch import materialize

# Distinct counts are exact up to 2**14 values and have a standard error of 0.8% above that.
_SKETCH_BITS = 14


def audit_uploads(uploads_df: DataFrame) -> DataFrame:
    """Validate each uploaded file's header and count rows with too few or too many fields.

    Ingestion reads fields by position, so only this audit detects renamed or reordered columns.
    """
    lines = F.posexplode_outer(csv_lines.lines_of("content")).alias("number", "line")
    parsed_df = uploads_df.select("file_name", lines).withColumn(
        "values", csv_lines.fields_of("line")
    )
    parsed_df = parsed_df.withColumn("fields", F.size("values"))

    is_record = F.col("number") > 0
    is_valid_header = (F.col("number") == 0) & (F.col("values") == F.lit(CSV_FIELDS))
    repeats_header = F.col("values")[0] == CSV_FIELDS[0]
    return parsed_df.groupBy("file_name").agg(
        data_group_of("file_name").alias("data_group"),
        (F.count_if(is_valid_header) > 0).alias("header_ok"),
        F.count_if(is_record).alias("record_count"),
        F.count_if(is_record & (F.col("fields") < len(CSV_FIELDS))).alias(
            "short_count"
        ),
        F.count_if(is_record & (F.col("fields") > len(CSV_FIELDS))).alias("long_count"),
        F.count_if(is_record & repeats_header).alias("repeated_header_count"),
    )


def reconcile_files(bronze_df: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Reconcile each source file's raw count with its valid, quarantined and duplicate counts."""
    raw_counts_df = bronze_df.groupBy("source_file").agg(
        F.count("*").alias("raw_count")
    )
    valid_ts = F.when(silver.is_valid(), F.col("timestamp"))
    silver_counts_df = deduplicated_df.groupBy("source_file").agg(
        F.count(valid_ts).alias("valid_count"),
        F.count_if(~silver.is_valid()).alias("quarantine_count"),
        F.min(valid_ts).alias("first_valid_ts"),
        F.max(valid_ts).alias("last_valid_ts"),
    )
    duplicate_count = (
        F.col("raw_count") - F.col("valid_count") - F.col("quarantine_count")
    )
    return (
        raw_counts_df.join(silver_counts_df, "source_file", "left")
        .fillna(0, subset=["valid_count", "quarantine_count"])
        .select(
            "source_file",
            data_group_of("source_file").alias("data_group"),
            "raw_count",
            "valid_count",
            "quarantine_count",
            duplicate_count.alias("duplicate_count"),
            "first_valid_ts",
            "last_valid_ts",
        )
    )


def compute_arrival_lags(raw_df: DataFrame) -> DataFrame:
    """Compute each farm's distribution of lag in days between reading date and append date.

    `cumulative_share` is the fraction of records that an incremental refresh captures with a
    lookback window of `lag_days`.
    """
    typed_df = silver.standardize(raw_df).filter(F.col("date").isNotNull())
    turbine_days_df = typed_df.groupBy(
        data_group_of("source_file").alias("data_group"),
        F.datediff("appended_at", "date").alias("lag_days"),
        "turbine_id",
        "date",
    ).count()
    lags_df = turbine_days_df.groupBy("data_group", "lag_days").agg(
        F.sum("count").alias("row_count"),
        F.count("turbine_id").alias("turbine_day_count"),
    )
    farm_window = Window.partitionBy("data_group")
    cumulative_share = F.sum("row_count").over(farm_window.orderBy("lag_days")) / F.sum(
        "row_count"
    ).over(farm_window)
    return lags_df.withColumn("cumulative_share", cumulative_share)


def find_unparseable_values(raw_df: DataFrame) -> DataFrame:
    """Find raw values that fail timestamp or number parsing and appear only as nulls in silver."""

    def get_unparseable_value(field: str) -> Column:
        raw_value = F.col(field)
        parsed = parse_timestamp(field) if field == "timestamp" else parse_number(field)
        return F.when((raw_value != "") & parsed.isNull(), raw_value).alias(field)

    fields = ["timestamp", *MEASURES]
    failures_df = (
        raw_df.select("source_file", "appended_at", *map(get_unparseable_value, fields))
        .unpivot(["source_file", "appended_at"], fields, "field_name", "raw_value")
        .filter(F.col("raw_value").isNotNull())
    )
    return failures_df.groupBy("field_name", "raw_value").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.min("appended_at").alias("first_appended_at"),
    )


def duplicate_conflicts(typed: DataFrame) -> DataFrame:
    """Report duplicate readings, their conflicts and any valid readings lost to deduplication."""
    readings_df = typed.select(*READING_KEY, "data_group", *MEASURES).dropna(
        subset=READING_KEY
    )

    def find_duplicates(df: DataFrame) -> DataFrame:
        counted_df = df.withColumn(
            "_copies", F.count("*").over(Window.partitionBy(*READING_KEY))
        )
        return counted_df.filter(F.col("_copies") > 1).drop("_copies")

    def summarize_conflicts(df: DataFrame) -> DataFrame:
        # Match the deduplication sort order. Its remaining tie-breakers cannot affect validity.
        sort_keys = [
            key for name in MEASURES for key in (F.col(name).isNull(), F.col(name))
        ]
        version = F.struct(*sort_keys, silver.is_valid().alias("is_valid")).alias(
            "version"
        )
        versions_df = df.groupBy(*READING_KEY, "data_group", version).count()
        is_valid = F.col("version.is_valid")
        summary_df = versions_df.groupBy(*READING_KEY).agg(
            F.sum("count").alias("copy_count"),
            F.count_distinct("version").alias("version_count"),
            F.count_distinct("data_group").alias("group_count"),
            F.sum(F.when(is_valid, F.col("count")).otherwise(0)).alias(
                "valid_copy_count"
            ),
            (F.bool_or(is_valid) & ~F.min("version")["is_valid"]).alias(
                "valid_copy_lost"
            ),
        )
        return summary_df.filter(F.col("copy_count") > 1)

    return skew.route_by_skew(
        readings_df,
        "turbine_id",
        lambda df: summarize_conflicts(find_duplicates(df)),
        summarize_conflicts,
        single_pass=True,
    )


def find_heavy_hitters(raw_df: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find loggers that account for at least `min_share` of the rows appended on a day.

    Map-side partial aggregation makes exact per-logger counts as cheap as a sketch.
    """
    records_df = raw_df.filter(F.col("turbine_id") != "")
    counts_df = materialize(
        records_df.groupBy(
            F.to_date("appended_at").alias("append_date"), "turbine_id"
        ).agg(F.count("*").alias("row_estimate"))
    )
    totals_df = counts_df.groupBy("append_date").agg(
        F.sum("row_estimate").alias("total_count")
    )
    joined_df = skew.SizeAwareLookup(totals_df, ["append_date"]).join(counts_df)
    heavy_hitters_df = joined_df.filter(
        F.col("row_estimate") / F.col("total_count") >= min_share
    )
    return heavy_hitters_df.select(
        "append_date", "turbine_id", "total_count", "row_estimate"
    )


def estimate_reporting_counts(typed: DataFrame) -> DataFrame:
    """Estimate distinct turbine and reading counts per day, week and month without deduplicating.

    Only one pair of theta sketches per task and day is shuffled. Weekly and monthly estimates
    merge the daily sketches.
    """
    daily_df = (
        typed.dropna(subset=READING_KEY)
        .groupBy("date")
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(F.xxhash64("turbine_id"), _SKETCH_BITS).alias(
                "turbines"
            ),
            F.theta_sketch_agg(F.xxhash64(*READING_KEY), _SKETCH_BITS).alias(
                "readings"
            ),
        )
    )
    period_starts = {
        "day": F.col("date"),
        "week": week_start("date"),
        "month": month_start("date"),
    }
    periods_df = daily_df.withColumns(period_starts).unpivot(
        ["rows", "turbines", "readings"], list(period_starts), "period", "period_start"
    )

    def estimate_distinct(sketch_col: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, _SKETCH_BITS))

    return periods_df.groupBy("period", "period_start").agg(
        F.sum("rows").alias("row_count"),
        estimate_distinct("turbines").alias("turbine_estimate"),
        estimate_distinct("readings").alias("reading_estimate"),
    )
