"""Initial root cause analysis to route episodes of anomalies, rejects or gaps to the right team."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import hour_start, hours_between
from gustline.operators import skew
from gustline.operators.intervals import interval_totals, mark_covered, mark_overlapped
from gustline.operators.ordered import find_runs
from gustline.operators.series import Series
from gustline.plans import gold, silver
from gustline.reports.availability import find_farm_outage_hours, reporting_gaps
from gustline.reports.faults import normalize_fault_type
from gustline.schema import BY_TURBINE, READING_KEY, TURBINE_DAY
from gustline.scratch import materialize

HOUR = timedelta(hours=1)
# Cut-out wind speed in m/s: at or above it, turbines shut down to prevent damage.
STORM_SPEED = 25

# Rules are in priority order; the first match determines an episode's cause.
DIAGNOSIS_RULES = [
    # (evidence, cause, SQL condition)
    (
        "farm_lost_data",
        "ingestion_problem",
        "symptom != 'anomalies' AND farm_share >= 0.5",
    ),
    (
        "misfiled_or_mistimed",
        "ingestion_problem",
        "symptom = 'gaps' AND NOT is_silence",
    ),
    ("logged_sensor_fault", "sensor_failure", "in_sensor_fault"),
    ("invalid_values", "sensor_failure", "symptom = 'rejects'"),
    ("logged_icing", "weather", "in_icing"),
    ("power_follows_wind", "weather", "symptom = 'anomalies' AND follows_wind"),
    ("logged_fault", "turbine_fault", "in_other_fault"),
    ("lone_silence", "sensor_failure", "symptom = 'gaps'"),
    ("farm_moved_together", "weather", "farm_share >= 0.5"),
    ("drop_despite_wind", "turbine_fault", "is_drop"),
    ("power_without_wind", "sensor_failure", "true"),
]
_TURBINE_HOURS = Series(keys=("turbine_id",), time="hour_start")


def symptoms(survivors: DataFrame) -> DataFrame:
    """Collect all symptoms and the first and last valid timestamps per turbine and hour."""

    def build_ledger_with_wind_stats(df: DataFrame) -> DataFrame:
        valid_speed = F.when(F.col("quarantine_reason").isNull(), F.col("wind_speed"))
        wind_stats = {
            "avg_wind": F.avg(valid_speed),
            "std_wind": F.stddev_samp(valid_speed),
        }
        return skew.with_group_values(
            gold.ledger(df), "turbine_id", TURBINE_DAY, **wind_stats
        )

    def holds_for_most_anomalies(condition: Column) -> Column:
        return 2 * F.count_if(F.col("is_anomaly") & condition) >= F.count_if(
            "is_anomaly"
        )

    symptom_flags = {
        "rejects": F.col("quarantine_reason").isNotNull(),
        "gaps": F.col("is_missing_row"),
        "anomalies": F.col("is_anomaly"),
    }
    valid_time = F.when(
        ~(symptom_flags["rejects"] | symptom_flags["gaps"]), F.col("timestamp")
    )
    deviation_sign = F.signum(F.col("power_output") - F.col("avg_power"))
    follows_wind = deviation_sign * (F.col("wind_speed") - F.col("avg_wind")) > F.col(
        "std_wind"
    )
    symptom_names = F.array(
        *[F.when(F.bool_or(flag), name) for name, flag in symptom_flags.items()]
    )
    ledger_df = skew.apply_with_skew_split(
        survivors.dropna(subset=READING_KEY), "turbine_id", build_ledger_with_wind_stats
    )
    return ledger_df.groupBy(
        "turbine_id", hour_start("timestamp").alias("hour_start")
    ).agg(
        F.max("data_group").alias("filed_group"),
        F.array_compact(symptom_names).alias("symptoms"),
        F.array_compact(F.array(F.min(valid_time), F.max(valid_time))).alias(
            "reported"
        ),
        holds_for_most_anomalies(
            follows_wind | (F.col("wind_speed") >= STORM_SPEED)
        ).alias("follows_wind"),
        holds_for_most_anomalies(deviation_sign < 0).alias("is_drop"),
    )


def _build_symptom_episodes(
    hourly_symptoms: DataFrame, reported_df: DataFrame
) -> DataFrame:
    """Build episodes from reporting gaps of any length and runs of other hours sharing a symptom."""
    gaps_df = reporting_gaps(reported_df).select(
        "turbine_id",
        F.lit("gaps").alias("symptom"),
        (hour_start("gap_start") + HOUR).alias("started_at"),
        (hour_start(F.col("gap_end") - timedelta(microseconds=1)) + HOUR).alias(
            "ended_at"
        ),
    )
    gaps_df = skew.mark_unskewed(materialize(gaps_df), "turbine_id")
    symptoms_df = skew.mark_unskewed(
        hourly_symptoms.withColumn("symptom", F.explode("symptoms")), "turbine_id"
    )
    symptoms_df = mark_covered(
        symptoms_df,
        gaps_df,
        _TURBINE_HOURS,
        "started_at",
        "ended_at",
        {"silent": F.lit(True)},
    )
    runs_df = find_runs(
        symptoms_df.filter("symptom != 'gaps' OR NOT silent").withColumn(
            "kind", F.col("symptom")
        ),
        Series(keys=("kind", "turbine_id"), time="hour_start"),
        "symptom",
        max_pause=HOUR,
        peaks=["follows_wind", "is_drop"],
    )
    bounds = {"started_at": F.col("first_ts"), "ended_at": F.col("last_ts") + HOUR}
    return runs_df.withColumns({**bounds, "is_silence": F.lit(False)}).unionByName(
        gaps_df.withColumn("is_silence", F.lit(True)), allowMissingColumns=True
    )


def _flag_farm_wide_hours(
    hourly_symptoms: DataFrame, reported_df: DataFrame, registry: DataFrame
) -> DataFrame:
    """Flag hours with a farm-wide outage or farm-wide anomalies.

    `down` means most registered turbines were down; `moved` means most turbines with a row for
    that hour had anomalies.
    """
    anomaly_count = F.count_if(F.array_contains("symptoms", "anomalies"))
    # Require at least three turbines, since two with the same symptom could be a coincidence.
    is_farm_wide = (
        ((anomaly_count >= 3) & (2 * anomaly_count > F.count("*")))
        .cast("int")
        .alias("moved")
    )
    anomalies_df = (
        hourly_symptoms.groupBy("data_group", "hour_start")
        .agg(is_farm_wide)
        .filter("moved = 1")
    )
    outages_df = find_farm_outage_hours(reported_df, registry).selectExpr(
        "data_group", "hour_start", "1 AS down"
    )
    return skew.mark_unskewed(
        anomalies_df.unionByName(outages_df, allowMissingColumns=True), "data_group"
    )


def diagnose_root_causes(
    hourly_symptoms: DataFrame, faults: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return one row per turbine and symptom episode, with its likely root cause.

    `hourly_symptoms` is the output of `symptoms`. A symptom is `anomalies`, `rejects` or `gaps`;
    episodes of different symptoms may overlap. `cause` is `sensor_failure`, `ingestion_problem`,
    `weather` or `turbine_fault`, and `evidence` names the matching rule in `DIAGNOSIS_RULES`.
    `farm_share` is the fraction of the episode's hours in which most of the farm had the same
    problem. `in_open_fault` flags an overlap with a fault that has no end time, which a crew may
    simply have forgotten to close.
    """
    hourly_symptoms = materialize(hourly_symptoms)
    reported_df = silver.with_date(
        hourly_symptoms.select("turbine_id", F.explode("reported").alias("timestamp"))
    )
    farm_lookup_df = hourly_symptoms.groupBy("turbine_id").agg(
        F.mode("filed_group", True).alias("filed_group")
    )
    farm_lookup_df = farm_lookup_df.join(registry, "turbine_id", "left")
    farm_lookup_df = materialize(
        farm_lookup_df.selectExpr(
            "turbine_id", "nvl(data_group, filed_group) AS data_group"
        )
    )

    episodes_df = _build_symptom_episodes(hourly_symptoms, reported_df).join(
        farm_lookup_df, "turbine_id"
    )
    episodes_df = materialize(
        episodes_df.withColumn("episode", F.monotonically_increasing_id())
    )
    farm_totals_df = interval_totals(
        episodes_df,
        _flag_farm_wide_hours(
            hourly_symptoms.join(farm_lookup_df, "turbine_id"), reported_df, registry
        ),
        Series(keys=("data_group",), time="hour_start"),
        "episode",
        "started_at",
        "ended_at",
        {"down": F.col("down"), "moved": F.col("moved")},
    )
    fault_type = F.coalesce(normalize_fault_type(), F.lit("unknown"))
    fault_flags = {
        "in_sensor_fault": fault_type == "sensor",
        "in_icing": fault_type == "icing",
        "in_other_fault": ~fault_type.isin("sensor", "icing"),
        "in_open_fault": F.col("ended_at").isNull(),
    }
    fault_flags = mark_overlapped(
        episodes_df,
        faults,
        BY_TURBINE,
        "episode",
        "started_at",
        "ended_at",
        fault_flags,
    )

    hour_count = hours_between("started_at", "ended_at").cast("long")
    farm_share = F.expr("if(symptom = 'anomalies', moved, down)") / hour_count
    diagnoses = [
        F.when(
            F.expr(condition),
            F.struct(F.lit(cause).alias("cause"), F.lit(name).alias("evidence")),
        )
        for name, cause, condition in DIAGNOSIS_RULES
    ]
    features_df = farm_totals_df.join(fault_flags, "episode").withColumn(
        "farm_share", farm_share
    )
    return features_df.withColumn("verdict", F.coalesce(*diagnoses)).select(
        "data_group",
        "turbine_id",
        "started_at",
        "ended_at",
        hour_count.alias("hour_count"),
        "symptom",
        "verdict.*",
        "farm_share",
        "in_open_fault",
    )
