"""Table definitions for the daily job."""

from gustline.sources.warehouse import Table

BRONZE = Table(
    "bronze_turbine_data",
    "Every record of the source CSV files as text, with the file and run that delivered it.",
    by_date=False,
)
VALID = Table(
    "silver_turbine_data",
    "Trusted readings: typed, one per turbine and time, and within every quality rule.",
)
QUARANTINE = Table(
    "silver_quarantine_turbine_data",
    "Readings that failed a quality rule, each with the first reason that applies.",
)
MISSING = Table(
    "silver_missing_intervals",
    "Hours between a turbine's first and last trusted reading of a day that have no reading.",
)
IMPUTED = Table(
    "silver_imputed_turbine_data",
    "Trusted readings plus a row per missing hour; gaps of up to three hours are filled forward.",
)
SUMMARY = Table(
    "gold_turbine_summary",
    "Power statistics and the number of anomalies per turbine and day.",
)
ANOMALIES = Table(
    "gold_turbine_anomalies",
    "Readings whose power is over two standard deviations from their turbine's mean of the day.",
)
QUALITY = Table(
    "gold_turbine_data_quality_summary",
    "Counts of valid, quarantined and missing readings per farm and day.",
)
MEDALLION_TABLES = (
    BRONZE,
    VALID,
    QUARANTINE,
    MISSING,
    IMPUTED,
    SUMMARY,
    ANOMALIES,
    QUALITY,
)

RULE_METRICS = Table(
    "audit_rule_metrics",
    "How many rows passed and failed each named quality rule.",
    by_date=False,
)
