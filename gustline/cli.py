"""Command-line interface with one subcommand per job, for use by a scheduler or `spark-submit`."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from gustline.models import fault_risk, forecast, power_curve
from gustline.operators.expectations import range_rules
from gustline.plans import bronze, corrections, incremental
from gustline.plans.refresh import refresh
from gustline.plans.settings import Settings
from gustline.plans.tables import VALID
from gustline.queries.catalog import all_queries
from gustline.queries.inputs import read_rated_turbines
from gustline.reports import anomalies, availability, production, quality
from gustline.schema import MEASURES
from gustline.session import build_session
from gustline.sources.archive import SCHEMAS
from gustline.sources.csv_folder import read_csv_folder
from gustline.sources.warehouse import Warehouse
from gustline.streaming import feed, status, uploads, views

INPUT_PATH = "spark.gustline.inputPath"
LIVE_VIEWS = [
    views.MISSING,
    views.IMPUTED,
    views.DAILY_SUMMARY,
    views.ANOMALIES,
    views.QUALITY,
    views.FARM_HOURS,
    views.set_aside_late_samples,
    status.track_status,
]
# Reports whose only input is the validated readings table.
REPORTS = {
    "approx_measure_quantiles": quality.measure_quantiles,
    "forward_fill_backtest": quality.forward_fill_backtest,
    "hourly_means": production.hourly_means,
    "imputation_impact": quality.imputation_impact,
    "measured_power_curve": production.measured_power_curve,
    "reporting_gaps": availability.reporting_gaps,
    "sigma_clipped_baseline": anomalies.clipped_baselines,
    "stuck_sensor_runs": quality.stuck_sensor_runs,
    "trailing_baseline_anomalies": anomalies.trailing_baseline_anomalies,
    "wind_rose": production.wind_rose,
}
# Model name -> (training function, scoring function).
MODELS = {
    "fault_risk": (fault_risk.train_and_predict, fault_risk.predict),
    "next_hour_power": (forecast.train_and_forecast, forecast.forecast),
    "power_curve": (power_curve.train_and_predict, power_curve.anomaly_scores),
}

_ARGUMENTS = {
    "input": {"help": "the folder to read"},
    "source": {
        "nargs": "?",
        "help": f"the folder to read; by default the setting {INPUT_PATH}",
    },
    "warehouse": {"help": "the location of the tables"},
    "archive": {"help": "a folder with the input tables as <name>.parquet"},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "query",
        "help": "see `queries`",
    },
    "report": {"choices": sorted(REPORTS)},
    "statement": {"help": "Spark SQL that uses the tables by name"},
    "table": {"help": "a table's name"},
    "batch_no": {
        "type": int,
        "help": "the delivery's number; repeating one changes nothing",
    },
    "first": {"type": date.fromisoformat, "help": "the first date, as YYYY-MM-DD"},
    "last": {"type": date.fromisoformat, "help": "the last date, included"},
    "model": {"choices": sorted(MODELS)},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "learn from the days before this one",
    },
    "--faults": {"help": "the fault log as Parquet, which fault_risk needs"},
    "--rules": {
        "help": "a Parquet table of range rules to enforce besides the built-in ones"
    },
    "--frequency": {"help": "how often a turbine should report, e.g. '30 minutes'"},
    "--max-gap-rows": {
        "type": int,
        "help": "fill gaps of up to this many missing readings",
    },
    "--schema": {
        "help": "also keep the tables in this schema of the catalog, as plain Parquet"
    },
    "--by-header": {
        "action": "store_true",
        "help": "take fields by name and keep extra columns",
    },
    "--merge": {
        "action": "store_true",
        "help": "carry each batch into silver and gold",
    },
    "--every": {
        "help": "keep running, e.g. '10 minutes'; by default catch up and stop"
    },
    "--archive": {
        "help": "take power curves from this archive, and alert on underperformance"
    },
    "--output": {
        "help": "write Parquet to this new folder instead of showing the first rows"
    },
}


def _read_bronze_rows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    records = read_csv_folder(spark, args.input)
    return bronze.IngestionRun().stamp(bronze.from_records(records))


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all bronze, silver and gold tables from a folder of CSV files."""
    folder = args.source or spark.conf.get(INPUT_PATH)
    overrides = {"frequency": args.frequency, "max_gap_rows": args.max_gap_rows}
    if args.rules:
        rules_df = spark.read.schema(SCHEMAS["quality_rules"]).parquet(args.rules)
        overrides["rules"] = range_rules(rules_df, MEASURES)
    saved_settings = Settings.of(Warehouse(spark, args.warehouse).snapshot())
    settings = replace(
        saved_settings, **{k: v for k, v in overrides.items() if v is not None}
    )
    print(
        f"published run {refresh(spark, folder, args.warehouse, settings, args.schema).run_id}"
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a folder of newly delivered CSV records into the silver and gold tables."""
    batch_df = _read_bronze_rows(spark, args)
    incremental.merge_and_restate(
        Warehouse(spark, args.warehouse), batch_df, args.batch_no
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute a range of dates in the daily summary again from a folder of CSV files."""
    bronze_df = _read_bronze_rows(spark, args)
    incremental.backfill_summary(
        Warehouse(spark, args.warehouse), bronze_df, args.first, args.last
    )


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a Parquet folder of corrections to the trusted readings."""
    corrections_df = spark.read.schema(SCHEMAS["reading_corrections"]).parquet(
        args.input
    )
    corrections.apply_corrections(Warehouse(spark, args.warehouse), corrections_df)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the CSV uploads that are new in a folder to the bronze table."""
    warehouse = Warehouse(spark, args.warehouse)
    query = uploads.ingest_uploads(
        warehouse, args.input, args.every, args.by_header, args.merge
    )
    query.awaitTermination()


def _route(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send the samples that land in a folder to a valid or a quarantine table."""
    feed.route_samples(
        Warehouse(spark, args.warehouse), args.input, args.every
    ).awaitTermination()


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the live tables current from a folder in which samples land as Parquet."""
    warehouse = Warehouse(spark, args.warehouse)
    live_views = list(LIVE_VIEWS)
    if args.archive:
        live_views.append(
            views.build_underperformance_view(read_rated_turbines(spark, args.archive))
        )
    feed.maintain_views(
        warehouse, args.input, live_views, args.every
    ).awaitTermination()


def _read_model_inputs(
    warehouse: Warehouse, args: argparse.Namespace
) -> list[DataFrame]:
    valid_df = warehouse.read(VALID)
    if args.model == "next_hour_power":
        return [production.hourly_means(valid_df)]
    if args.model == "power_curve":
        return [valid_df]
    if not args.faults:
        raise SystemExit("fault_risk needs --faults")
    return [
        valid_df,
        warehouse.spark.read.schema(SCHEMAS["fault_log"]).parquet(args.faults),
    ]


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model on the published readings; save it and its metrics in the warehouse."""
    warehouse, (train, _) = Warehouse(spark, args.warehouse), MODELS[args.model]
    train(
        warehouse,
        *_read_model_inputs(warehouse, args),
        datetime.combine(args.cutoff, time(), UTC),
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the model that was last trained to the published readings."""
    warehouse, (_, score) = Warehouse(spark, args.warehouse), MODELS[args.model]
    _write_or_show(
        score(warehouse.snapshot(), *_read_model_inputs(warehouse, args)), args.output
    )


def _tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the published tables with their descriptions."""
    for table in Warehouse(spark, args.warehouse).snapshot().tables():
        print(f"{table.name}: {table.description}")


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement on the published tables."""
    Warehouse(spark, args.warehouse).create_views()
    _write_or_show(spark.sql(args.statement), args.output)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on the published trusted readings."""
    _write_or_show(
        REPORTS[args.report](Warehouse(spark, args.warehouse).read(VALID)), args.output
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a table in one piece, so that all of its older folders can be retired."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.compact(warehouse.snapshot().table(args.table))


def _retired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that no published table uses any more."""
    for folder in Warehouse(spark, args.warehouse).retired_folders():
        print(folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named report, model or rehearsal on an archive."""
    _write_or_show(all_queries()[args.query](spark, args.archive), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gustline", description="Wind farm telemetry on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has chosen one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Callable, *arguments: str) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    refresh_options = "--rules", "--frequency", "--max-gap-rows", "--schema"
    add_command("refresh", _refresh, "source", "warehouse", *refresh_options)
    add_command("merge", _merge, "input", "warehouse", "batch_no")
    add_command("backfill", _backfill, "input", "warehouse", "first", "last")
    add_command("correct", _correct, "input", "warehouse")
    add_command(
        "ingest", _ingest, "input", "warehouse", "--every", "--by-header", "--merge"
    )
    add_command("route", _route, "input", "warehouse", "--every")
    add_command("live", _live, "input", "warehouse", "--every", "--archive")
    add_command("train", _train, "model", "warehouse", "cutoff", "--faults")
    add_command("score", _score, "model", "warehouse", "--faults", "--output")
    add_command("tables", _tables, "warehouse")
    add_command("sql", _sql, "warehouse", "statement", "--output")
    add_command("report", _report, "report", "warehouse", "--output")
    add_command("compact", _compact, "warehouse", "table")
    add_command("retired", _retired, "warehouse")
    add_command("query", _query, "query", "archive", "--output")
    subparsers.add_parser("queries", help="List the named queries with their purposes.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
    else:
        args.job(build_session(args.master), args)
