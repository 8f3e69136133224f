"""Test each query against an independent SQL reference implementation."""

from datetime import date

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from gustline.plans import tables
from gustline.queries import sql
from gustline.queries.catalog import all_queries
from gustline.reports.quality import ALERTS
from gustline.schema import MEASURES
from tests.compare import load_into_duckdb, to_pandas
from tests.rows import values

QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if name in sql.names()]


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []


def test_rule_table_failures_are_recorded(spark, odd_archive, query_warehouse):
    QUERIES["expect_or_drop_by_rule_table"](spark, str(odd_archive))
    samples_pdf, rules_pdf = (
        load_into_duckdb(odd_archive).table(table_name).df()
        for table_name in ("sensor_samples", "quality_rules")
    )
    expected = []
    for rule in rules_pdf[rules_pdf.measure.isin(MEASURES)].itertuples():
        measurements = samples_pdf[rule.measure]
        failed_count = (
            measurements.isna()
            | (measurements < rule.min_value)
            | (measurements > rule.max_value)
        ).sum()
        expected.append((rule.rule_name, len(samples_pdf) - failed_count, failed_count))
    metrics_df = query_warehouse.read(tables.RULE_METRICS)
    assert values(metrics_df, "rule_name", "passed_count", "failed_count") == sorted(
        expected
    )
