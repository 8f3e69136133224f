"""Enforce named data quality rules and collect pass/fail counts for each."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MAX_RULES = 10_000
_METRICS_TYPE = (
    "array<struct<rule_name: string, passed_count: bigint, failed_count: bigint>>"
)


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate that valid rows must satisfy. A null result counts as a failure."""

    name: str
    predicate: str


def range_rules(rule_table: DataFrame, columns: Sequence[str]) -> list[Rule]:
    """Build range checks from a table of `rule_name`, `measure`, `min_value` and `max_value`.

    Each rule requires a non-null, non-NaN value within its inclusive bounds; a null or NaN bound is
    ignored. Rules whose measure is not in `columns` are skipped.
    """
    entries = rule_table.filter(F.col("measure").isin(list(columns))).take(
        MAX_RULES + 1
    )
    if len(entries) > MAX_RULES:
        raise ValueError(f"a rule table may hold at most {MAX_RULES} rules")
    rules = []
    for entry in sorted(entries, key=lambda entry: entry.rule_name):
        column = f"`{entry.measure}`"
        conditions = [f"{column} IS NOT NULL", f"NOT isnan({column})"]
        for comparison, bound in ((">=", entry.min_value), ("<=", entry.max_value)):
            if bound is not None and not math.isnan(bound):
                conditions.append(f"{column} {comparison} double('{float(bound)!r}')")
        rules.append(Rule(entry.rule_name, " AND ".join(conditions)))
    return rules


def passes_all(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true if the row passes every rule."""
    predicate = " AND ".join(f"({rule.predicate})" for rule in rules) or "true"
    return F.expr(f"coalesce({predicate}, false)")


def expect_or_drop(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that pass every rule."""
    return rows.filter(passes_all(rules))


def first_failure(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule a row fails, or null if it passes all of them."""
    failures = [F.when(~passes_all([rule]), rule.name) for rule in rules]
    return F.coalesce(*failures, F.lit(None).cast("string"))


def _aggregate_rule_counts(rules: Sequence[Rule], only: Column | bool = True) -> Column:
    """Aggregate the rows matching `only` into an array of each rule's name and pass/fail counts."""

    def count_results(rule: Rule) -> Column:
        passed = F.count_if(F.lit(only) & F.expr(rule.predicate))
        return F.struct(F.lit(rule.name), passed, F.count_if(F.lit(only)) - passed)

    return F.array(*map(count_results, rules)).cast(_METRICS_TYPE)


def rule_metrics(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with `passed_count` and `failed_count`, computed in a single pass."""
    return rows.agg(_aggregate_rule_counts(rules).alias("rules")).select(
        F.inline("rules")
    )


class ObservedRuleFilter:
    """Applies `expect_or_drop` to a single write and collects `rule_metrics` in the same pass.

    Apply it after the last shuffle. Spark counts a job's final stage exactly once, but counts an
    earlier stage again if it is recomputed after an executor is lost.
    """

    def __init__(self, rules: Sequence[Rule]):
        self._rules, self._seen = rules, Observation()

    def __call__(self, rows: DataFrame) -> DataFrame:
        return expect_or_drop(self.count(rows), self._rules)

    def count(self, rows: DataFrame, only: Column | bool = True) -> DataFrame:
        """Observe pass/fail counts for the rows matching `only`, without dropping any rows."""
        return rows.observe(
            self._seen,
            F.to_json(_aggregate_rule_counts(self._rules, only)).alias("rules"),
        )

    def metrics(self, spark: SparkSession) -> DataFrame:
        """Return the observed counts. Call this after the rows have been written."""
        rule_counts = F.from_json(F.lit(self._seen.get["rules"]), _METRICS_TYPE)
        return spark.range(1, numPartitions=1).select(F.inline(rule_counts))
