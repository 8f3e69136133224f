import pytest

from gustline.operators import expectations
from gustline.operators.expectations import (
    ObservedRuleFilter,
    Rule,
    expect_or_drop,
    range_rules,
    rule_metrics,
)
from gustline.sources.warehouse import Table
from tests.rows import DAY, INF, NAN, make_df, values

RULES = [Rule("positive", "x > 0"), Rule("small", "x < 10")]
METRICS = "rule_name", "passed_count", "failed_count"
RULE_SCHEMA = "rule_name string, measure string, min_value double, max_value double"
TABLE = Table("numbers", "Some numbers.")


def _make_numbers_df(*numbers):
    return make_df("x double, date date", [(number, DAY) for number in numbers])


def test_every_rule_that_evaluates_to_null_counts_as_failed():
    df = _make_numbers_df(5.0, -1.0, 20.0, 30.0, None)
    assert values(expect_or_drop(df, RULES), "x") == [5.0]
    assert values(rule_metrics(df, RULES), *METRICS) == [
        ("positive", 3, 2),
        ("small", 2, 3),
    ]


def test_empty_rule_list_keeps_all_rows():
    df = _make_numbers_df(None, 1.0)
    assert expect_or_drop(df, []).count() == 2
    assert rule_metrics(df, []).isEmpty()


@pytest.mark.parametrize("numbers", [(5.0, -1.0, None), (-1.0,), ()])
def test_rule_filter_drops_rows_and_collects_metrics_in_one_write(
    spark, warehouse, numbers
):
    df = _make_numbers_df(*numbers)
    rule_filter = ObservedRuleFilter(RULES)
    with warehouse.update() as update:
        update.replace(TABLE, df, rule_filter)
    assert values(warehouse.read(TABLE), "x") == values(expect_or_drop(df, RULES), "x")
    assert values(rule_filter.metrics(spark), *METRICS) == values(
        rule_metrics(df, RULES), *METRICS
    )


def test_range_rules_skip_unknown_measures_and_open_ended_bounds():
    rule_rows = [
        ("from_0", "x", 0.0, None),
        ("any", "x", NAN, INF),
        ("other", "X", 5.0, 6.0),
    ]
    rules = range_rules(make_df(RULE_SCHEMA, rule_rows), ["x"])
    assert [rule.name for rule in rules] == ["any", "from_0"]
    assert values(
        expect_or_drop(_make_numbers_df(-1.0, 0.0, INF, NAN, None), rules), "x"
    ) == [0.0, INF]


def test_oversized_rule_table_raises_instead_of_truncating(monkeypatch):
    monkeypatch.setattr(expectations, "MAX_RULES", 1)
    with pytest.raises(ValueError, match="at most 1 rules"):
        range_rules(
            make_df(RULE_SCHEMA, [("a", "x", 0.0, 1.0), ("b", "x", 0.0, 1.0)]), ["x"]
        )
