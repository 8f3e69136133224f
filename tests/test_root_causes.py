"""Test root cause diagnosis by injecting each kind of failure into otherwise normal readings."""

import pytest

from gustline.plans import silver
from gustline.reports.root_causes import diagnose_root_causes, symptoms
from gustline.sources.archive import SCHEMAS
from tests.compare import to_pandas
from tests.rows import at, make_bronze_df, make_df, reading, values


def test_diagnoses_root_causes_of_injected_failures():
    injected_failures = {
        ("A", 3): {"speed": -9999.0},
        ("A", 4): {"direction": None},
        ("B", 6): {"power": 0.0},
        ("C", 8): {"power": 3.0, "speed": 14.0},
        ("D", 10): {"power": 0.0},
        ("E", 12): None,
        ("F", 14): {"power": 9.0},
        ("A", 16): {"group": "2"},
        **{(turbine, hour): None for turbine in "ABCD" for hour in (20, 21)},
        **{("E", hour): None for hour in range(23, 72)},
    }
    rows = [
        reading(hour, turbine=turbine, **{"power": 1 + hour % 2 / 100, **overrides})
        for turbine in "ABCDEF"
        for hour in range(73)
        if (overrides := injected_failures.get((turbine, hour), {})) is not None
    ]
    symptoms_df = silver.survivors(
        make_bronze_df(*rows, reading(None), reading(0, turbine=None)), symptoms
    )
    faults_df = make_df(
        SCHEMAS["fault_log"],
        [
            (1, "D", " Icing", at(9.5), at(11), None),
            (2, "E", "grid", at(20), None, None),
        ],
    )
    registry_df = make_df(
        SCHEMAS["turbine_registry"],
        [(turbine, "1", *[None] * 4) for turbine in "ABCDEF"],
    )

    episodes_df = diagnose_root_causes(symptoms_df, faults_df, registry_df)
    assert values(
        episodes_df, "started_at", "turbine_id", "hour_count", "symptom", "cause"
    ) == [
        (at(3), "A", 2, "gaps", "sensor_failure"),
        (at(3), "A", 2, "rejects", "sensor_failure"),
        (at(6), "B", 1, "anomalies", "turbine_fault"),
        (at(8), "C", 1, "anomalies", "weather"),
        (at(10), "D", 1, "anomalies", "weather"),
        (at(12), "E", 1, "gaps", "sensor_failure"),
        (at(14), "F", 1, "anomalies", "sensor_failure"),
        (at(16), "A", 1, "gaps", "ingestion_problem"),
        *[(at(20), turbine, 2, "gaps", "ingestion_problem") for turbine in "ABCD"],
        (at(23), "E", 49, "gaps", "turbine_fault"),
    ]
    assert values(episodes_df.where("in_open_fault"), "started_at") == [at(23)]
