"""A small synthetic archive covering a wide range of edge cases.

The malformed strings, IDs and file names below are invented for the tests. One turbine,
`HOT_TURBINE_ID`, is a hot key with over a third of all rows. Many of them fall within one minute,
and many are duplicates of a single reading.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from gustline.sources.archive import SCHEMAS
from tests.rows import HEADER, INF, NAN, make_arrow_table

HOT_TURBINE_ID = "WT1"
# Only `HOT_TURBINE_ID` exceeds this row count; every other turbine stays below it.
HOT_KEY_THRESHOLD = 400

_START, _HOURS = datetime(2025, 10, 30), 7 * 24
_FARMS = {"1": ["WT2", "WT3", "WT4", "WT5"], "02": ["WT6", "wt6", "ＷＴ７"]}
_CURVE = [
    0.0,
    0.0,
    0.0,
    0.0,
    0.1,
    0.3,
    0.6,
    1.0,
    1.5,
    2.1,
    2.6,
    2.9,
    3.0,
    3.0,
    3.0,
    3.0,
]

_EDGE_CASE_TIMESTAMPS = [
    *[
        None,
        "",
        " ",
        "timestamp",
        "N/A",
        "31/10/2025 10:00",
        "2025-02-30 10:00:00",
        "10:30",
    ],
    *[
        "2025-10-31",
        " 2025-10-31 10:00 ",
        "2025-10-31T12:00:00+02:00",
        "2025-10-31T10:00Z",
    ],
    *[
        "2025-10-31 10:00:00.0000019",
        "2025-10-31 25:00:00",
        "2025-10-31 23:59:59.999999",
    ],
    *[
        "1969-12-31 20:10:00",
        "1969-12-31 23:10:00",
        "2000-01-01 00:00:00",
        "2200-01-01 00:00:00",
    ],
]
_EDGE_CASE_NUMBERS = [
    *[
        None,
        "",
        " ",
        "NaN",
        "nan",
        "Infinity",
        "-INFINITY",
        "-9999",
        "1e0",
        "+2.5",
        " 3 ",
        ".5",
    ],
    *[
        "-0.0",
        "0",
        "10",
        "60",
        "360",
        "360.0001",
        "1,5",
        "12F",
        "3d",
        "défaut",
        'a "b", c',
        "x\ny",
    ],
]
_EDGE_CASE_IDS = [None, "", " ", " WT2", "turbine_id", "WT2,3"]
_EDGE_CASE_FILE_NAMES = [
    *[
        "manual.csv",
        "data_group_3_was_data_group_1.csv",
        "Data_Group_1.csv",
        "_data_group_4.csv",
    ],
    *[
        "old/data_group_1 (copy)+50%.csv",
        "données data_group_5.csv",
        "data_group_6=*?.csv",
    ],
]


def _measurements(
    rng: random.Random, interval: timedelta, num_steps: int
) -> list[list]:
    """Generate (group, turbine, time, *measures) rows with gaps, outages, spikes and a stuck sensor."""

    def generate_reading(time: datetime) -> list[float]:
        hours = (time - _START) / timedelta(hours=1)
        speed = round(8 + 4 * math.sin(hours / 7) + rng.uniform(-1, 1), 1)
        power = (
            _CURVE[round(speed)] * rng.choices([1, 0, 2.5], [92, 5, 3])[0]
            + rng.random() / 20
        )
        return [speed, float(rng.randrange(361)), round(power, 3)]

    rows = []
    for group, turbines in _FARMS.items():
        for turbine in turbines:
            gap_end = 0
            for step in range(num_steps):
                if rng.random() < 0.02:
                    gap_end = step + rng.choice([1, 2, 3, 4, 6, 20])
                if step < gap_end or (group == "1" and 46 <= step < 51):
                    continue
                time = (
                    _START
                    + step * interval
                    + timedelta(seconds=70 * (rng.random() < 0.02))
                )
                speed, direction, power = generate_reading(time)
                is_stuck = turbine == "WT3" and 60 <= step < 75
                rows.append(
                    [
                        group,
                        turbine,
                        time,
                        speed,
                        77.0 if is_stuck else direction,
                        power,
                    ]
                )

    span = (num_steps * interval).total_seconds()
    seconds = [rng.uniform(0, span) ** 2 / span for _ in range(250)]
    seconds += [7200 + rng.uniform(0, 150) for _ in range(250)]
    for second in seconds:
        time = _START + timedelta(milliseconds=round(second * 1000))
        speed, direction, power = generate_reading(time)
        rows.append(
            [
                "1",
                HOT_TURBINE_ID,
                time,
                speed,
                5.0 if 7230 < second < 7340 else direction,
                power,
            ]
        )
    rows += [
        ["1", HOT_TURBINE_ID, _START, 5.0, 90.0, rng.choice([0.3, 0.4])]
        for _ in range(150)
    ]
    return rows


def _raw_readings(rng: random.Random) -> list[list]:
    def sample_arrival_time(time: datetime) -> datetime:
        return time + timedelta(days=rng.choices([1, 0, -1, 4, 9], [85, 4, 1, 5, 5])[0])

    rows = [
        [
            f"data_group_{group}.csv",
            str(time),
            turbine,
            *map(str, measures),
            sample_arrival_time(time),
        ]
        for group, turbine, time, *measures in _measurements(
            rng, timedelta(hours=1), _HOURS
        )
    ]
    edge_cases = [
        _EDGE_CASE_FILE_NAMES,
        _EDGE_CASE_TIMESTAMPS,
        _EDGE_CASE_IDS,
        _EDGE_CASE_NUMBERS,
        _EDGE_CASE_NUMBERS,
        _EDGE_CASE_NUMBERS,
    ]
    for column, values in enumerate(edge_cases):
        for value in values:
            redelivered_row = list(rng.choice(rows))
            corrupted_row = rng.choice(rows)
            redelivered_row[column] = corrupted_row[column] = value
            rows += [
                redelivered_row,
                [*redelivered_row[:-1], sample_arrival_time(redelivered_row[-1])],
            ]
    timestamp_rows = [
        ["data_group_1.csv", time, "WT2", "5", "5", "1", _START]
        for time in _EDGE_CASE_TIMESTAMPS
    ]
    null_row, header = [None] * 5, HEADER.split(",")
    return (
        rows
        + timestamp_rows
        + [["data_group_1.csv", *row, _START] for row in (null_row, header)] * 2
    )


def _sensor_samples(rng: random.Random) -> list[list]:
    rows = _measurements(rng, timedelta(minutes=10), 160)
    for start, length in [(0, 2), (30, 3), (142, 3), (200, 4), (-200, 30)]:
        for row in rows[start : start + length]:
            row[3:] = [None] * 3
    for row in rows[60:80]:
        row[5] = 0.01
    edge_case_measures = [None, NAN, INF, -INF, -1.0, 0.0, 400.0]
    edge_cases = [
        ["", "9"],
        _EDGE_CASE_IDS,
        [None, datetime(1969, 12, 31)],
        *[edge_case_measures] * 3,
    ]
    for column, values in enumerate(edge_cases):
        for value in values:
            redelivered_row = list(rng.choice(rows))
            corrupted_row = rng.choice(rows)
            redelivered_row[column] = corrupted_row[column] = value
            rows += [redelivered_row, list(redelivered_row)]
    delays = [
        timedelta(seconds=seconds) for seconds in (5, -5, 7200, 7201, 40_000, 300_000)
    ]
    return [
        [
            sample_id,
            *row,
            (row[2] or _START) + rng.choices(delays, [80, 4, 4, 4, 4, 4])[0],
        ]
        for sample_id, row in zip(
            rng.sample(range(10_000), len(rows)), rows, strict=True
        )
    ]


def _landing_files() -> list[list]:
    line = "2025-11-13 00:00:00,WT2,5.0,90,0.3"
    contents = [
        f"{HEADER}\n{line}\n{line}\n",
        f"\ufeff{HEADER}\r\n{line}\r\n\r\n  \r\n{line}",
        f"\ufeff\n \n{HEADER}\n{HEADER}\n{line},extra,\n",
        f'"timestamp","turbine_id",wind_speed,wind_direction,power_output\n"a,b","", c ,,"1,5"\n',
        f"turbine_id,timestamp\nshort\n,,,,\n,\n#{line}\n",
        "",
        HEADER,
        f"{line}\n{line}\n",
    ]
    names = ["data_group_1_20251113.csv", *_EDGE_CASE_FILE_NAMES]
    files = [*zip(names, contents, strict=True)]
    contents += [
        f"{HEADER}\nlone\r{line}\r\r\n\t\t\n\0\0\n{line}\r",
        f"\t\n{HEADER}\n{line}\n",
        f"{HEADER}\n{line}{',' * 300_000}\n{line}\n",
        f'status,power_output,,"timestamp",Turbine_ID,power_output,"a,b"\n{line},6,7,8\n{line}\n',
    ]
    files += [
        (f"data_group_7_{index}.csv", text) for index, text in enumerate(contents)
    ]
    files += [(f"{name}.gz", contents[0]) for name in _EDGE_CASE_FILE_NAMES]
    return [
        [name, _START + timedelta(hours=n), text]
        for n, (name, text) in enumerate(files)
    ]


def _corrections(rng: random.Random) -> list[list]:
    rows = [
        [
            correction_id,
            rng.choice(["upsert", "upsert", "upsert", "delete", "UPSERT", None]),
            rng.choice(["1", "1", "1", "9", None]),
            rng.choice(["WT2", "WT3", "new", HOT_TURBINE_ID, None]),
            rng.choice(
                [*(_START + timedelta(hours=hour) for hour in (0, 1, 47, 500)), None]
            ),
            *rng.choice(
                [[5.0, 90.0, 0.5], [60.0, 0.0, 10.0], [5.0, 9.0, NAN], [None] * 3]
            ),
            _START + timedelta(days=rng.randrange(3)),
        ]
        for correction_id in range(120)
    ]
    return rows + rows[:10]


def _fault_log() -> list[list]:
    spans = [
        (2, 9),
        (2, 9),
        (5, 60),
        (100, None),
        (30, 20),
        (7, 7),
        (None, 50),
        (2.01, 2.03),
    ]
    fault_types = [
        "gearbox",
        " Pitch ",
        "sensor",
        "icing",
        "service",
        None,
        "CONVERTER",
    ]
    faults = [
        (turbine, span)
        for turbine in ("WT2", HOT_TURBINE_ID, "wt6", "?", None)
        for span in spans
    ]
    return [
        [
            fault_id,
            turbine,
            fault_types[fault_id % len(fault_types)],
            *[
                None if hour is None else _START + timedelta(hours=hour)
                for hour in span
            ],
            None,
        ]
        for fault_id, (turbine, span) in enumerate(faults)
    ]


def _events(rng: random.Random) -> list[list]:
    rows = [
        [
            rng.choice(["click", "click", "Click", "", None]),
            _START + timedelta(minutes=rng.randrange(2 * 24 * 60)),
            rng.choices([rng.random(), 50.0, NAN, INF, None], [90, 4, 2, 2, 2])[0],
        ]
        for _ in range(500)
    ]
    return [*rows, *rows[:20], ["click", None, 1.0], ["once", _START, 1.0]]


def _tables() -> dict[str, list[list]]:
    rng = random.Random(1)
    return {
        "raw_readings": _raw_readings(rng),
        "sensor_samples": _sensor_samples(rng),
        "landing_files": _landing_files(),
        "reading_corrections": _corrections(rng),
        "fault_log": _fault_log(),
        "events": _events(rng),
        "turbine_registry": [
            [HOT_TURBINE_ID, "1", 1, "America/Chicago", None, None],
            ["WT2", "1", 1, "America/New_York", date(2020, 1, 1), None],
            ["WT3", "1", 1, "Asia/Kathmandu", date(2025, 11, 1), None],
            ["WT4", "1", 2, "europe/berlin", None, date(2025, 11, 3)],
            ["WT5", "1", 3, "+02:00", None, None],
            ["WT6", "9", 4, None, date(2025, 11, 3), date(2025, 11, 1)],
            ["wt6", None, 99, "Mars/Olympus", None, None],
            ["silent", "1", None, "UTC", date(2025, 1, 1), date(2025, 12, 31)],
        ],
        "turbine_models": [
            [1, "whole curve", 3.0, _CURVE],
            [2, "holes in a short curve", 2.5, [*_CURVE[:6], None, 1.0, NAN, 2.1, 2.6]],
            [3, "no curve", 3.0, None],
            [4, "no rating", NAN, _CURVE],
        ],
        "quality_rules": [
            ["calm", "wind_speed", 4.0, None],
            ["storm", "wind_speed", NAN, 12.0],
            ["any_power", "power_output", -INF, INF],
            ["unknown", "rotor_speed", 0.0, 1.0],
            ["nameless", None, 0.0, 1.0],
        ],
    }


def write_archive(folder: Path, empty: bool = False) -> Path:
    for name, rows in _tables().items():
        table = make_arrow_table(SCHEMAS[name], [] if empty else rows)
        pq.write_table(table, folder / f"{name}.parquet")
    return folder
