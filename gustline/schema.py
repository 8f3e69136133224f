"""Turbine telemetry schema definitions: columns, valid ranges and reporting frequencies."""

from datetime import timedelta

from gustline.operators.series import Series

MEASURES = ("wind_speed", "wind_direction", "power_output")
# Maximum plausible value of each measure, in m/s, degrees and MW. The minimum is 0.
MAX_SPEED, MAX_DIRECTION, MAX_POWER = 60, 360, 10

CSV_FIELDS = ["timestamp", "turbine_id", *MEASURES]
READING_KEY = ["turbine_id", "timestamp"]
READING_COLUMNS = [
    "data_group",
    "turbine_id",
    "timestamp",
    "date",
    *MEASURES,
    "source_file",
]

SAMPLE_COLUMNS = ["sample_id", "data_group", "turbine_id", "timestamp", *MEASURES]
SAMPLE_SCHEMA = (
    "sample_id bigint, data_group string, turbine_id string, timestamp timestamp, "
    "wind_speed double, wind_direction double, power_output double, received_at timestamp"
)

HOURLY = Series(keys=("data_group", "turbine_id"), time="timestamp", measures=MEASURES)
TEN_MINUTE = HOURLY.every("10 minutes")
# Readings keyed by turbine only, regardless of `data_group`.
BY_TURBINE = Series(keys=("turbine_id",), time="timestamp", measures=MEASURES)
TURBINE_DAY = HOURLY.day
FARM_DAY = ["data_group", "date"]

MAX_FILL_GAP = timedelta(hours=3)
