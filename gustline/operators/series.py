"""The keyed time series specification used by the operators."""

import re
from dataclasses import dataclass, replace
from datetime import timedelta

_FREQUENCY = re.compile(r"\s*(\d+)\s*(second|minute|hour|day)s?\s*", re.IGNORECASE)


def parse_frequency(frequency: str | timedelta) -> timedelta:
    """Parse a frequency such as "1 hour" or "10 minutes" into a timedelta."""
    if isinstance(frequency, timedelta):
        return frequency
    match = _FREQUENCY.fullmatch(frequency)
    if match is None:
        raise ValueError(
            f"expected a frequency such as '10 minutes', got {frequency!r}"
        )
    return timedelta(**{f"{match[2].lower()}s": int(match[1])})


@dataclass(frozen=True)
class Series:
    """The key, timestamp and measure columns of a time series, and its expected frequency.

    `keys` are ordered from coarsest to finest; the last one identifies the sending unit. Operators
    that group by day also expect a `date` column containing the date of `time`.
    """

    keys: tuple[str, ...]
    time: str
    measures: tuple[str, ...] = ()
    step: timedelta = timedelta(hours=1)

    def __post_init__(self) -> None:
        # A day's grid is built as a single array, so its length must be bounded.
        if self.step < timedelta(seconds=1):
            raise ValueError("the step of a series must be at least one second")

    @property
    def unit(self) -> str:
        return self.keys[-1]

    @property
    def day(self) -> list[str]:
        return [*self.keys, "date"]

    def every(self, frequency: str | timedelta) -> "Series":
        """Return a copy of this series with the given frequency."""
        return replace(self, step=parse_frequency(frequency))
