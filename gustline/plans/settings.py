"""Site-specific configuration for the daily job."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from gustline.operators.expectations import Rule
from gustline.operators.series import Series
from gustline.schema import HOURLY, MAX_FILL_GAP
from gustline.sources.warehouse import Snapshot, Update

_SETTINGS_PROPERTY = "settings"


@dataclass(frozen=True)
class Settings:
    """Additional data quality `rules`, the reporting frequency and the maximum gap to fill.

    Settings are stored with the tables so that merges and corrections use the same values.
    """

    rules: Sequence[Rule] = ()
    frequency: str = "1 hour"
    max_gap_rows: int = MAX_FILL_GAP // HOURLY.step

    @property
    def series(self) -> Series:
        return HOURLY.every(self.frequency)

    @classmethod
    def of(cls, snapshot: Snapshot) -> "Settings":
        stored = snapshot.properties.get(_SETTINGS_PROPERTY, {})
        return cls(
            **{**stored, "rules": [Rule(**rule) for rule in stored.get("rules", ())]}
        )

    def save(self, update: Update) -> None:
        update.properties[_SETTINGS_PROPERTY] = asdict(self)
