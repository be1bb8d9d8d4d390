"""Pipeline state persisted between runs: load mode, watermark and any pending batch."""

from dataclasses import asdict, dataclass, replace
from datetime import datetime
from enum import StrEnum
from typing import Any

from pyspark.sql import SparkSession

from ordertide.functions.times import as_utc
from ordertide.sources.filesystem import RecordLog

DEFAULT_WATERMARK = datetime(2020, 1, 1)


class LoadMode(StrEnum):
    """Whether to extract all orders or only those changed since the watermark."""

    FULL = "full"
    INCREMENTAL = "incremental"


@dataclass(frozen=True)
class PendingBatch:
    """A landed batch that the watermark already covers but whose run has not completed."""

    run_id: str
    mode: LoadMode
    location: str
    load_time: datetime


@dataclass(frozen=True)
class ControlState:
    """Persisted pipeline state. The defaults apply before the first run.

    ``marts_as_of`` is the load time up to which the marts reflect the curated zone.
    """

    mode: LoadMode = LoadMode.INCREMENTAL
    watermark: datetime | None = None
    pending: PendingBatch | None = None
    marts_as_of: datetime | None = None

    def watermark_to_use(self, override: datetime | str | None = None) -> datetime:
        """Return the override, stored watermark or default, in that order of precedence, as UTC."""
        return as_utc(override or self.watermark or DEFAULT_WATERMARK)


@dataclass(frozen=True)
class ControlStore:
    """File-backed store for pipeline state. Each :meth:`update` is atomic."""

    spark: SparkSession
    folder: str

    def load(self) -> ControlState:
        """Return the latest saved state, or the defaults if none exists."""
        record = RecordLog(self.spark, self.folder).latest()
        if record is None:
            return ControlState()
        fields = _parse_state_fields(record)
        if fields["pending"]:
            fields["pending"] = PendingBatch(**_parse_state_fields(fields["pending"]))
        return ControlState(**fields)

    def update(self, **changes: Any) -> None:
        """Update the given state fields, skipping the write if nothing changed."""
        current_state = self.load()
        new_state = replace(current_state, **_parse_state_fields(changes))
        if new_state != current_state:
            RecordLog(self.spark, self.folder).append(asdict(new_state))


def _parse_state_fields(fields: dict[str, Any]) -> dict[str, Any]:
    """Parse mode and timestamp fields, which are stored as strings and may be passed as strings."""
    parsers = {
        "mode": LoadMode,
        "watermark": as_utc,
        "marts_as_of": as_utc,
        "load_time": as_utc,
    }
    parsed = {
        name: parse(fields[name]) for name, parse in parsers.items() if fields.get(name)
    }
    return fields | parsed
