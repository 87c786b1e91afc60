"""The time range that a run covers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

Instant = datetime | date | str


def utc_instant(value: Instant) -> datetime:
    """Convert a date, datetime or ISO 8601 string to a UTC datetime. Naive values are assumed to be UTC."""
    parsed = datetime.fromisoformat(
        value if isinstance(value, str) else value.isoformat()
    )
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


@dataclass(frozen=True)
class Period:
    """A time range from ``cutoff`` (inclusive) to ``as_of`` (exclusive), the run's logical current time."""

    cutoff: datetime
    as_of: datetime

    def __post_init__(self) -> None:
        if any(
            getattr(bound, "tzinfo", None) != UTC for bound in (self.cutoff, self.as_of)
        ):
            raise TypeError(
                "a period's bounds are datetimes in UTC; Period.of converts other values"
            )
        if self.as_of <= self.cutoff:
            raise ValueError(
                f"as_of ({self.as_of}) must lie after the cutoff ({self.cutoff})"
            )

    @classmethod
    def of(cls, cutoff: Instant, as_of: Instant | None = None) -> Period:
        """Create a period. ``as_of`` defaults to now, captured once so every step of a run uses the same value."""
        return cls(
            utc_instant(cutoff),
            datetime.now(UTC) if as_of is None else utc_instant(as_of),
        )

    @property
    def first_day(self) -> date:
        return self.cutoff.date()

    @property
    def last_day(self) -> date:
        """The last UTC date that overlaps the period."""
        return (self.as_of - timedelta(microseconds=1)).date()

    @property
    def today(self) -> date:
        """The reference date for age calculations."""
        return self.as_of.date()


# Jobs default to this fixed period so that their results are reproducible.
DEFAULT_PERIOD = Period.of("2024-01-01", "2025-07-01")
