"""The run ID and logical timestamp shared by all writes in a job run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import UTC, date, datetime


@dataclass(frozen=True)
class Run:
    """One execution of a job.

    Jobs use the logical timestamp ``clock`` instead of Spark's current time, so a retried task
    writes the same value as its first attempt and past dates can be backfilled. ``started_on`` is
    the wall-clock date, independent of ``clock``.
    """

    id: str = field(default_factory=lambda: str(uuid.uuid4()))
    clock: datetime = field(default_factory=lambda: datetime.now(UTC))
    started_on: date = field(default_factory=lambda: datetime.now(UTC).date())

    def __post_init__(self) -> None:
        if self.clock.tzinfo is None:
            raise ValueError("The run clock needs a time zone")

    @property
    def today(self) -> date:
        """The UTC date of ``clock``."""
        return self.clock.astimezone(UTC).date()

    @property
    def load_date(self) -> date:
        """The Bronze partition date. Backfills never write to partitions before ``started_on``."""
        return max(self.today, self.started_on)

    @property
    def iso_clock(self) -> str:
        """``clock`` as an ISO 8601 string in UTC, without an offset."""
        return (
            self.clock.astimezone(UTC)
            .replace(tzinfo=None)
            .isoformat(timespec="microseconds")
        )
