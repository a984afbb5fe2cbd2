"""The date range covered by a load."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

DEFAULT_DAYS_BACK = 30


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range, which is empty if ``start`` is after ``end``."""

    start: date
    end: date

    @classmethod
    def resolve(
        cls,
        today: date,
        days_back: int = DEFAULT_DAYS_BACK,
        start: date | str | None = None,
        end: date | str | None = None,
    ) -> DateRange:
        """Use the explicit bounds if both are set; otherwise look back ``days_back`` from today.

        Each bound is a date or a ``dd/MM/yyyy`` string.
        """
        if start and end:
            return cls(_as_date(start), _as_date(end))
        return cls(today - timedelta(days=days_back), today)

    @property
    def is_empty(self) -> bool:
        return self.start > self.end

    def whole_weeks(self) -> DateRange:
        """Return this range expanded to full Monday-to-Sunday weeks."""
        if self.is_empty:
            return self
        return DateRange(
            self.start - timedelta(days=self.start.weekday()),
            self.end + timedelta(days=6 - self.end.weekday()),
        )


def _as_date(bound: date | str) -> date:
    return (
        bound
        if isinstance(bound, date)
        else datetime.strptime(bound, "%d/%m/%Y").date()
    )
