"""Split an endpoint's data into slices, and parse a slice's period from its key.

A *slicer* is any function that takes the companies (``environment``, ``codigo``) and a date range
and returns one row per request, with ``environment``, ``parameter_key`` and the JSON ``payload``.
Each request is its own slice unless the slicer adds a ``slice_key``. Requests that share a
``slice_key`` are loaded and checkpointed together or not at all.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    last_day,
    lit,
    regexp_extract,
    sequence,
    struct,
    to_json,
    try_to_date,
    when,
)

from tallylake.functions.dates import iso_week_key
from tallylake.plans.periods import DateRange

Slicer = Callable[[DataFrame, DateRange], DataFrame]

# Day and month formats used by the API.
API_DAY_FORMAT = "dd/MM/yyyy"
API_MONTH_FORMAT = "yyyyMM"


class Grain(Enum):
    """The time granularity of a slice. Each value is the date format used in its key."""

    DAY = "yyyyMMdd"
    MONTH = "yyyyMM"


class ParamSource(Enum):
    """The source of a non-constant request parameter's value."""

    COMPANY = "company"
    DAY = "day"
    MONTH = "month"


@dataclass(frozen=True)
class PeriodSlicer:
    """The built-in slicer, which splits by day or month, and by company if a parameter needs one.

    Keys look like ``20250630``, ``202506``, ``0001_20250630`` or ``0001_202506``. Without a grain,
    there is one request per environment, with the constant ``key``.
    """

    grain: Grain | None = None
    parameters: Mapping[str, ParamSource | str] = field(default_factory=dict)
    key: str = ""

    @property
    def per_company(self) -> bool:
        return ParamSource.COMPANY in self.parameters.values()

    def __call__(self, companies: DataFrame, days: DateRange) -> DataFrame:
        if days.is_empty:
            companies = companies.limit(0)
        scopes = companies
        if not self.per_company:
            null_code = lit(None).cast("string").alias("codigo")
            scopes = (
                companies.select("environment")
                .distinct()
                .select("environment", null_code)
            )
        start = col("period_start")
        return scopes.withColumn("period_start", self._period_starts(days)).select(
            "environment",
            self._key_of(start).alias("parameter_key"),
            "codigo",
            "period_start",
            self._end_of(start).alias("period_end"),
            self._payload(start).alias("payload"),
        )

    def read_key(self, key: Column) -> Column:
        """Parse a key into a struct of ``codigo``, ``period_start`` and ``period_end``.

        Return null if the key is malformed.
        """
        if self.grain is None:
            start = lit(None).cast("date")
            is_valid = key == self.key
        else:
            date_format = self.grain.value
            prefix = "(?s).*_" if self.per_company else ""
            key_regex = rf"{prefix}((?:19|20)[0-9]{{{len(date_format) - 2}}})"
            start = try_to_date(
                regexp_extract(key, rf"\A{key_regex}\z", 1), date_format
            )
            is_valid = start.isNotNull()
        company = (
            regexp_extract(key, r"(?s)\A(.*)_", 1) if self.per_company else lit(None)
        )
        period = struct(
            company.cast("string").alias("codigo"),
            start.alias("period_start"),
            self._end_of(start).alias("period_end"),
        )
        return when(is_valid, period)

    def _period_starts(self, days: DateRange) -> Column:
        if self.grain is None:
            return lit(None).cast("date")
        first_start = (
            days.start.replace(day=1) if self.grain is Grain.MONTH else days.start
        )
        step = expr(f"INTERVAL 1 {self.grain.name}")
        return explode(
            sequence(lit(first_start), lit(max(first_start, days.end)), step)
        )

    def _end_of(self, start: Column) -> Column:
        return last_day(start) if self.grain is Grain.MONTH else start

    def _key_of(self, start: Column) -> Column:
        period = F.date_format(start, self.grain.value) if self.grain else lit(self.key)
        return concat_ws("_", "codigo", period)

    def _payload(self, start: Column) -> Column:
        def resolve(parameter: ParamSource | str) -> Column:
            if parameter is ParamSource.COMPANY:
                return col("codigo")
            if isinstance(parameter, ParamSource):
                return F.date_format(
                    start,
                    (
                        API_DAY_FORMAT
                        if parameter is ParamSource.DAY
                        else API_MONTH_FORMAT
                    ),
                )
            return lit(parameter)

        fields = [
            resolve(parameter).alias(name)
            for name, parameter in self.parameters.items()
        ]
        return to_json(struct(*fields)) if fields else lit("{}")


def make_iso_week_slicer(daily_slicer: PeriodSlicer) -> Slicer:
    """Build a slicer that groups daily requests by ISO week, with slice keys like ``2025-W19``."""

    def slice_by_week(companies: DataFrame, days: DateRange) -> DataFrame:
        week_key = concat_ws("_", "codigo", iso_week_key(col("period_start")))
        return daily_slicer(companies, days.whole_weeks()).withColumn(
            "slice_key", week_key
        )

    return slice_by_week
