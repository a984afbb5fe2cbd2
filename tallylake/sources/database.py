"""Relational sources, read in a single scan or range-partitioned on a numeric column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from tallylake.functions.names import quoted
from tallylake.sources.folders import ParquetExport

DEFAULT_RANGE_COUNT = 4
# Fraction by which a balanced range may exceed its target size, excluding its most frequent value.
IMBALANCE_TOLERANCE = 0.1
_BUCKETS_PER_SPLIT = 16


@dataclass(frozen=True)
class Ranges:
    """``count`` ranges of ``column``. Bounds only set split points; outer ranges are unbounded."""

    column: str
    lower: int
    upper: int
    count: int = DEFAULT_RANGE_COUNT

    def __post_init__(self) -> None:
        if self.lower > self.upper or self.count < 1:
            raise ValueError(
                "Ranges need a lower bound up to the upper one and a positive count"
            )

    def conditions(self) -> list[Column]:
        """Return one predicate per range. Every row matches exactly one; nulls match the first."""
        span = self.upper - self.lower
        boundaries = sorted(
            {self.lower + span * n // self.count for n in range(1, self.count)}
        )
        if not boundaries:
            return [lit(True)]
        value = col(quoted(self.column))
        inner_ranges = [
            (value >= start) & (value < end) for start, end in pairwise(boundaries)
        ]
        return [
            value.isNull() | (value < boundaries[0]),
            *inner_ranges,
            value >= boundaries[-1],
        ]


@dataclass(frozen=True)
class RangeBoundaries:
    """Explicit range partitioning of ``column``.

    There is one range for nulls, one per inclusive upper bound in ``ends``, and one above the last.
    """

    column: str
    ends: Sequence[int]

    def predicates(self, column: str) -> list[str]:
        """Return one SQL predicate per range. Any row, even if added later, matches exactly one."""
        lower_clauses = [
            f"{column} IS NOT NULL",
            *(f"{column} > {end:d}" for end in self.ends),
        ]
        upper_clauses = [*(f" AND {column} <= {end:d}" for end in self.ends), ""]
        return [
            f"{column} IS NULL",
            *(lower + upper for lower, upper in zip(lower_clauses, upper_clauses)),
        ]

    def conditions(self) -> list[Column]:
        return [expr(predicate) for predicate in self.predicates(quoted(self.column))]

    def range_number(self) -> Column:
        """Return each row's range index: 0 for nulls, otherwise ascending from 1."""
        column = quoted(self.column)
        return when(isnull(column), 0).otherwise(
            expr(_bucket_index_sql(column, self.ends)) + 1
        )


class HistogramBucket(NamedTuple):
    """The observed minimum, maximum and row count for one range of a column."""

    least: int
    greatest: int
    rows: int


class Database(Protocol):
    def read(
        self, table: str, ranges: Ranges | RangeBoundaries | None = None
    ) -> DataFrame:
        """Read the full table, in a single scan or one scan per range."""

    def histogram(
        self, table: str, boundaries: RangeBoundaries
    ) -> list[HistogramBucket]:
        """Return the non-empty buckets in order, with aggregation pushed down to the source."""


@dataclass(frozen=True)
class BalancedRanges:
    """Up to ``count`` ranges of an integer ``column`` with similar row counts, even under skew."""

    column: str
    count: int = DEFAULT_RANGE_COUNT

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError("Ranges need a positive count")

    def find(self, database: Database, table: str) -> RangeBoundaries:
        """Refine a histogram around the quantiles and place a boundary after each quantile bucket.

        Buckets are split until they are small enough or hold a single value. Each pass runs one
        aggregate query and narrows buckets 16-fold, so even 64-bit values take at most 17 passes.
        """
        buckets = database.histogram(table, RangeBoundaries(self.column, []))
        total = sum(bucket.rows for bucket in buckets)
        while True:
            quantile_buckets, rows_seen = [], 0
            for bucket in buckets:
                rows_before = rows_seen
                rows_seen = rows_seen + bucket.rows
                if rows_before * self.count // total < min(
                    rows_seen * self.count // total, self.count - 1
                ):
                    quantile_buckets.append(bucket)
            oversized_buckets = [
                bucket
                for bucket in quantile_buckets
                if bucket.least < bucket.greatest
                and bucket.rows * self.count > IMBALANCE_TOLERANCE * total
            ]
            if not oversized_buckets:
                return RangeBoundaries(
                    self.column,
                    [
                        bucket.greatest
                        for bucket in quantile_buckets
                        if bucket != buckets[-1]
                    ],
                )
            upper_bounds = {bucket.greatest for bucket in quantile_buckets}
            upper_bounds |= {
                previous.greatest
                for previous, bucket in pairwise(buckets)
                if bucket in quantile_buckets
            }
            for low, high, _ in oversized_buckets:
                steps = range(_BUCKETS_PER_SPLIT)
                upper_bounds |= {
                    low + (high - low) * n // _BUCKETS_PER_SPLIT for n in steps
                }
            buckets = database.histogram(
                table, RangeBoundaries(self.column, sorted(upper_bounds))
            )


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC source. The driver JAR must be on Spark's classpath.

    ``properties`` are passed to the connection unchanged. Put credentials there, not in the URL.
    MySQL requires ``useCursorFetch=true`` to stream results.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    fetch_size: int = 10_000

    def read(
        self, table: str, ranges: Ranges | RangeBoundaries | None = None
    ) -> DataFrame:
        properties = {"fetchsize": str(self.fetch_size), **self.properties}
        if ranges is None:
            return self.spark.read.jdbc(self.url, table, properties=properties)
        if isinstance(ranges, RangeBoundaries):
            predicates = ranges.predicates(self._identifier(ranges.column))
            return self.spark.read.jdbc(
                self.url, table, predicates=predicates, properties=properties
            )
        return self.spark.read.jdbc(
            self.url,
            table,
            column=ranges.column,
            lowerBound=ranges.lower,
            upperBound=ranges.upper,
            numPartitions=ranges.count,
            properties=properties,
        )

    def histogram(
        self, table: str, boundaries: RangeBoundaries
    ) -> list[HistogramBucket]:
        query = _histogram_sql(
            table, self._identifier(boundaries.column), boundaries.ends
        )
        return _collect_buckets(self.read(f"({query}) histogram"))

    def _identifier(self, column: str) -> str:
        """Quote a column name using the JVM's JDBC dialect, which PySpark does not expose."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)


@dataclass(frozen=True)
class ExportedDatabase:
    """A ``Database`` backed by a Parquet export. Each range is a scan with predicate pushdown."""

    export: ParquetExport

    def read(
        self, table: str, ranges: Ranges | RangeBoundaries | None = None
    ) -> DataFrame:
        df = self.export[table]
        if ranges is None:
            return df
        return reduce(DataFrame.union, map(df.where, ranges.conditions()))

    def histogram(
        self, table: str, boundaries: RangeBoundaries
    ) -> list[HistogramBucket]:
        value = col(quoted(boundaries.column))
        buckets = (
            self.export[table]
            .filter(value.isNotNull())
            .groupBy(boundaries.range_number().alias("n"))
        )
        return _collect_buckets(
            buckets.agg(F.min(value), F.max(value), F.count("*")).drop("n")
        )


def _histogram_sql(table: str, column: str, upper_bounds: Sequence[int]) -> str:
    subquery = f"SELECT {column} AS v, {_bucket_index_sql(column, upper_bounds)} AS n FROM {table}"
    return (
        "SELECT MIN(v) AS low_v, MAX(v) AS high_v, COUNT(*) AS row_count "
        f"FROM ({subquery} WHERE {column} IS NOT NULL) placed GROUP BY n"
    )


def _bucket_index_sql(column: str, upper_bounds: Sequence[int], offset: int = 0) -> str:
    """Build a binary-search SQL expression counting the sorted ``upper_bounds`` below a value."""
    if not upper_bounds:
        return str(offset)
    middle = len(upper_bounds) // 2
    lower = _bucket_index_sql(column, upper_bounds[:middle], offset)
    upper = _bucket_index_sql(column, upper_bounds[middle + 1 :], offset + middle + 1)
    return (
        f"CASE WHEN {column} <= {upper_bounds[middle]:d} THEN {lower} ELSE {upper} END"
    )


def _collect_buckets(histogram: DataFrame) -> list[HistogramBucket]:
    rows = histogram.collect()
    if any(value != int(value) for row in rows for value in row):
        raise ValueError("Balanced ranges need a column of whole numbers")
    return sorted(HistogramBucket(*map(int, row)) for row in rows)
