"""Build request plans as DataFrames so that planning scales beyond a single machine."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    when,
)

from tallylake.operators.tabulate import union_batches
from tallylake.plans.endpoints import FALLBACK_COMPANIES, INCREMENTAL_ENDPOINTS
from tallylake.plans.periods import DateRange
from tallylake.plans.slicing import Slicer, PeriodSlicer


def resolve_company_codes(
    companies: DataFrame | None,
    environments: DataFrame | None = None,
    fallback: Sequence[str] = FALLBACK_COMPANIES,
) -> DataFrame:
    """Return each environment's distinct company codes, or ``fallback`` if it has none.

    Environments are taken from both DataFrames. Pass ``None`` if the company table is missing.
    """
    sources = [
        *([companies.select("environment", "codigo")] if companies is not None else []),
        *([_with_null_code(environments)] if environments is not None else []),
    ]
    if not sources:
        raise ValueError("Company codes need a company table or a list of environments")
    combined = union_batches(sources)
    codes = (
        combined.dropna(subset="codigo")
        .distinct()
        .withColumn("is_fallback", lit(False))
    )
    code_counts = combined.groupBy("environment").agg(count("codigo").alias("codes"))
    fallback_codes = code_counts.filter(col("codes") == 0).select(
        "environment",
        explode(lit(list(fallback)).cast("array<string>")).alias("codigo"),
        lit(True).alias("is_fallback"),
    )
    return codes.unionByName(fallback_codes)


def plan_requests(
    companies: DataFrame, days: DateRange, slicers: Mapping[str, Slicer]
) -> DataFrame:
    """Plan all requests for ``slicers``, using companies from :func:`resolve_company_codes`."""
    # Repartition first: Spark sees a small input, but each company explodes into hundreds of rows.
    num_partitions = companies.sparkSession.sparkContext.defaultParallelism
    repartitioned = companies.select("environment", "codigo").repartition(
        num_partitions, "environment", "codigo"
    )
    # Group endpoints by slicer so that a shared slicer runs only once.
    endpoints_by_slicer = defaultdict(list)
    for endpoint, slicer in slicers.items():
        endpoints_by_slicer[id(slicer)].append(endpoint)
    plan = union_batches(
        slicers[endpoints[0]](repartitioned, days).withColumn(
            "endpoint", explode(lit(endpoints))
        )
        for endpoints in endpoints_by_slicer.values()
    )
    if "slice_key" not in plan.columns:
        return plan
    return plan.withColumn("slice_key", coalesce("slice_key", "parameter_key"))


def with_periods(
    slices: DataFrame, slicers: Mapping[str, PeriodSlicer] = INCREMENTAL_ENDPOINTS
) -> DataFrame:
    """Add ``codigo``, ``period_start`` and ``period_end``, parsed from each slice's key.

    Slices with a malformed key are dropped.
    """
    key = col("parameter_key")
    endpoint = col("endpoint")
    period = coalesce(
        *[
            when(endpoint == name, slicer.read_key(key))
            for name, slicer in slicers.items()
        ]
    )
    return slices.select("*", inline(array_compact(array(period))))


def filter_by_date_range(
    slices: DataFrame,
    days: DateRange,
    slicers: Mapping[str, PeriodSlicer] = INCREMENTAL_ENDPOINTS,
) -> DataFrame:
    """Keep slices whose key has either no period or a period that overlaps ``days``."""
    start = col("period_start")
    end = col("period_end")
    overlaps = start.isNull() | ((start <= days.end) & (end >= days.start))
    return with_periods(slices, slicers).filter(overlaps).select(*slices.columns)


def _with_null_code(environments: DataFrame) -> DataFrame:
    return environments.select("environment", lit(None).cast("string").alias("codigo"))
