"""Fixed-size approximate aggregates that merge before the shuffle and scale to any data volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, percentile_approx

# 2^14 registers give a standard error of about 0.8%.
SKETCH_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_sketch(column: Column | str) -> Column:
    """Build a HyperLogLog sketch of the non-null values, for ``hll_sketch_estimate`` or a union."""
    return hll_sketch_agg(column, SKETCH_BITS)


def quantiles(column: Column | str, probabilities: Sequence[float]) -> Column:
    """Return an array with the approximate quantile for each probability, without interpolation."""
    return percentile_approx(column, list(probabilities), QUANTILE_ACCURACY)
