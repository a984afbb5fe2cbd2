"""Predicates for filtering on precomputed lists of values."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def is_one_of(expression: str, values: Collection[int] | Collection[date]) -> Column:
    """Build an ``IN`` predicate that matches a SQL expression against many integers or dates.

    ``Column.isin`` makes several JVM calls per value; this makes one call for the whole list.
    """
    literals = [
        f"DATE '{value}'" if isinstance(value, date) else f"{value:d}"
        for value in values
    ]
    return (
        expr(f"{expression} IN ({', '.join(sorted(literals))})")
        if literals
        else lit(False)
    )
