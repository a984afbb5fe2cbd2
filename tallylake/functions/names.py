"""Bronze column name normalization, for both Python strings and Spark columns."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower, translate

# Characters to replace in column names, and their corresponding replacements.
SOURCE_CHARS = " .-çãõáéíóú"
REPLACEMENT_CHARS = "___caoaeiou"

_TRANSLATION = str.maketrans(SOURCE_CHARS, REPLACEMENT_CHARS)


def normalize_name(field: str) -> str:
    """Normalize a source field name: ``Razão Social`` becomes ``razao_social``."""
    return field.lower().translate(_TRANSLATION)


def normal_name_of(field: Column | str) -> Column:
    """Normalize a column of field names using the same rules as :func:`normalize_name`."""
    return translate(lower(field), SOURCE_CHARS, REPLACEMENT_CHARS)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize all top-level column names, raising ``ValueError`` if any would collide."""
    names = [normalize_name(column) for column in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(f"Several columns would be named {', '.join(collisions)}")
    return df.toDF(*names)


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and symbols in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"
