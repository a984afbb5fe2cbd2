"""Parse Bronze strings into typed values. Invalid input becomes null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    substring,
    trim,
    try_to_date,
    upper,
    when,
)

# Placeholders that earlier loads wrote for missing values.
MISSING_MARKERS = ("", "None", "nan")

AMOUNT_PATTERN = r"\A-?[0-9]{1,13}(\.[0-9]{1,2})?\z"
DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(19|20)[0-9]{2}\z"
# 11 digits for an individual or 14 for a company, not all identical.
TAX_ID_PATTERN = r"\A(?!([0-9])\1*\z)([0-9]{11}|[0-9]{14})\z"

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
MAX_MESSAGE_LENGTH = 4000


def clean(text: Column | str) -> Column:
    """Trim surrounding spaces and replace missing-value markers with null."""
    trimmed = trim(text)
    return when(~trimmed.isin(*MISSING_MARKERS), trimmed)


def label(text: Column | str) -> Column:
    """Clean and uppercase a categorical value, such as a status or region."""
    return upper(clean(text))


def digits(text: Column | str) -> Column:
    """Extract the ASCII digits, keeping leading zeros. Return null if there are none."""
    return nullif(regexp_replace(text, "[^0-9]+", ""), lit(""))


def tax_id(text: Column | str) -> Column:
    """Return a tax ID's digits, or null for a placeholder. Check digits are not validated."""
    return regexp_substr(digits(text), lit(TAX_ID_PATTERN))


def amount(text: Column | str) -> Column:
    """Parse an exact amount with up to two decimals. ``1.234,56`` and ``1e+16`` become null."""
    return regexp_substr(trim(text), lit(AMOUNT_PATTERN)).cast(AMOUNT_TYPE)


def day(text: Column | str) -> Column:
    """Parse a day/month/year date. Return null if it is invalid or outside 1900-2099."""
    return try_to_date(regexp_substr(trim(text), lit(DATE_PATTERN)), "d/M/yyyy")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with ``''`` so that rows with missing values get a non-null grouping key."""
    return coalesce(text, lit(""))


def truncate_message(text: Column | str) -> Column:
    """Truncate a message to the maximum length stored in the logs."""
    return substring(text, 1, MAX_MESSAGE_LENGTH)


def total(amounts: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are no non-null values."""
    return coalesce(F.sum(amounts), lit(0)).cast(TOTAL_TYPE)
