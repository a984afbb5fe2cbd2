"""Strict JSON parsing and navigation on Spark's VARIANT type, without Python UDFs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    map_keys,
    octet_length,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    repeat,
    rtrim,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# Spark's parser stops after the first value, so it reads ``503 Service Unavailable`` as a number.
# The input is therefore wrapped in an array, followed by this sentinel. It is strict JSON if and
# only if the sentinel is parsed as the second element.
_END_SENTINEL = "end-of-text-5f0c9b1e"

# The first character of every JSON type except number.
_JSON_TYPES_BY_PREFIX = {
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "{": "object",
    '"': "string",
}
_EMPTY_SCALARS = ("null", "false", "0", "0.0", "-0.0", '""')

# Input smaller than this cannot reach the 128 MB size limit of a VARIANT.
LONG_TEXT_BYTES = 16_000_000
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

# Spark parses a number as a double if it has an exponent or exceeds the maximum decimal precision.
# Such numbers are rewritten before parsing. The first pattern lets nearly all inputs skip the
# rewrite, and the second tokenizes the input into those numbers and the text between them.
_DECIMAL_DIGITS = 38
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+-?(?:[0-9.]++[eE]|[0-9.]{38})"
_TOKEN = (
    r'(?s)(?:"(?:[^"\\]++|\\.)*+"|[^-"0-9]++|[-0-9][.0-9]{0,36}+(?![.0-9eE]))++'
    r"|[-0-9][-+.0-9eE]*+|."
)
_EXPONENT = r"[:,\[]\s*+-?[0-9.]++[eE][-+]?0*+([0-9]{1,8})(?![0-9])"
_NUMBER = r"\A(-?)(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([-+]?[0-9]++))?\z"
# Numbers with a larger exponent keep their value and original notation, so that a few bytes in a
# response cannot expand into gigabytes of zeros.
MAX_EXPONENT = LONG_TEXT_BYTES
# A number that does not fit a decimal is stored in the VARIANT as a string with this prefix.
_NUMBER_MASK = "number-5f0c9b1e:"
_MASKED_NUMBER_PATTERN = f'^{_NUMBER_MASK}|"{_NUMBER_MASK}([^"]*)"'


@dataclass(frozen=True, eq=False)
class Json:
    """A path into a parsed JSON column. Indexing selects a nested field, case-sensitively."""

    variant: Column
    root: str = "$"
    steps: tuple[str | int, ...] = ()

    @classmethod
    def parsed(cls, column: str) -> Json:
        """Return the root of the document that :func:`with_parsed_json` stored in ``column``."""
        return cls(col(column), "$[0]")

    def __getitem__(self, step: str | int) -> Json:
        return Json(self.variant, self.root, (*self.steps, step))

    def cast(self, data_type: str) -> Column:
        """Cast the value to a Spark type, returning null if it is missing or incompatible.

        Strings nested in a struct or map must still be passed through :func:`unmask_numbers`.
        """
        segments = (
            f"[{step}]" if isinstance(step, int) else f'["{step}"]'
            for step in self.steps
        )
        value = try_variant_get(self.variant, self.root + "".join(segments), data_type)
        return unmask_numbers(value) if data_type == "string" else value

    @property
    def source(self) -> Column:
        """The value as compact JSON, quotes included; null only if it is missing."""
        return to_json(self.cast("variant"))

    @property
    def length(self) -> Column:
        """The number of elements in an array; null for other types."""
        return array_size(self.cast("array<struct<>>"))

    @property
    def is_object(self) -> Column:
        return self.cast("struct<>").isNotNull()

    @property
    def keys(self) -> Column:
        """The keys of an object, including those with null values; null for other types."""
        return map_keys(self.cast("map<string,struct<>>"))

    @property
    def exists(self) -> Column:
        """Whether the value is present, even as JSON null. Arrays are checked without copying."""
        return self.length.isNotNull() | self.cast("variant").isNotNull()

    @property
    def is_empty(self) -> Column:
        """Whether the value is null, false, 0 or an empty string/array/object; null if missing."""
        return coalesce(
            self.length == 0,
            array_size(self.keys) == 0,
            self.source.isin(*_EMPTY_SCALARS),
        )

    @property
    def opening(self) -> Column:
        """The first character of :attr:`source`, used as input to :func:`infer_json_type`."""
        return substring(self.source, 1, 1)

    @property
    def boolean(self) -> Column:
        """The value if it is a JSON boolean; null otherwise, including for ``"true"`` and 1."""
        return regexp_substr(self.source, lit(r"\A(true|false)\z")).cast("boolean")

    def list_objects(self, data_type: str) -> Column:
        """Cast an array's objects to a struct, map or variant type, skipping other elements."""
        return _filter_objects(self.cast(f"array<{data_type}>"), data_type)

    def objects(self, data_type: str) -> Column:
        """Return an array's objects, a single object wrapped in an array, or an empty array."""
        singleton_array = _filter_objects(array(self.cast(data_type)), data_type)
        return coalesce(self.list_objects(data_type), singleton_array)


def infer_json_type(first_char: Column) -> Column:
    """Infer a value's JSON type from its first character, returning null if it is missing.

    The type is ``array``, ``boolean``, ``null``, ``number``, ``object`` or ``string``.
    """
    type_map = create_map(
        *[lit(part) for pair in _JSON_TYPES_BY_PREFIX.items() for part in pair]
    )
    return coalesce(type_map[first_char], when(first_char.isNotNull(), "number"))


def with_parsed_json(
    df: DataFrame, text: Column, output_col: str, *, plain_numbers: bool = False
) -> DataFrame:
    """Parse ``text`` into ``output_col`` for :meth:`Json.parsed`; null unless it is strict JSON.

    With ``plain_numbers``, ``1e3`` is later extracted as the string ``1000``, and no number loses
    precision. This costs an extra scan of the input, so it is only worthwhile for callers that
    extract numbers as strings.

    The column is also null if the input exceeds the VARIANT size limit; see :func:`read_long_json`.
    """
    wrapped = concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))
    wrapped = normalize_json_numbers(wrapped) if plain_numbers else wrapped
    # The faster parser fails on very long strings and numbers, so it needs a fallback.
    variant = coalesce(try_parse_json(wrapped), read_long_json(wrapped, "variant"))
    # Catalyst inlines a projected expression into every filter on it, but never a generator.
    # Exploding a one-element array therefore parses each row once, regardless of later filters.
    parsed_df = df.withColumn(output_col, explode(array(variant)))
    is_strict = try_variant_get(output_col, "$[1]", "string") == _END_SENTINEL
    return parsed_df.withColumn(output_col, when(is_strict, col(output_col)))


def read_long_json(text: Column, data_type: str) -> Column:
    """Stream-parse JSON of any length into ``data_type``, without strict validation."""
    wrapped = concat(lit('{"value":'), text, lit("}"))
    return from_json(wrapped, f"struct<value: {data_type}>", _STRICT_JSON_OPTIONS)[
        "value"
    ]


def unmask_numbers(text: Column | str) -> Column:
    """Restore the numeric literals in ``text`` that :func:`normalize_json_numbers` masked."""
    if isinstance(text, Column):
        return regexp_replace(text, _MASKED_NUMBER_PATTERN, "$1")
    # A column reference is cheap to evaluate twice, so a pre-check skips the regex for most values.
    unmask_sql = f"regexp_replace({text}, '{_MASKED_NUMBER_PATTERN}', '$1')"
    return expr(f"if(contains({text}, '{_NUMBER_MASK}'), {unmask_sql}, {text})")


def normalize_json_numbers(text: Column) -> Column:
    """Expand JSON numbers that Spark would round to fixed-point notation, or else mask them."""
    tokens = regexp_extract_all(text, lit(_TOKEN), 0)
    normalized = array_join(transform(tokens, _expand_exponent), "")
    return when(text.rlike(_LOSSY_NUMBER_PATTERN), normalized).otherwise(text)


def estimate_normalized_bytes(text: Column) -> Column:
    """Estimate a JSON string's size in bytes after exponent expansion, without expanding it."""
    exponents = regexp_extract_all(text, lit(_EXPONENT), 1)
    raw_size = octet_length(text).cast("long")
    return aggregate(
        exponents, raw_size, lambda acc, exponent: acc + exponent.cast("long")
    )


def _filter_objects(values: Column, data_type: str) -> Column:
    if data_type == "variant":
        return F.filter(values, lambda value: Json(value).is_object)
    # Casting to a struct or map has already turned all non-object elements into null.
    return array_compact(values)


def _expand_exponent(token: Column) -> Column:
    """Expand a number's exponent using string operations. Non-numeric tokens are unchanged."""
    sign, int_part, frac_part, exp_part = (
        regexp_extract(token, _NUMBER, n) for n in range(1, 5)
    )
    exponent = when(exp_part == "", 0).otherwise(exp_part.try_cast("int"))
    point_pos = F.length(int_part) + exponent
    digits = concat(int_part, frac_part)
    padded = concat(
        repeat(lit("0"), 1 - point_pos),
        digits,
        repeat(lit("0"), point_pos - F.length(digits)),
    )
    fixed_point = overlay(padded, lit("."), greatest(point_pos, lit(1)) + 1, 0)
    trimmed = regexp_replace(rtrim(fixed_point, lit("0")), r"\A0+(?=[0-9])|\.\z", "")
    normalized = regexp_replace(
        concat(sign, trimmed),
        rf"\A-?(?:[0-9]\.?+){{{_DECIMAL_DIGITS + 1}}}.*",
        f'"{_NUMBER_MASK}$0"',
    )
    return (
        when(~token.rlike(_NUMBER), token)
        .when(~digits.rlike("[1-9]"), "0")
        .when(exponent.between(-MAX_EXPONENT, MAX_EXPONENT), normalized)
        .otherwise(concat(lit(f'"{_NUMBER_MASK}'), token, lit('"')))
    )
