"""Executor-side Python helpers for raw JSON records that may exceed the VARIANT size limit.

They produce the same strings and JSON types as :mod:`tallylake.functions.json_values` in the JVM.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from decimal import Decimal

from pyspark import cloudpickle

from tallylake.functions.json_values import MAX_EXPONENT

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_SEPARATORS = re.compile(r"[ \t\n\r,:]*")


def parse_strict_json(text: str, expected_placeholders: int = 0) -> object:
    """Parse strict JSON, replacing numbers with dummy ints or floats, or raise ``ValueError``.

    ``NaN`` is not valid JSON, so it can serve as a placeholder. The input must contain exactly
    ``expected_placeholders`` such constants.
    """
    constants: list[str] = []
    number_parsers = {"parse_int": _parse_int_placeholder, "parse_float": lambda _: 0.5}
    try:
        value = json.loads(text, parse_constant=constants.append, **number_parsers)
    except RecursionError as error:
        raise ValueError("The text is nested too deeply") from error
    if len(constants) != expected_placeholders:
        raise ValueError("NaN and Infinity are no JSON")
    return value


def members(text: str, start: int = 0) -> Iterator[tuple[str | None, int, int]]:
    """Yield the quoted key and value offsets of each member of the object or array at ``start``.

    The container must be valid JSON. The key is ``None`` for array elements.
    """
    decode = json.JSONDecoder(parse_int=len, parse_float=len).raw_decode
    pos = _JSON_SEPARATORS.match(text, start + 1).end()
    while text[pos] not in "]}":
        key = None
        if text[start] == "{":
            key = text[pos : decode(text, pos)[1]]
            pos = _JSON_SEPARATORS.match(text, pos + len(key)).end()
        end = decode(text, pos)[1]
        yield key, pos, end
        pos = _JSON_SEPARATORS.match(text, end).end()


def with_text_values(record: str) -> str:
    """Serialize each value of a JSON object as compact JSON, leaving strings and nulls as is."""
    # Parse numbers as bytes to preserve their literals; no other JSON type decodes to bytes.
    fields = json.loads(record, parse_int=str.encode, parse_float=str.encode)
    stringified = {
        key: v if isinstance(v, str | None) else _to_json(v)
        for key, v in fields.items()
    }
    return json.dumps(stringified)


def abridged(record: str) -> str:
    """Reduce a JSON object to a minimal sample with the same keys and types at every depth."""

    def to_schema_sample(value: object) -> object:
        if isinstance(value, dict):
            return {key: to_schema_sample(member) for key, member in value.items()}
        if isinstance(value, list):
            return list(
                {
                    repr(element): element for element in map(to_schema_sample, value)
                }.values()
            )
        return "" if isinstance(value, str) else value

    return json.dumps(to_schema_sample(parse_strict_json(record)))


def replace_lone_surrogates(text: str) -> str:
    """Replace each lone surrogate with ``?``, matching JVM behavior."""
    return text.encode(errors="replace").decode()


def _parse_int_placeholder(written: str) -> int | float:
    return 0 if len(written) <= 20 and -(2**63) <= int(written) < 2**63 else 0.5


def _to_json(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{_to_json(k)}:{_to_json(value[k])}" for k in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json, value)) + "]"
    if isinstance(value, bytes):
        return _normalize_number(value.decode())
    return json.dumps(value, ensure_ascii=False)


def _normalize_number(written: str) -> str:
    mantissa, _, exponent = written.lower().partition("e")
    if not mantissa.strip("-0."):
        return "0"
    if abs(float(exponent or 0)) > MAX_EXPONENT:
        return written
    fixed_point = format(Decimal(written), "f")
    return fixed_point.rstrip("0").rstrip(".") if "." in fixed_point else fixed_point
