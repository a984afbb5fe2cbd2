"""Rules for validating JSON responses and locating their records.

The standard body is ``{"Success": true, "Data": [...], "Messages": []}``. An endpoint with another
response format needs its own rule, composed from the ones here or written as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import getitem, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, lit

from tallylake.functions.json_values import Json

# Standard envelope keys, then the keys that hold records in irregular responses, in priority order.
SUCCESS = "Success"
DATA = "Data"
MESSAGES = "Messages"
PAYLOAD_KEYS = (DATA, "Result")
WRAPPER_KEYS = ("Lista", "Items", "Registros")

# (condition, target) pairs; the first match applies. A target is a JSON location or nested choices.
type Choices = Sequence[tuple[Column, Json | Choices]]


@dataclass(frozen=True, eq=False)
class UnwrapRule:
    """A rule that validates a 2xx JSON response (``accepts``) and locates its records (``places``).

    Both functions receive the body and may reference the response's other columns. They may
    traverse objects by ``keys``, read scalar values, and test for objects, arrays or empty values.
    An array yields one record per object, an object yields one record, and other values yield none.
    """

    keys: Collection[str]
    accepts: Callable[[Json], Column]
    places: Callable[[Json], Choices]

    def chosen(self, body: Json, extract: Callable[[Json], Column]) -> Column:
        """Apply ``extract`` to the first matching record location; return null if none matches."""

        def first_match(choices: Choices) -> Column:
            case_expr = F
            for condition, target in choices:
                value = (
                    extract(target) if isinstance(target, Json) else first_match(target)
                )
                case_expr = case_expr.when(condition, value)
            return case_expr

        return first_match(self.places(body))

    def preferring(self, path: str) -> UnwrapRule:
        """Return a copy of this rule that prefers an array at ``path``, even an empty one."""

        def locate_records(body: Json) -> Choices:
            return [
                (_at(body, path).length.isNotNull(), _at(body, path)),
                *self.places(body),
            ]

        return replace(
            self, keys={*self.keys, *_split_path(path)}, places=locate_records
        )


def is_explicit_failure(body: Json) -> Column:
    """Check whether ``Success`` is JSON false; a missing key or the string ``"false"`` is not."""
    return body[SUCCESS].source.eqNullSafe("false")


def first_list_rule(*paths: str) -> UnwrapRule:
    """Build a rule that reads records from the first non-empty array among ``paths``.

    A response is accepted if it has an array at any of the paths and is not an explicit failure.
    Paths are ``/``-separated keys, and the empty path refers to the body itself.
    """
    if not paths:
        raise ValueError("A rule needs at least one path")

    def accepts(body: Json) -> Column:
        return ~is_explicit_failure(body) & reduce(
            or_, [_at(body, p).length.isNotNull() for p in paths]
        )

    return UnwrapRule(
        {SUCCESS, *(key for path in paths for key in _split_path(path))},
        accepts,
        lambda body: [(_at(body, path).length > 0, _at(body, path)) for path in paths],
    )


def per_endpoint_rule(rules: Mapping[str, UnwrapRule]) -> UnwrapRule:
    """Build a rule that dispatches on the ``endpoint`` column, defaulting to ``STANDARD``."""
    if not rules:
        return STANDARD

    def build_cases() -> list[tuple[Column, UnwrapRule]]:
        overrides = [
            (col("endpoint") == endpoint, rule) for endpoint, rule in rules.items()
        ]
        return [*overrides, (lit(True), STANDARD)]

    def accepts(body: Json) -> Column:
        return reduce(
            lambda acc, case: acc.when(case[0], case[1].accepts(body)), build_cases(), F
        )

    return UnwrapRule(
        {key for rule in (STANDARD, *rules.values()) for key in rule.keys},
        accepts,
        lambda body: [
            (condition, rule.places(body)) for condition, rule in build_cases()
        ],
    )


def _irregular_locations(body: Json) -> Choices:
    def locate_records(payload: Json) -> Choices:
        is_envelope = arrays_overlap(payload.keys, lit([*PAYLOAD_KEYS, *WRAPPER_KEYS]))
        wrapper_choices = [
            (payload[key].length > 0, payload[key]) for key in WRAPPER_KEYS
        ]
        return [*wrapper_choices, (~is_envelope.eqNullSafe(True), payload)]

    payloads = [*(body[key] for key in PAYLOAD_KEYS), body]
    return [(~payload.is_empty, locate_records(payload)) for payload in payloads]


def _split_path(path: str) -> list[str]:
    return path.split("/") if path else []


def _at(body: Json, path: str) -> Json:
    return reduce(getitem, _split_path(path), body)


# Accepts a *valid* response: an object that has ``Data`` and is not an explicit failure.
STANDARD = UnwrapRule(
    {SUCCESS, DATA},
    lambda body: ~is_explicit_failure(body) & body[DATA].exists,
    lambda body: [(lit(True), body[DATA])],
)
# Accepts any JSON. The payload is the first non-empty value under ``PAYLOAD_KEYS``, else the body.
# For an object payload, records come from the first non-empty array under ``WRAPPER_KEYS``.
# Otherwise the object itself is the record, unless it is just an empty envelope.
IRREGULAR = UnwrapRule(
    {*PAYLOAD_KEYS, *WRAPPER_KEYS}, lambda _: lit(True), _irregular_locations
)
