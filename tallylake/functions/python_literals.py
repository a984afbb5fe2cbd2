"""Convert Python list and dict literals to JSON without evaluating them."""

from __future__ import annotations

import json
import re
import sys
import unicodedata

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE = " \t\n\r\f"
_TOKEN = re.compile(
    rf"""[{_SPACE}]*+(?:
        (?P<string>'(?:[^'\\\n\r\0]++|\\(?:\r\n|[^\0]))*+'|"(?:[^"\\\n\r\0]++|\\(?:\r\n|[^\0]))*+")
        |(?P<scalar>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|True|False|None)
        |(?P<mark>.))""",
    re.VERBOSE | re.DOTALL,
)
_ESCAPE = re.compile(
    r"\\(?:([0-7]{1,3})|(x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8})|N\{([^}]*)\}|(\r\n|.))",
    re.DOTALL,
)
# Python's single-character escape sequences, and the JSON equivalents of its constants.
_LETTER_ESCAPES = dict(zip("\\'\"abfnrtv", "\\'\"\a\b\f\n\r\t\v"))
_CONSTANTS = {"True": "true", "False": "false", "None": "null"}
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def literal_to_json(text: str) -> str | None:
    """Convert a list or dict literal to compact JSON, or return ``None`` if it cannot be parsed.

    Supports lists, dicts with unique string keys, unprefixed single- or double-quoted strings,
    JSON-style numbers, ``True``, ``False`` and ``None``, nested to any depth. Key order and number
    formatting are preserved.
    """
    output: list[str] = []
    # One entry per open container: its closing bracket and the keys seen so far.
    stack: list[tuple[str, set[str]]] = []
    expected = "container"
    for match in _TOKEN.finditer(text.rstrip(_SPACE)):
        kind = match.lastgroup
        token = match[match.lastgroup]
        closing_bracket, seen_keys = stack[-1] if stack else (None, None)
        if kind == "string" and (token := _to_json_string(token)) is None:
            return None
        if token == closing_bracket and (
            expected == "comma" or output[-1] in ("[", "{", ",")
        ):
            if output[-1] == ",":
                output.pop()
            stack.pop()
            expected = "comma" if stack else "end"
        elif token in _CLOSING_BRACKETS and expected in ("container", "value"):
            stack.append((_CLOSING_BRACKETS[token], set()))
            expected = "key" if token == "{" else "value"
        elif kind != "mark" and expected == "value":
            expected = "comma"
        elif kind == "string" and expected == "key" and token not in seen_keys:
            seen_keys.add(token)
            expected = "colon"
        elif (token, expected) in ((":", "colon"), (",", "comma")):
            expected = "key" if (token, closing_bracket) == (",", "}") else "value"
        else:
            return None
        output.append(_CONSTANTS.get(token, token))
    return "".join(output) if expected == "end" else None


def _to_json_string(token: str) -> str | None:
    try:
        content = _ESCAPE.sub(_decode_escape, token[1:-1])
    except (KeyError, ValueError, OverflowError):
        return None
    # Lone surrogates cannot be encoded as UTF-8, so they stay escaped.
    return (
        json.dumps(content, ensure_ascii=False)
        .encode(errors="backslashreplace")
        .decode()
    )


def _decode_escape(escape: re.Match) -> str:
    octal, hexadecimal, unicode_name, char = escape.groups()
    if octal or hexadecimal:
        return chr(int(octal, 8) if octal else int(hexadecimal[1:], 16))
    if unicode_name is not None:
        return unicodedata.lookup(unicode_name)
    if char in "xuUN":
        raise ValueError("The escape is cut short")
    return "" if char in ("\n", "\r", "\r\n") else _LETTER_ESCAPES.get(char, escape[0])
