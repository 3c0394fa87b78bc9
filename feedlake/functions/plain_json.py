"""Regex fast path that skips JSON parsing for simple payloads.

Building a VARIANT is the main cost of most jobs. Nearly all payloads are *plain*: objects at most
two levels deep, without escapes, exponents or unusual whitespace. A single regex validates them,
and members can then be found by substring search, at about half the total cost. A payload that is
not plain may still be valid, so callers fall back to the parser.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so matching is linear in the length of the text.
_STRING = r'"[^"\\\x00-\x1f]*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+"
_SCALAR = f"(?:{_STRING}|{_NUMBER}|true|false|null)"

# Characters that can follow a closing quote. A key starting with one could falsely match there.
_DELIMITERS_AFTER_STRING = (",", ":", "]", "}")


def _build_container_pattern(brackets: str, element: str) -> str:
    # Hex-escape the brackets because `explain("codegen")` fails on patterns with unbalanced ones.
    opening, closing = (rf"\x{ord(bracket):x}" for bracket in brackets)
    return f"{opening}(?:{element}(?:, ?+(?!{closing})|(?={closing})))*+{closing}"


def _format_key(key: str) -> str:
    return json.dumps(key, ensure_ascii=False) + ":"


def _build_object_pattern(keys: Sequence[str]) -> str:
    """Build a regex for a plain object in which `keys` may appear only at the top level."""
    nested_key = "".join(f"(?!{re.escape(_format_key(key))})" for key in keys) + _STRING
    nested_object = _build_container_pattern("{}", f"{nested_key}: ?+{_SCALAR}")
    nested_array = _build_container_pattern("[]", _SCALAR)
    return (
        r"\A"
        + _build_container_pattern(
            "{}", f"{_STRING}: ?+(?:{_SCALAR}|{nested_object}|{nested_array})"
        )
        + r"\z"
    )


def is_plain(json_col: str, keys: Sequence[str] = ()) -> Column:
    """Check whether `json_col` holds a plain object that `has_member` can safely search for `keys`."""
    if any(key.startswith(_DELIMITERS_AFTER_STRING) for key in keys):
        return F.lit(False)
    return F.coalesce(F.col(json_col).rlike(_build_object_pattern(keys)), F.lit(False))


def has_member(json_col: str, key: str) -> Column:
    """Check whether the plain object in `json_col` contains the top-level `key`."""
    return F.col(json_col).contains(_format_key(key))


def number_sql(text: str, key: str) -> str:
    """Return SQL that extracts the number or numeric string at the last `key`, or '' otherwise."""
    after_key = f"substring_index({text}, '{_format_key(key)}', -1)"
    digits = rf"""regexp_extract({after_key}, r'\A ?+("?+)({_NUMBER})\1[,}}]', 2)"""
    return f"IF({text} RLIKE r'{_build_object_pattern([key])}', {digits}, '')"
