"""Fallback parsing for the rare valid JSON documents that exceed the limits of Spark's parser.

Each one is rewritten as a flat document that the parser accepts. Callers pass null for all other
rows, so ordinary documents never leave the JVM.
"""

import json
import re
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from feedlake.functions.json_grammar import EXPECT_VALUE, TRANSITIONS, TOKEN

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lengths that stay within the parser's limits even at four bytes per character.
_SAFE_KEY_CHARS = 12_500
_SAFE_STRING_CHARS = 5_000_000

# A placeholder per JSON type, keyed by the value's first character. Anything else is a number.
_TYPE_PLACEHOLDERS = {
    '"': '""',
    "[": "[]",
    "{": "{}",
    "t": "true",
    "f": "false",
    "n": "null",
}


def split(text: str) -> dict[str, str] | list[str] | None:
    """Split a valid object into members or a valid array into elements, as compact JSON strings."""
    stack, depth, token_type = [EXPECT_VALUE], 0, ""
    parts, tokens = [], []
    for match in re.finditer(TOKEN, text):
        token = match[1] or "?"
        token_type = "s" if token[0] == '"' else token if token in "[]{}:,?" else "n"
        if (
            not stack
            or (next_states := TRANSITIONS.get(stack.pop() + token_type)) is None
        ):
            return None
        stack.extend(reversed(next_states))
        depth -= token_type in "]}"
        if depth > 1 or (depth == 1 and token_type not in ":,"):
            tokens.append(token)
        elif tokens:
            parts.append("".join(tokens))
            tokens.clear()
        depth += token_type in "[{"
    if stack or token_type not in "]}":
        return None
    if token_type == "]":
        return parts
    keys = (json.loads(key).encode(errors="replace").decode() for key in parts[::2])
    return dict(zip(keys, parts[1::2], strict=True))


def _project_json_text(text: str, data_type: DataType, marker: str) -> str:
    parts = split(text)
    if isinstance(data_type, StructType):
        if not isinstance(parts, dict):
            return "null"
        members = (
            f"{json.dumps(field.name)}:{_project_json_text(parts[field.name], field.dataType, marker)}"
            for field in data_type
            if field.name in parts
        )
        return "{" + ",".join(members) + "}"
    if isinstance(data_type, ArrayType):
        if not isinstance(parts, list):
            return "null"
        return (
            "["
            + ",".join(
                _project_json_text(part, data_type.elementType, marker)
                for part in parts
            )
            + "]"
        )
    if text == "null" or (text[0] == '"' and len(text) <= _SAFE_STRING_CHARS):
        return text
    keys = parts if isinstance(parts, dict) else ()
    chunks = [
        text[i : i + _SAFE_STRING_CHARS]
        for i in range(0, len(text), _SAFE_STRING_CHARS)
    ]
    return json.dumps(
        {key: 0 for key in keys if len(key) <= _SAFE_KEY_CHARS} | {marker: chunks}
    )


def _outline(text: str) -> dict | None:
    if not isinstance(members := split(text), dict):
        return None
    placeholders = ",".join(
        _TYPE_PLACEHOLDERS.get(value[0], "0") for value in members.values()
    )
    return {"names": list(members), "stand_ins": f"[{placeholders}]"}


def _apply_text_udf(
    text_col: Column, func: Callable[[str], object], return_ddl: str
) -> Column:
    return_type = DataType.fromDDL(return_ddl)

    def transform_batch(batch: pa.Array) -> pa.Array:
        if batch.null_count == len(batch):
            return pa.nulls(len(batch), to_arrow_type(return_type))
        results = [None if text is None else func(text) for text in batch.to_pylist()]
        return pa.array(results, to_arrow_type(return_type))

    return F.arrow_udf(transform_batch, return_type)(text_col)


def project_json(json_col: Column, schema: str, marker: str) -> Column:
    """Project each document onto `schema` as a JSON string, with `null` for mismatched values.

    Any leaf other than a short string or null is replaced by an object that holds the leaf's own
    short keys and, under `marker`, its JSON text split into an array of chunks.
    """
    data_type = DataType.fromDDL(schema)
    return _apply_text_udf(
        json_col, lambda text: _project_json_text(text, data_type, marker), "STRING"
    )


def summarize_members(json_col: Column) -> Column:
    """Return each object's keys (`names`) and a JSON array of type placeholders (`stand_ins`).

    The result is null for anything other than a valid object.
    """
    return _apply_text_udf(
        json_col, _outline, "STRUCT<names: ARRAY<STRING>, stand_ins: STRING>"
    )
