"""Strict, lossless JSON parsing built on Spark's VARIANT type.

VARIANT distinguishes a missing member from a JSON null and a number from a numeric string, as the
quality rules require. This module works around two limitations: Spark ignores trailing content
after the first JSON value, and converts numbers with an exponent or over 38 digits to doubles.

Functions ending in `_sql` return SQL strings so that catalog views can reuse the same logic.
"""

import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import chain
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import json_parts, plain_json
from feedlake.functions.oversized_json import (
    is_long_value_sql,
    may_be_oversized_sql,
    member_tokens_sql,
)
from feedlake.session import configure

# Numbers are wrapped as {"<marker>": "<digits>"} to preserve their original text in the VARIANT.
# The marker is a Unicode noncharacter, which is reserved for this kind of internal use.
_NUMBER_MARKER = chr(0xFDD0)
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
_MARKED_NUMBER_PATTERN = r'\{"' + _NUMBER_MARKER + r'":"([-+.eE\d]++)"\}'

# Key that holds the text of a value from an oversized document. Randomized to avoid collisions.
_TEXT_MARKER = f"text_{uuid.uuid4().hex}"

_DECIMAL_DIGITS = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)"

# Maps non-numeric VARIANT types to JSON type names.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "list",
    "OBJECT": "object",
}


def _has_no_trailing_content_sql(text: str) -> str:
    """Return a SQL predicate that is true if nothing follows the first JSON value in `text`.

    An object whose only closing brace is its last character needs no further check. Other input is
    wrapped in an array with its hash appended, which lands at index 1 only for a single value.
    """
    is_flat_object = (
        f"startswith({text}, '{{') AND instr({text}, '}}') = length({text})"
    )
    wrapped = f"try_parse_json(concat('[', {text}, ',', CAST(xxhash64({text}) AS STRING), ']'))"
    return f"({is_flat_object}) OR try_variant_get({wrapped}, '$[1]', 'bigint') = xxhash64({text})"


def _mark_numbers_sql(text: str) -> str:
    return f"""regexp_replace({text}, r'{_NEXT_NUMBER_PATTERN}', '$1{{"{_NUMBER_MARKER}":"$2"}}')"""


def parse_sql(text: str, keep_numbers: bool = False) -> str:
    """Return SQL that parses `text` as a VARIANT, or null unless it is exactly one JSON value."""
    source = _mark_numbers_sql(text) if keep_numbers else text
    return f"CASE WHEN {_has_no_trailing_content_sql(text)} THEN try_parse_json({source}) END"


def raw_number_text_sql(text: str, key: str) -> str:
    """Return SQL that extracts the number at top-level `key` exactly as written in `text`."""
    marked = f"try_parse_json({_mark_numbers_sql(text)})"
    return f"try_variant_get({marked}, '$.{key}.{_NUMBER_MARKER}', 'string')"


def decimal_sql(text: str) -> str:
    """Return SQL that casts `text` to DECIMAL(38,9), or null if it is non-numeric or overflows.

    Numbers with an exponent are range-checked as doubles first, because `1e-999999999` would
    otherwise be fully expanded before rounding.
    """
    decimal_cast = f"try_cast({text} AS DECIMAL(38,9))"
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return rf"""CASE
        WHEN {text} RLIKE r'{_DECIMAL_DIGITS} *\z' THEN {decimal_cast}
        WHEN {text} RLIKE r'{_DECIMAL_DIGITS}[eE][+-]?\d++ *\z' THEN
            CASE WHEN {magnitude} < 1e-10 THEN 0 WHEN {magnitude} < 1e30 THEN {decimal_cast} END
    END"""


def with_json(
    df: DataFrame, json_col: str, output_col: str, keep_numbers: bool = False
) -> DataFrame:
    """Parse `json_col` into the VARIANT column `output_col`, which is null for invalid JSON.

    Parsing runs in a separate projection, so it happens once however many members are read later.
    Use `keep_numbers` when values will be serialized again with `json_text`. Numbers then
    round-trip exactly, but `json_type` does not apply to them.
    """
    configure(df.sparkSession)
    return df.withColumn(output_col, F.expr(parse_sql(json_col, keep_numbers)))


def _text_if_oversized(json_col: str, parsed_col: str) -> Column:
    return F.when(F.expr(may_be_oversized_sql(json_col, parsed_col)), F.col(json_col))


def with_json_struct(
    df: DataFrame, json_col: str, output_col: str, schema: str
) -> DataFrame:
    """Parse `json_col` with `schema` into `output_col`, which is null for non-objects.

    The leaves of `schema` are VARIANTs, to be read with `json_text`, `plain_text` or
    `string_value`. Any nesting depth and token length is supported.
    """
    fallback_json = json_parts.project_json(
        _text_if_oversized(json_col, "_parsed"), schema, _TEXT_MARKER
    )
    document = F.try_variant_get(
        F.coalesce("_parsed", F.try_parse_json(fallback_json)), "$", schema
    )
    parsed_df = with_json(df, json_col, "_parsed", keep_numbers=True)
    return parsed_df.withColumn(
        output_col, F.when(starts_with_json_object(json_col), document)
    ).drop("_parsed")


def with_members(
    df: DataFrame, json_col: str, parsed_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, a map of the top-level members of `json_col`, or null for non-objects.

    `parsed_col` holds the parsed VARIANT. The map values are intended for `json_type`; for
    oversized objects they are placeholders of the same type.
    """
    placeholders = F.try_variant_get(
        F.try_parse_json("_outline.stand_ins"), "$", "array<variant>"
    )
    members = F.coalesce(
        F.try_variant_get(parsed_col, "$", "map<string, variant>"),
        F.map_from_arrays("_outline.names", placeholders),
    )
    summary_df = df.withColumn(
        "_outline",
        json_parts.summarize_members(_text_if_oversized(json_col, parsed_col)),
    )
    return summary_df.withColumn(output_col, members).drop("_outline")


def starts_with_json_object(json_col: str) -> Column:
    """Check whether `json_col` starts with an opening brace, ignoring leading whitespace."""
    return F.expr(rf"trim(LEADING ' \t\r\n' FROM {json_col})").startswith("{")


def is_object(json_col: str, parsed_col: str) -> Column:
    """Check whether `json_col`, whose parsed VARIANT is in `parsed_col`, holds a JSON object."""
    return F.col(parsed_col).isNotNull() & starts_with_json_object(json_col)


def member(value: Column | str, key: str, as_type: str = "variant") -> Column:
    """Extract a top-level member. As a VARIANT, it is SQL NULL only if missing, not if JSON null."""
    if '"' in key and "'" in key:
        raise ValueError(f"a member name cannot hold both kinds of quote: {key!r}")
    path = f"$['{key}']" if '"' in key else f'$["{key}"]'
    return F.try_variant_get(value, path, as_type)


def with_member_check(
    df: DataFrame, json_col: str, required_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Add the `is_object` and `has_members` flags for the JSON in `json_col`.

    The object must contain at least one key from each group in `required_keys`. A JSON null counts
    as present. Documents of any size and depth are supported.
    """
    is_plain = F.col("_plain")
    keys = list(chain(*required_keys))

    def has_key(key: str) -> Column:
        found_by_parser = (
            member("_parsed", key).isNotNull()
            | F.get("_long", keys.index(key)).isNotNull()
        )
        return F.when(is_plain, plain_json.has_member(json_col, key)).otherwise(
            found_by_parser
        )

    classified_df = df.withColumn("_plain", plain_json.is_plain(json_col, keys))
    classified_df = classified_df.withColumn(
        "_odd_text", F.when(~is_plain, F.col(json_col))
    )
    key_checks = [
        reduce(or_, map(has_key, alternatives)) for alternatives in required_keys
    ]
    return (
        with_json(classified_df, "_odd_text", "_parsed")
        .withColumn("_long", F.expr(member_tokens_sql("_odd_text", "_parsed", keys)))
        .select(
            *df.columns,
            (
                is_plain | is_object(json_col, "_parsed") | F.col("_long").isNotNull()
            ).alias("is_object"),
            reduce(and_, key_checks, F.lit(True)).alias("has_members"),
        )
    )


def json_type(value: Column | str) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'list' or 'object' for a non-missing value."""
    type_names = F.create_map(
        *[F.lit(name) for pair in _JSON_TYPES.items() for name in pair]
    )
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(type_names, variant_type), F.lit("number"))


def string_value(value: Column) -> Column:
    """Decode a JSON string, returning null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_text(value: Column) -> Column:
    """Serialize the value as compact JSON."""
    preserved_text = F.array_join(member(value, _TEXT_MARKER, "array<string>"), "")
    return F.coalesce(
        preserved_text, F.regexp_replace(F.to_json(value), _MARKED_NUMBER_PATTERN, "$1")
    )


def plain_text(value: Column) -> Column:
    """Decode strings, convert JSON null to SQL NULL, and serialize other values as JSON."""
    return F.when(
        ~F.is_variant_null(value), F.coalesce(string_value(value), json_text(value))
    )


def encode(value: Column | str) -> Column:
    """Encode a string, number or boolean as JSON. SQL NULL becomes `null`."""
    json_array = F.to_json(F.array(value))
    return F.btrim(json_array, F.lit("[]"))


def build_json_envelope(
    scalar_cols: Sequence[str], json_col: str, is_valid: bool = False
) -> Column:
    """Build a single-line JSON object from `scalar_cols` and the payload in `json_col`.

    Valid JSON is embedded verbatim except for line breaks, which can only be insignificant
    whitespace. Anything else is encoded as a JSON string. Pass `is_valid` to skip the check for
    payloads that are already validated.
    """
    payload = F.replace(
        F.replace(F.col(json_col), F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    if not is_valid:
        is_parseable = (
            plain_json.is_plain(json_col) | F.expr(parse_sql(json_col)).isNotNull()
        )
        payload = F.when(
            is_parseable | F.expr(is_long_value_sql(json_col)), payload
        ).otherwise(encode(json_col))
    scalars_json = F.to_json(F.struct(*scalar_cols), {"ignoreNullFields": "false"})
    scalar_members = F.btrim(scalars_json, F.lit("{}"))
    return F.concat(
        F.lit("{"), scalar_members, F.lit(f',"{json_col}":'), payload, F.lit("}")
    )
