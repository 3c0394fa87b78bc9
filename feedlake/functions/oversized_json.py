"""Extract top-level members from payloads that exceed the limits of Spark's JSON parser.

The parser rejects numbers over 1,000 digits, nesting over 1,000 levels, keys over 50,000
characters, strings over 20 million characters and values over 128 MiB, reporting each as invalid
JSON. Rejected input that is long enough to have hit a limit is therefore revalidated token by
token. This is implemented in SQL so that the silver view can reuse it.
"""

from collections.abc import Sequence

from feedlake.functions import json_grammar as grammar
from feedlake.functions.text import sql_string

_MIN_PARSER_LIMIT = 1000


def _string_list_sql(values: Sequence[str]) -> str:
    return ", ".join(map(sql_string, values))


def may_be_oversized_sql(text: str, parsed: str) -> str:
    """Return SQL that checks whether VARIANT `parsed` is null and `text` may exceed a parser limit."""
    return f"{parsed} IS NULL AND octet_length({text}) > {_MIN_PARSER_LIMIT}"


def _transition_sql(stack: str) -> str:
    """Return SQL for `stack` after consuming the lambda variable `token`, or null if it is invalid."""
    transitions = _string_list_sql(
        [part for entry in grammar.TRANSITIONS.items() for part in entry]
    )
    token_type = f"""translate(left(token, 1), '"-0123456789tf', 's{"n" * 13}')"""
    return f"try_element_at(map({transitions}), left({stack}, 1) || {token_type}) || substr({stack}, 2)"


def is_long_value_sql(text: str) -> str:
    """Return SQL that checks whether `text` is one JSON value long enough to hit a parser limit."""
    tokens = f"regexp_extract_all({text}, r'{grammar.TOKEN}')"
    final_stack = f"aggregate({tokens}, '{grammar.EXPECT_VALUE}', (rest, token) -> {_transition_sql('rest')})"
    return f"octet_length({text}) > {_MIN_PARSER_LIMIT} AND {final_stack} = ''"


def member_tokens_sql(text: str, parsed: str, keys: Sequence[str]) -> str:
    """Return SQL for an array with the first token of each key's value, or null for missing keys.

    The array itself is null unless `text` is a valid JSON object whose VARIANT, `parsed`, is null.
    """
    return f"""IF({may_be_oversized_sql(text, parsed)}, aggregate(
        regexp_extract_all({text}, r'{grammar.TOKEN}'),
        named_struct(
            'stack', '{grammar.EXPECT_OBJECT}',
            'name', '',
            'found', array_repeat(string(NULL), {len(keys)})
        ),
        (seen, token) -> named_struct(
            'stack',
            {_transition_sql("seen.stack")},
            'name',
            IF(seen.stack IN ({_string_list_sql(grammar.EXPECT_TOP_LEVEL_KEY)}),
                string(try_parse_json(token)), seen.name),
            'found',
            IF(seen.stack = '{grammar.EXPECT_TOP_LEVEL_VALUE}',
                zip_with(array({_string_list_sql(keys)}), seen.found,
                    (name, earlier) -> IF(name = seen.name, token, earlier)),
                seen.found)
        ),
        seen -> IF(seen.stack = '', seen.found, NULL)
    ), NULL)"""


def type_placeholder_sql(token: str) -> str:
    """Return SQL for a placeholder VARIANT with the JSON type of the value starting at `token`."""
    return f"""try_parse_json(CASE left({token}, 1)
        WHEN '"' THEN '""' WHEN '[' THEN '[]' WHEN '{{' THEN '{{}}'
        ELSE IF({token} NOT IN ('true', 'false', 'null'), '0', {token})
    END)"""


def scalar_text_sql(token: str) -> str:
    """Return SQL that decodes a string `token` and leaves any other token unchanged."""
    decoded = f"""coalesce(string(try_parse_json({token})), btrim({token}, '"'))"""
    return f"""IF(startswith({token}, '"'), {decoded}, {token})"""
