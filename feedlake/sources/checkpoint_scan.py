"""Streaming parser for a checkpoint document of any size, whitespace and key order."""

import json
import re
import sys
from collections.abc import Iterable, Iterator

from pyspark import cloudpickle

from feedlake.functions.json_grammar import (
    EXPECT_OBJECT,
    EXPECT_TOP_LEVEL_KEY,
    EXPECT_TOP_LEVEL_VALUE,
    NON_STRING_SCALAR,
    WHITESPACE,
    TRANSITIONS,
    STRING,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A document yields batches of `ids`, each starting at `offset`, followed by one summary row.
SCAN_SCHEMA = "list_no INT, offset BIGINT, ids ARRAY<STRING>, file_ok BOOLEAN, saved_cursor STRING"

# Match a number only when a delimiter follows, since it may continue in the next chunk.
_TOKEN = re.compile(
    rf"{WHITESPACE}(?:(?P<s>{STRING})|(?P<n>{NON_STRING_SCALAR})(?=[ \t\r\n,\]}}])|([\[\]{{}}:,]))"
)
_LISTED_STRINGS = re.compile(
    rf"{WHITESPACE}(?P<s>{STRING}(?:{WHITESPACE},{WHITESPACE}{STRING}){{,9999}}+)"
)
_TOP_LEVEL_LIST_STATES = ("LM", "VEM")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _tokenize(chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Yield `(state, token)` pairs, where `state` is the top of the parser stack before the token.

    Consecutive strings in a top-level field's array are batched into one token. Raises ValueError
    on malformed input.
    """
    stack, buffer = [EXPECT_OBJECT], ""
    for chunk in chunks:
        buffer, pos = buffer + chunk, 0
        while True:
            state = "".join(stack[:-5:-1])
            strings_match = state in _TOP_LEVEL_LIST_STATES and _LISTED_STRINGS.match(
                buffer, pos
            )
            if not (match := strings_match or _TOKEN.match(buffer, pos)):
                break
            token, pos = match[match.lastindex], match.end()
            if (
                transition := TRANSITIONS.get(state[:1] + (match.lastgroup or token))
            ) is None:
                raise ValueError("a token is out of place")
            stack[-1:] = reversed(transition)
            yield state, token
        buffer = buffer[pos:].lstrip(" \t\r\n")
        if buffer[:1] not in '"-0123456789tfn' or "\n" in buffer:
            raise ValueError("no token begins like this")
    if stack or buffer:
        raise ValueError("the text is not one whole object")


def _decode_strings(token: str) -> list[str]:
    values = json.loads(f"[{token}]")
    return (
        [_LONE_SURROGATE.sub("?", value) for value in values]
        if "\\u" in token
        else values
    )


def scan_checkpoint(chunks: Iterable[str]) -> Iterator[tuple]:
    """Parse a checkpoint document incrementally and yield `SCAN_SCHEMA` rows.

    The last value of a duplicate key wins, so `list_no` identifies which occurrence of
    `processed_ids` a row belongs to.
    """
    key, cursor, list_no, id_count = None, "", 0, 0
    try:
        for state, token in _tokenize(chunks):
            is_string = token.startswith('"')
            if state in EXPECT_TOP_LEVEL_KEY and is_string:
                (key,) = _decode_strings(token)
            elif state == EXPECT_TOP_LEVEL_VALUE and key == "cursor":
                (cursor,) = _decode_strings(token) if is_string else [""]
            elif state == EXPECT_TOP_LEVEL_VALUE and key == "processed_ids":
                list_no, id_count = list_no + 1, 0
            elif (
                state in _TOP_LEVEL_LIST_STATES and key == "processed_ids" and is_string
            ):
                ids = _decode_strings(token)
                yield list_no, id_count, ids, None, None
                id_count += len(ids)
    except ValueError:
        yield None, None, None, False, None
    else:
        yield list_no, id_count, None, True, cursor
