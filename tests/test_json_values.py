"""Test JSON functions against Python's strict parser on thousands of random and corrupted payloads."""

import json
import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from feedlake.functions import json_parts, json_values
from feedlake.layers.silver import with_value
from feedlake.session import create_local_df

INVALID = object()
KEYS = ['"value"'] * 3 + [
    '"Value"',
    '"\\u0076alue"',
    '"value "',
    '"a"',
    '""',
    '"é"',
    '"amount"',
]
NUMBERS = [
    "0",
    "-0",
    "12.50",
    "-3",
    "1e2",
    "1.5E-3",
    "1e29",
    "1e400",
    "0e99",
    "0.0000000005",
]
NUMBERS += [
    "9" * 29 + ".4",
    "1.2345678901234567890123e10",
    "0.000000000" + "4" + "9" * 40,
]
OTHER_SCALARS = [
    "null",
    "true",
    '""',
    '"1,200.50"',
    '"NaN"',
    '" 7.25 "',
    '"\\t7"',
    '"+.5"',
    '"5."',
    '"٣"',
]
OTHER_SCALARS += [
    '"5}"',
    '"}"',
    '"\\"value\\":3"',
    '"a\\\\"',
    '"1d"',
    '"1e-999999999"',
    '"1e2147483647"',
]


def random_value(rng: random.Random, depth: int) -> str:
    kind = rng.random()
    if depth and kind < 0.1:
        return random_object(rng, depth - 1)
    if depth and kind < 0.2:
        return f"[{', '.join(random_value(rng, depth - 1) for _ in range(rng.randrange(3)))}]"
    if kind < 0.7:
        return rng.choice(["{}", "{}", '"{}"']).format(rng.choice(NUMBERS))
    return rng.choice(OTHER_SCALARS)


def random_object(rng: random.Random, depth: int) -> str:
    colon, comma = rng.choice([(":", ","), (": ", ", "), (":", ", "), (" :\n", " ,\t")])
    keys = rng.choices(KEYS, k=rng.randrange(4))
    pairs = [key + colon + random_value(rng, depth) for key in keys]
    return "{" + comma.join(pairs) + "}"


def corrupt_text(rng: random.Random, text: str) -> str:
    position = rng.choice([0, len(text), len(text) - 1, rng.randrange(len(text))])
    noise = rng.choice([*"{}[],:\"'\\ \n0-.e", "", "NaN", "\x01", ",1]", "{}"])
    return text[:position] + noise + text[position + rng.randrange(2) :]


def parse_strict_json(text: str) -> object:
    def reject_constant(name):
        raise ValueError(name)

    parse_number = Context(prec=200, traps=[]).create_decimal
    try:
        return json.loads(
            text,
            parse_float=parse_number,
            parse_int=parse_number,
            parse_constant=reject_constant,
        )
    except ValueError:
        return INVALID


def to_expected_decimal(value: object) -> Decimal | None:
    numeric_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    if isinstance(value, str) and re.fullmatch(numeric_pattern, value, re.ASCII):
        value = Decimal(value)
    if not isinstance(value, Decimal) or value.copy_abs() >= 10**29:
        return None
    return value.quantize(Decimal("1e-9"), ROUND_HALF_UP, Context(prec=38))


@pytest.fixture(scope="module")
def payloads(spark):
    rng = random.Random(7)
    texts = [random_object(rng, 2) for _ in range(3000)]
    texts += [random_value(rng, 1) for _ in range(200)]
    texts += [corrupt_text(rng, text) for text in texts]
    return create_local_df(spark, zip(texts), "payload STRING").repartition(4)


def test_objects_and_their_members_are_recognized(payloads):
    required = [["value", "amount"], ["a"]]
    for text, is_object, has_members in json_values.with_member_check(
        payloads, "payload", required
    ).collect():
        parsed = parse_strict_json(text)
        assert is_object == isinstance(parsed, dict), text
        assert has_members == (
            is_object and all(parsed.keys() & names for names in required)
        ), text


def test_the_value_is_exact(payloads):
    for row in with_value(payloads).drop("odd_value").collect():
        parsed = parse_strict_json(row.payload)
        members = parsed if isinstance(parsed, dict) else {}
        assert row.has_value == ("value" in members), row.payload
        assert row.event_value == to_expected_decimal(members.get("value")), row.payload


def test_json_round_trip_preserves_numbers(payloads):
    parsed_df = json_values.with_json(payloads, "payload", "parsed", keep_numbers=True)
    for text, serialized in parsed_df.select(
        "payload", json_values.json_text(F.col("parsed"))
    ).collect():
        assert parse_strict_json(text) == (
            INVALID if serialized is None else parse_strict_json(serialized)
        ), text


def test_any_text_can_be_nested_in_one_line(payloads):
    df = payloads.withColumn("copy", F.col("payload"))
    for (line,) in df.select(
        json_values.build_json_envelope(["copy"], "payload")
    ).collect():
        envelope = parse_strict_json(line)
        original = parse_strict_json(envelope["copy"])
        assert "\n" not in line
        assert envelope["payload"] == (
            envelope["copy"] if original is INVALID else original
        )


@pytest.mark.parametrize("name", ["a.b", "it's", 'say "x"', "é", ",", "a]?", ""])
def test_required_member_names_support_special_characters(spark, name):
    texts = [json.dumps({name: None}), json.dumps({"x": {name: 1}}), '{"a":"b",":":1}']
    df = create_local_df(spark, zip(texts), "payload STRING")
    checked_df = json_values.with_member_check(df, "payload", [[name]])
    assert [row.has_members for row in checked_df.collect()] == [True, False, False]


def test_large_payloads_are_parsed_without_truncation(spark):
    wide_object = {f"key {i}": [i, {"deep": "x"}][i % 2] for i in range(50_000)}
    texts = [
        json.dumps(members | {"value": 1.5})
        for members in (wide_object, {"note": '"\n' * 200_000})
    ]
    df = create_local_df(spark, zip(texts), "payload STRING").repartition(1)
    assert [row.event_value for row in with_value(df).collect()] == [Decimal("1.5")] * 2
    parsed_df = json_values.with_json(df, "payload", "parsed", keep_numbers=True)
    for text, serialized in parsed_df.select(
        "payload", json_values.json_text(F.col("parsed"))
    ).collect():
        assert json.loads(serialized) == json.loads(text)


def test_oversized_payload_parser_matches_strict_parser(payloads):
    prefix = F.lit('{"long": 0.' + "1" * 1000 + ",")
    oversized_df = payloads.select(
        F.concat(prefix, F.expr("substr(payload, 2)")).alias("payload")
    )
    test_objects_and_their_members_are_recognized(oversized_df)
    test_the_value_is_exact(oversized_df)
    test_any_text_can_be_nested_in_one_line(oversized_df)


def test_split_matches_strict_parser(payloads):
    for (text,) in payloads.dropna().collect():
        parsed, parts = parse_strict_json(text), json_parts.split(text)
        if isinstance(parsed, dict):
            assert {
                name: parse_strict_json(part) for name, part in parts.items()
            } == parsed, text
        elif isinstance(parsed, list):
            assert [parse_strict_json(part) for part in parts] == parsed, text
        else:
            assert parts is None, text
