"""Round-trip tests for the checkpoint JSON, JSON Lines and CSV file formats."""

import json
import random
from datetime import datetime
from itertools import batched

from feedlake.schemas import FEED
from feedlake.session import create_local_df, scoped_settings
from feedlake.sources import checkpoint_files, csv_files, quarantine_files
from feedlake.sources.checkpoint_files import CheckpointFolder, parse_checkpoints
from feedlake.sources.checkpoint_scan import scan_checkpoint
from tests.building import (
    list_files,
    read_json_lines,
    make_quarantine_df,
    refusal,
    collect_sorted_rows,
    collect_column_values,
)

# Synthetic strings that expose quoting, escaping and encoding bugs in writers.
EDGE_CASE_STRINGS = ["", " ", " a ", '"', "\\", ",\n", "\r\n", "\x00", "%0A", "%null"]
EDGE_CASE_STRINGS += ["#", "{", "]}", "😀", "ｚ"]


def make_cursors_df(spark, **cursors):
    return create_local_df(
        spark, cursors.items(), "pipeline_name STRING, saved_cursor STRING"
    )


def make_event_ids_df(spark, **ids):
    rows = [
        (feed, event_id) for feed, event_ids in ids.items() for event_id in event_ids
    ]
    return create_local_df(spark, rows, "pipeline_name STRING, event_id STRING")


def test_checkpoint_is_saved_as_single_json_file_regardless_of_size(
    spark, at_scale, location, tmp_path
):
    ids = sorted(EDGE_CASE_STRINGS + [f"id-{i}" for i in range(250_001)])
    folder = CheckpointFolder(location / "a %41 é")
    cursors_df = make_cursors_df(spark, **{"hot": '"p9"', "a/b": "", "empty": "p2"})
    folder.save(cursors_df, make_event_ids_df(spark, **{"hot": ids, "a/b": "ab"}))

    document = json.loads((tmp_path / "a %41 é" / "hot.json").read_bytes())
    assert document == {"cursor": '"p9"', "processed_ids": ids}
    assert len(list(tmp_path.glob("*/*.json"))) == 3 and not list_files(
        location, "_draft*"
    )
    assert collect_sorted_rows(folder.load().ids_in_order()) == [
        ("a/b", 1, "a", ""),
        ("a/b", 2, "b", ""),
        ("empty", 0, None, "p2"),
        *[("hot", pos, event_id, '"p9"') for pos, event_id in enumerate(ids, start=1)],
    ]


def test_single_line_checkpoints_over_128_mib_are_read_in_full(
    spark, location, tmp_path
):
    document = {"cursor": "p2", "processed_ids": [f"{i:0400}" for i in range(340_000)]}
    (tmp_path / "first.json").write_text(json.dumps(document))
    (tmp_path / "last.json").write_text(json.dumps(dict(reversed(document.items()))))
    assert (tmp_path / "last.json").stat().st_size > 128 << 20
    documents_df = spark.read.text(str(tmp_path / "last.json")).selectExpr(
        f"'row' {FEED}", "value body"
    )
    ids_df = (
        CheckpointFolder(location)
        .load()
        .known_ids.union(parse_checkpoints(documents_df).known_ids)
    )
    assert collect_column_values(ids_df.groupBy(FEED).count(), "count") == [340_000] * 3


def test_scanner_matches_json_parser_regardless_of_chunk_boundaries():
    rng = random.Random(3)
    values = [
        EDGE_CASE_STRINGS,
        [7, "a", None, "b", ["c"], {"d": "e"}, -1.5e-7],
        [],
        "p\n2",
        True,
        10,
        {},
    ]
    for _ in range(3000):
        keys = rng.choices(
            ['"cursor"', '"processed_ids"', '"processed\\u005fids"', '"x"'], k=3
        )
        indent = rng.choice([None, 1])
        members = [
            f"{key}:{json.dumps(rng.choice(values), indent=indent)}" for key in keys
        ]
        # Deliberately corrupt about half of the synthetic documents.
        text = f" {{{','.join(members)}}}"
        pos = rng.randrange(250)
        text = text[:pos] + rng.choice(["", "", "", *',:"]}0 \\']) + text[pos + 1 :]
        *batches, (list_no, count, _, is_valid, cursor) = scan_checkpoint(
            map("".join, batched(text, rng.choice([1, 7, 999])))
        )
        try:
            parsed = json.loads(text)
        except ValueError:
            assert not is_valid, text
            continue
        raw_ids, raw_cursor = parsed.get("processed_ids"), parsed.get("cursor")
        expected_ids = (
            [x for x in raw_ids if isinstance(x, str)]
            if isinstance(raw_ids, list)
            else []
        )
        assert (is_valid, count, cursor) == (
            True,
            len(expected_ids),
            raw_cursor if isinstance(raw_cursor, str) else "",
        )
        actual_ids = [
            event_id
            for batch in batches
            if batch[0] == list_no
            for event_id in batch[2]
        ]
        assert actual_ids == [
            event_id.encode(errors="replace").decode() for event_id in expected_ids
        ]


def test_typical_checkpoints_load_without_scanner(
    spark, location, tmp_path, monkeypatch
):
    monkeypatch.setattr(checkpoint_files, "scan_checkpoint", None)
    (tmp_path / "shop.json").write_text(
        '{"cursor": "p2", "processed_ids": ["b", 7, "a"]}'
    )
    ids_df = CheckpointFolder(location).load().ids_in_order()
    assert collect_sorted_rows(ids_df) == [
        ("shop", 1, "b", "p2"),
        ("shop", 2, "a", "p2"),
    ]


def test_in_memory_and_streaming_checkpoint_parsers_match(spark, monkeypatch):
    rng = random.Random(4)
    values = [
        EDGE_CASE_STRINGS,
        [7, "a", None, ["c"], {"d": "e"}, "\ud800"],
        [],
        '["p"]',
        None,
        10,
        {},
    ]
    values = [
        *map(json.dumps, values),
        "[" * 1100 + "]" * 1100,
        "9" * 1100,
        "1e999",
        "NaN",
    ]
    # Synthetic documents, some of them deliberately corrupted.
    texts = [None, "", "[]", "null", "{}", "{} {}", "{},1", "\ufeff{}"]
    for _ in range(1500):
        keys = rng.choices(
            ['"cursor"', '"processed_ids"', '"processed\\u005fids"', '"x"'], k=3
        )
        text = f" {{{','.join(f'{key}:{rng.choice(values)}' for key in keys)}}}"
        pos = rng.randrange(250)
        texts.append(
            text[:pos] + rng.choice([*[""] * 9, *',:"]}0 \\\t']) + text[pos + 1 :]
        )
    rows = [(str(i), text) for i, text in enumerate(texts)]
    documents_df = create_local_df(spark, rows, f"{FEED} STRING, body STRING")
    in_memory = parse_checkpoints(documents_df)
    monkeypatch.setattr(checkpoint_files, "_MAX_WHOLE_BYTES", -1)
    streamed = parse_checkpoints(documents_df)
    assert collect_sorted_rows(in_memory.heads) == collect_sorted_rows(streamed.heads)
    assert collect_sorted_rows(in_memory.ids_in_order()) == collect_sorted_rows(
        streamed.ids_in_order()
    )


def test_checkpoint_with_invalid_utf8_is_unreadable(location, tmp_path):
    # Synthetic checkpoint, deliberately corrupted with an invalid UTF-8 byte.
    (tmp_path / "shop.json").write_bytes(b'{"cursor": "\xff"}')
    assert collect_sorted_rows(CheckpointFolder(location).load().heads) == [
        ("shop", False, None, None)
    ]


def test_empty_checkpoint_file_is_unreadable_rather_than_missing(location, tmp_path):
    (tmp_path / "shop.json").touch()
    assert collect_sorted_rows(CheckpointFolder(location).load().heads) == [
        ("shop", False, None, None)
    ]


def test_save_overwrites_only_checkpoints_of_given_feeds(spark, location):
    folder = CheckpointFolder(location)
    folder.save(
        make_cursors_df(spark, a="p2", b="p2"), make_event_ids_df(spark, a="xy", b="x")
    )
    folder.save(make_cursors_df(spark, a="p3"), make_event_ids_df(spark, a="z", b="z"))
    assert collect_sorted_rows(folder.load().ids_in_order()) == [
        ("a", 1, "z", "p3"),
        ("b", 1, "x", "p2"),
    ]


def test_quarantine_append_preserves_duplicates_and_numeric_precision(spark, location):
    payload = '{"value":0.1234567890123456789012345678901234567890123,"x":[1e400]}'
    quarantine_df = make_quarantine_df(
        spark, *[refusal(text, payload=payload) for text in EDGE_CASE_STRINGS]
    )
    quarantine_files.append_rows(quarantine_df, location)
    quarantine_files.append_rows(quarantine_df, location)
    fields = quarantine_files.FIELDS
    assert all(sorted(line) == sorted(fields) for line in read_json_lines(location))
    assert collect_sorted_rows(
        quarantine_files.read_rows(location)
    ) == collect_sorted_rows(quarantine_df.union(quarantine_df), *fields)


def test_line_numbers_are_preserved_across_input_splits(spark, location, tmp_path):
    (tmp_path / "long.jsonl").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 500))
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines_df = quarantine_files.read_lines(location / "long.jsonl")
    assert collect_sorted_rows(lines_df, "line_no", "line_text") == [
        (n, str(n)) for n in range(1, 500)
    ]


def test_each_feed_directory_is_read_as_one_logical_file(spark, location):
    quarantine_df = make_quarantine_df(
        spark, *[refusal("a", feed=feed) for feed in ("", "é/=" * 90, "shop", "")]
    )
    rejected_df = quarantine_df.selectExpr(
        "* EXCEPT (occurred_at)", "'' AS occurred_at", "1 page_no", "1 pos"
    )
    quarantine_files.append_by_feed(rejected_df, location)
    parsed_df = quarantine_files.parse_rows(quarantine_files.read_lines(location))
    assert collect_sorted_rows(parsed_df, FEED, "line_no") == [
        ("", 1),
        ("", 2),
        ("shop", 1),
        ("é/=" * 90, 1),
    ]
    assert "shop" in collect_column_values(parsed_df, "file_name")


def test_csv_export_round_trip_preserves_values(spark, at_scale, location):
    schema = "text STRING, number DOUBLE, moment TIMESTAMP_NTZ"
    numbers = [float("nan"), float("-inf"), -0.0, 1e-300, None, 0.1 + 0.2] * 3
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 1)
    rows = [
        (*values, timestamp)
        for values in zip([None, *EDGE_CASE_STRINGS], numbers, strict=False)
    ]
    csv_files.export_csv(create_local_df(spark, rows, schema), location / "export")
    actual_rows = csv_files.read_export(location / "export", schema).collect()
    assert sorted(repr(tuple(row)) for row in actual_rows) == sorted(map(repr, rows))
