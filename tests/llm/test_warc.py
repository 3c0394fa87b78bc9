import hashlib
import io
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.sql import functions as F

from feedlake.llm.warc_reader import read_archives
from feedlake.llm.warc_records import parse_record
from feedlake.llm.warc_writer import extract_page_id, write_archives
from feedlake.session import create_local_df
from tests.llm.corpus import generate_text, with_clashing_columns

# This record and its corrupted variants below are synthetic test data.
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:a>\r\n"
    b"warc-date: 2026-01-01T00:00:00Z\r\nNote: one\r\n  two\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def round_trip_archives(spark, output_dir, rows, **options):
    pages_df = with_clashing_columns(
        create_local_df(spark, rows, "page_id LONG, url STRING, html STRING")
    )
    write_archives(
        pages_df, str(output_dir), datetime(2026, 1, 1, tzinfo=UTC), **options
    )
    id_columns = {
        "page_id": extract_page_id(F.col("record_id")),
        "original": extract_page_id(F.col("refers_to")),
    }
    return read_archives(spark, str(output_dir)).withColumns(id_columns).collect()


def make_skippable_frame(magic_variant, content):
    magic = bytes([0x50 + magic_variant, 0x2A, 0x4D, 0x18])
    return magic + len(content).to_bytes(4, "little") + content


def test_pages_round_trip_byte_for_byte(spark, either_scale, tmp_path):
    duplicates = {
        1: "é" * 500,
        2: "é" * 500,
        None: "é" * 500,
        3: "é" * 500,
        4: "a" * 999,
        5: "a" * 999,
    }
    edge_cases = {
        6: None,
        7: "",
        -8: "\x00\r\n\r\nWARC/1.1\r\n\r\n",
        9: generate_text("long", 300_000),
    }
    rows = [
        (page_id, None, html) for page_id, html in (duplicates | edge_cases).items()
    ]
    rows += [rows[0], rows[3], (10, "http://a.example/é b\r\nWARC-Type: x", "hi")]
    rows += [
        (n, f"http://a.example/{n}", f"<p>{generate_text(n, 99)}</p>")
        for n in range(100, 400)
    ]
    actual = round_trip_archives(spark, tmp_path / "out", rows, archive_bytes=20_000)

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = page_id in (1, 2, None)
        record_fields = (
            ("revisit", 3, b"") if is_revisit else ("response", None, payload)
        )
        return (
            page_id,
            *record_fields,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            None,
        )

    columns = "page_id record_type original payload payload_bytes payload_digest error".split()
    assert Counter(
        tuple(row[column] for column in columns) for row in actual
    ) == Counter(build_expected_row(page_id, html) for page_id, _, html in rows)
    rows_by_page_id = {row.page_id: row for row in actual}
    assert rows_by_page_id[1].refers_to == rows_by_page_id[3].record_id
    assert rows_by_page_id[6].target_uri == "about:blank"
    assert (
        rows_by_page_id[10].target_uri
        == "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20x"
    )
    assert len({row.archive for row in actual}) > 3


def test_archive_is_standard_zstd_stream_with_leading_dictionary(spark, tmp_path):
    round_trip_archives(
        spark,
        tmp_path / "out",
        [(n, "http://a.example", generate_text(n, 99)) for n in range(300)],
    )
    record_count = 0
    for path in (tmp_path / "out").glob("*.warc.zst"):
        data = path.read_bytes()
        assert data[:4] == b"\x5d\x2a\x4d\x18"
        compressed_dict = data[8 : 8 + int.from_bytes(data[4:8], "little")]
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(compressed_dict)
        )
        decompressor = zstandard.ZstdDecompressor(dictionary)
        content = decompressor.stream_reader(
            io.BytesIO(data), read_across_frames=True
        ).read()
        record_count += content.count(b"WARC/1.1\r\n")
    assert record_count == 300


@pytest.mark.parametrize(
    "whole_bytes", [1 << 20, 200, 0], ids=["loaded", "mixed", "streamed"]
)
def test_reports_corrupt_records_and_reads_valid_ones(spark, tmp_path, whole_bytes):
    dictionary = zstandard.train_dictionary(
        1024, [RECORD + b"%d" % n for n in range(200)]
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    dict_frame = make_skippable_frame(13, dictionary.as_bytes())
    valid_frame = compress(RECORD)
    archives = {
        "sound": dict_frame
        + valid_frame
        + make_skippable_frame(1, b"extension")
        + valid_frame,
        "bare": zstandard.compress(RECORD),
        "flipped": dict_frame
        + valid_frame[:-1]
        + bytes([valid_frame[-1] ^ 1])
        + valid_frame,
        "torn": dict_frame + valid_frame + valid_frame[:-6],
        "two_in_a_frame": dict_frame + compress(RECORD * 2) + valid_frame,
        "bomb": dict_frame + compress(b"0" * 10**7) + valid_frame,
        "long_gap": dict_frame + b"?" * 2047 + valid_frame,
        "no_dictionary": valid_frame,
        "torn_dictionary": dict_frame[:50],
        "empty": b"",
    }
    for name, data in archives.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(data)
    records_df = read_archives(
        spark, str(tmp_path), max_record_bytes=10**6, max_whole_bytes=whole_bytes
    )
    rows = records_df.sort("offset").collect()
    assert all((row.error is None) == (row.payload == b"hello") for row in rows)
    validity_by_archive = {
        n: [not row.error for row in rows if f"/{n}.warc" in row.archive]
        for n in archives
    }
    assert validity_by_archive == {
        "sound": [True, True],
        "bare": [True],
        "flipped": [False, True],
        "torn": [True, False],
        "two_in_a_frame": [False, True],
        "bomb": [False, True],
        "long_gap": [False, True],
        "no_dictionary": [False],
        "torn_dictionary": [False],
        "empty": [],
    }


def test_archive_exceeding_binary_value_limit_is_fully_read(spark, tmp_path):
    frame = zstandard.compress(RECORD)
    gap_bytes = 3 << 30
    # Write a sparse file so the gap uses no disk space.
    with open(tmp_path / "crawl 100%.warc.zst", "wb") as archive:
        archive.write(
            frame + make_skippable_frame(1, b"")[:4] + gap_bytes.to_bytes(4, "little")
        )
        archive.seek(gap_bytes, io.SEEK_CUR)
        archive.write(frame)
    actual = read_archives(spark, str(tmp_path)).select("offset", "payload").collect()
    assert actual == [(0, b"hello"), (len(frame) + 8 + gap_bytes, b"hello")]


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.0", b"HTTP/1.0", "version"),
        (b"Note: one", b"Note one", "colon"),
        (b"warc-date", b"date", "missing header warc-date"),
        (b"Length: 5", b"Length: 4", "content-length"),
        (b"Length: 5", b"Length: +5", "content-length"),
        (b"hello\r\n\r\n", b"hello", "content-length"),
        (
            b"Note",
            b"WARC-Block-Digest: sha1:" + b"A" * 32 + b"\r\nNote",
            "block-digest",
        ),
        (
            b"Note",
            b"WARC-Payload-Digest: sha1:" + b"a" * 40 + b"\r\nNote",
            "payload-digest",
        ),
    ],
)
def test_headers_and_lengths_are_validated(old, new, complaint):
    assert parse_record(RECORD).headers["note"] == "one two"
    with pytest.raises(ValueError, match=complaint):
        parse_record(RECORD.replace(old, new))


def test_empty_input(spark, tmp_path):
    assert round_trip_archives(spark, tmp_path / "out", []) == []
