"""Generate a small random snapshot with a high proportion of edge cases.

All data is synthetic, including the truncated JSON and malformed timestamps. Only key and required
column constraints hold; there is no referential integrity between tables.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedlake.quality.contract_config import load_contracts
from feedlake.sources.snapshot import SNAPSHOT_CLOCK, TABLE_SCHEMAS

FEEDS = [
    "hot",
    "",
    " hot",
    "Hot",
    "test-a",
    "Test-a",
    "tester",
    "é/ü=%41+",
    "_x",
    "😀" * 70,
    "ａ",
]
BLANK_IDS = ["", " ", "\t", "\xa0", "\N{IDEOGRAPHIC SPACE} ", "\x1f"]
EDGE_CASE_IDS = [
    "e1 ",
    "E1",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "😀",
    "ｅ",
    "\N{ZERO WIDTH SPACE}",
]
EDGE_CASE_IDS += ['q"\\', "a,\nb", "[x]", "null"]
RULES = ["schema", "required_fields", "uniqueness", "freshness"]
INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "soon",
    "2026-07",
    "2026-02-30",
    "2026-07-01T24:00:00Z",
    " 2026-07-01",
]
EXTREME_TIMESTAMPS = [
    datetime(year, 1, 1, tzinfo=UTC) for year in (1000, 1900, 1970, 9999)
]
TIMESTAMP_FORMATS = [
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%d %H:%M:%S.%f",
    "%Y%m%dT%H:%M-0330",
    "%Y-%m-%dT%H:%M:%S,%f123+02",
    "%Y-%m-%d",
]
EDGE_CASE_VALUES = [
    "null",
    "true",
    "[1]",
    '{"value": 1}',
    '"NaN"',
    '"1,200.50"',
    '" -7.25 "',
    "1e40",
    "2.5E-2",
    "0.0000000005",
    "1234567890123456789012345678.123456789",
    '1, "value": 2',
]
EDGE_CASE_PAYLOADS = [
    "{}",
    "null",
    "[1, 2]",
    '"value"',
    "17",
    "",
    '{"value": 1',
    '{"Value": 1, "": 2}',
    '{"amount": 4.50}',
    '\n {"\\u0076alue": 3,\r\n "note": "}"}',
    '{"ctx": {"value": 1}}',
]

ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
SCHEMAS = {
    **TABLE_SCHEMAS,
    **load_contracts().schemas,
    "lineitem": "l_orderkey BIGINT, l_linenumber INT, l_quantity DOUBLE, l_returnflag STRING",
}


def write_snapshot(snapshot_dir: Path, **tables: list[tuple]) -> str:
    """Write a snapshot with the given rows, leaving all other tables empty."""
    for name, schema in SCHEMAS.items():
        fields = [column.split() for column in schema.split(",")]
        arrow_schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        rows = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), snapshot_dir / f"{name}.parquet"
        )
    return str(snapshot_dir)


class SnapshotGenerator(random.Random):
    """Generate random values and rows for the snapshot tables."""

    def rarely(self, edge_cases: list, default, probability: float = 0.15):
        return self.choice(edge_cases) if self.random() < probability else default

    def feed(self) -> str:
        return self.rarely(["hot"], self.choice(FEEDS), 0.3)

    def event_id(self) -> str:
        regular_id = self.rarely(["flood", "e1", "e2"], f"e{self.randrange(400)}", 0.3)
        return self.rarely(BLANK_IDS + EDGE_CASE_IDS, regular_id)

    def moment(self) -> datetime:
        """Return a timestamp, often on or within a microsecond of a query's time boundary."""
        days = self.choice([-1, 0, 0, 1, 2.5, 3, 7, 7.5, 9, 12, 14.5, 30, 90, 129.4])
        jitter = self.choice([0, 0, 0, 1, -1, 1_500_000, self.randrange(10**10)])
        return self.rarely(
            EXTREME_TIMESTAMPS,
            SNAPSHOT_CLOCK - timedelta(days, microseconds=jitter),
            0.05,
        )

    def time_text(self) -> str | None:
        return self.rarely(
            INVALID_TIMESTAMPS,
            self.moment().strftime(self.choice(TIMESTAMP_FORMATS)),
            0.05,
        )

    def payload(self) -> str:
        value = self.rarely(EDGE_CASE_VALUES, f"{self.randrange(-5, 20) / 4}")
        return self.rarely(
            EDGE_CASE_PAYLOADS, f'{{"value": {value}, "kind": "a"}}', 0.1
        )

    def record(self) -> tuple:
        event_id = self.rarely([None], self.event_id(), 0.03)
        return event_id, self.time_text(), self.rarely([None], self.payload(), 0.02)

    def with_repeats(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 8)

    def pages(self) -> list[tuple]:
        rows = []
        for feed in FEEDS[:-1]:
            num_pages = 40 if feed == "hot" else self.randrange(1, 12)
            page_numbers = sorted(
                self.sample([*range(-5, 60), 1 << 16, 1 << 40], num_pages)
            )
            cursors = [
                "",
                *[self.rarely(["", "c1"], f"c{n}", 0.05) for n in range(1, num_pages)],
            ]
            next_cursors = [
                *cursors[1:],
                self.choice([None, "", "gone", cursors[-1], "c1"]),
            ]
            for page_no, cursor, default_next in zip(
                page_numbers, cursors, next_cursors, strict=True
            ):
                edge_cases = [None, "", "gone", cursor, *self.choices(cursors, k=4)]
                next_cursor = self.rarely(
                    edge_cases, default_next, 0.02 if feed == "hot" else 0.15
                )
                rows.append(
                    (
                        feed,
                        page_no,
                        cursor,
                        next_cursor,
                        self.rarely([None], self.moment()),
                    )
                )
        return rows

    def records(self, pages: list[tuple]) -> list[tuple]:
        page_keys = {
            (feed, page_no + self.rarely([1], 0, 0.05)) for feed, page_no, *_ in pages
        }
        rows = []
        for feed, page_no in sorted(page_keys):
            for pos in self.sample(range(20), self.choice([0, 1, 1, 4, 12])):
                valid_record = (f"clean-{page_no}-{pos}", "2026-07-03", '{"value": 1}')
                rows.append(
                    (
                        feed,
                        page_no,
                        pos,
                        *(valid_record if feed == "tester" else self.record()),
                    )
                )
        return rows

    def json_value(self, text: str | None) -> str:
        return self.rarely(["null", "12", "true", "[]"], json.dumps(text), 0.07)

    def json_object(self, members: dict[str, str]) -> str:
        sampled_members = [
            f'"{name}": {value}'
            for name, value in members.items()
            if self.random() > 0.03
        ]
        return "{" + ", ".join(sampled_members) + "}"

    def json_record(self, **extra_fields: str) -> str:
        fields = {
            "event_id": self.event_id(),
            "occurred_at": self.time_text(),
            **extra_fields,
        }
        members = {name: self.json_value(text) for name, text in fields.items()}
        return self.json_object(members | {"payload": self.payload()})

    def spoiled(self, document: str) -> str:
        return self.rarely(
            ["", " ", "[]", "7", document[:-3], document + " x"], document
        )

    def dumps(self) -> list[tuple]:
        rows = []
        for dump_id in range(40):
            elements = [
                self.rarely(["null", "3"], self.json_record())
                for _ in range(dump_id % 4)
            ]
            records_json = self.rarely(
                ['"none"', "null", "{}"], f"[{', '.join(elements)}]"
            )
            body = self.json_object(
                {"records": records_json, "next_cursor": self.json_value(" c")}
            )
            captured_body = self.rarely([None], self.spoiled(body))
            rows.append((dump_id, self.feed(), self.moment(), captured_body))
        return self.with_repeats(rows)

    def checkpoint_file(self) -> str:
        ids = ",\n".join(
            self.json_value(self.event_id()) for _ in range(self.randrange(30))
        )
        cursor = self.json_value(self.choice(["", "c1", "c2", "gone"]))
        members = {
            "cursor": cursor,
            "processed_ids": self.rarely(['"e1"', "null"], f"[{ids}]"),
        }
        return self.spoiled(self.json_object(members))

    def quarantine(self) -> list[tuple]:
        keys = {(self.feed(), self.event_id(), self.randrange(7)) for _ in range(150)}
        return [
            (
                event_id,
                self.rarely([None], self.moment()),
                self.payload(),
                self.choice(RULES),
            )
            + (f"refused\x00\n {event_id}", feed, f"{feed}/{run_no}", self.moment())
            for feed, event_id, run_no in sorted(keys)
        ]

    def lines(self) -> list[tuple]:
        rows = [("blank.jsonl", 1, " ")]
        for line_no in self.sample(range(1000), 150):
            feed, rule = self.feed(), self.choice(RULES)
            run_id = f"{feed}/{self.randrange(7)}"
            entry = self.json_record(
                failed_rule=rule,
                failure_message="no",
                pipeline_name=feed,
                run_id=run_id,
            )
            rows.append(
                (self.choice(["a.jsonl", "B.jsonl", ""]), line_no, self.spoiled(entry))
            )
        return rows

    def fixes(self, quarantine_rows: list[tuple]) -> list[tuple]:
        rows = []
        for fix_id in range(150):
            quarantine_row = self.choice(quarantine_rows)
            action = self.choice(
                ["correct", "correct", "refetch", "refetch", "Correct"]
            )
            target_key = (
                self.rarely([self.feed()], quarantine_row[5]),
                quarantine_row[0],
            )
            rows.append(
                (fix_id, *target_key, action, *self.record()[1:], self.moment())
            )
        return self.with_repeats(rows)

    def runs(self) -> list[tuple]:
        rows = []
        for feed in self.sample(FEEDS, 9):
            for run_no in range(self.choice([1, 10, 50])):
                started_at = self.moment()
                duration = timedelta(
                    seconds=self.choice([0, -5, 2, 9000, 400_000, 10**7])
                )
                counters = [
                    self.rarely([None], self.choice([0, 0, 1, 3, 4, 30]))
                    for _ in range(4)
                ]
                outcome = [self.rarely([None], started_at + duration), *counters]
                cursor = self.rarely([None, ""], f"c{run_no}")
                rows.append((f"{feed}/{run_no}", feed, started_at, *outcome, cursor))
        return self.with_repeats(rows)

    def attempts(self) -> list[tuple]:
        deadline = SNAPSHOT_CLOCK.replace(hour=8)
        end_times = [None, deadline, *[deadline - timedelta(microseconds=1)] * 3]
        states = ["success", "success", "failed", "failed", "running", "Failed", None]
        rows = [
            (
                feed,
                date(2026, 7, day),
                task,
                attempt,
                self.choice(states),
                None,
                self.choice(end_times),
            )
            for feed in FEEDS
            for day in (14, 15, 16)
            for task in ("ingest", "transform", "contracts", "Ingest")
            for attempt in range(1, self.choice([2, 3, 4, 4, 4, 6]))
        ]
        return self.with_repeats(rows)

    def responses(self) -> list[tuple]:
        subjects = [
            ("airflow_task_failure", f"2026-07-{day}/ingest") for day in (14, 15, 16)
        ]
        subjects += [("stale_checkpoint", "2026-07-15")]
        alert_types = ["zero_record_ingestion", "ingestion_quarantine", "outage"]
        rows = [
            (feed, *subject, attempt, self.choice([None, 199, 200, 299, 300, 503]))
            for feed in FEEDS
            for subject in subjects
            + [
                (alert_type, f"{feed}/{n}")
                for alert_type in alert_types
                for n in range(30)
            ]
            for attempt in self.sample(range(5), 4)
        ]
        return self.with_repeats(rows)

    def datasets(self, clean_orders: bool) -> dict[str, list[tuple]]:
        names = [None, "", " ", "%null", "%0A", '"', "a,b\r\nc", "\\", "#"]
        balances = [None, float("nan"), float("inf"), -0.0, -1e-300, 12.5]
        statuses = ["F", "O", None] + ([] if clean_orders else ["f", "F ", "", "P\n"])
        customer_keys = [None, 1, 2] + ([] if clean_orders else [99])
        order_dates = [datetime(2020, 3, 8, 2, 30, 0, 1)] + (
            [] if clean_orders else [None]
        )
        return {
            "nation": [(key, f"nation {key}", 0) for key in range(3)],
            "customer": [
                (
                    key,
                    self.choice(names),
                    self.choice([None, 0, 9]),
                    self.choice(balances),
                    None,
                )
                for key in range(40)
            ],
            "orders": [
                (
                    key,
                    self.choice(customer_keys),
                    self.choice(statuses),
                    1.0,
                    self.choice(order_dates),
                    "",
                )
                for key in range(40)
            ],
            "lineitem": [
                (
                    key % 6,
                    self.choice([None, 1, 2]),
                    self.choice(balances),
                    self.choice(names[:3]),
                )
                for key in range(80)
            ],
        }


def write_awkward_snapshot(snapshot_dir: Path, seed: int) -> str:
    """Write the edge-case snapshot generated from `seed` and return its directory."""
    generator = SnapshotGenerator(seed)
    pages = generator.pages()
    quarantine_rows = generator.quarantine()
    cursors = ["", "", "", "c1", "c2", "gone"]
    checkpoints = [
        (feed, generator.choice(cursors), generator.moment())
        for feed in generator.sample(FEEDS, 8)
    ]
    ledger_keys = sorted({(generator.feed(), generator.event_id()) for _ in range(200)})
    bronze_ids = sorted({generator.event_id() for _ in range(400)})
    return write_snapshot(
        snapshot_dir,
        feed_pages=pages,
        feed_records=generator.records(pages),
        page_dumps=generator.dumps(),
        feed_checkpoints=checkpoints,
        processed_event_ids=[(*key, generator.moment()) for key in ledger_keys],
        raw_events=[
            (key, generator.moment(), generator.payload(), generator.moment())
            for key in bronze_ids
        ],
        quarantine_events=quarantine_rows,
        quarantine_fixes=generator.fixes(quarantine_rows),
        quarantine_lines=generator.lines(),
        checkpoint_files=[
            (feed, generator.checkpoint_file()) for feed in generator.sample(FEEDS, 9)
        ],
        ingest_runs=generator.runs(),
        task_attempts=generator.attempts(),
        **generator.datasets(clean_orders=seed % 2 == 1),
        webhook_responses=generator.responses(),
    )
