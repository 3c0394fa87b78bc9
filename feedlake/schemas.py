"""DDL schemas and shared key columns for the tables that the jobs read and write.

A feed is identified by `pipeline_name`. Timestamps are instants, and JSON is stored as strings.
"""

FEED = "pipeline_name"
PAGE_KEY = [FEED, "page_no"]
RECORD_KEY = [FEED, "page_no", "pos"]
LEDGER_KEY = [FEED, "event_id"]
QUARANTINE_KEY = [FEED, "event_id", "run_id"]
RUN_KEY = [FEED, "run_id"]
TASK_KEY = [FEED, "run_date", "task_id"]
ALERT_KEY = [FEED, "event_type", "alert_ref"]

RUN_COUNTERS = [
    "pages_read",
    "records_ingested",
    "duplicates_skipped",
    "records_quarantined",
]
RUN_SUMMARY = [*RUN_COUNTERS, "final_cursor"]

# Source data.
FEED_PAGES = (
    "pipeline_name STRING, page_no BIGINT, page_cursor STRING, next_cursor STRING, "
    "published_at TIMESTAMP"
)
FEED_RECORDS = (
    "pipeline_name STRING, page_no BIGINT, pos BIGINT, event_id STRING, occurred_at STRING, "
    "payload STRING"
)
PAGE_DUMPS = "dump_id BIGINT, pipeline_name STRING, fetched_at TIMESTAMP, body STRING"

# Ingestion output and state stored in tables.
RAW_EVENTS = (
    "event_id STRING, occurred_at TIMESTAMP, payload STRING, ingested_at TIMESTAMP"
)
QUARANTINE_EVENTS = (
    "event_id STRING, occurred_at TIMESTAMP, payload STRING, failed_rule STRING, "
    "failure_message STRING, pipeline_name STRING, run_id STRING, quarantined_at TIMESTAMP"
)
FEED_CHECKPOINTS = "pipeline_name STRING, saved_cursor STRING, updated_at TIMESTAMP"
PROCESSED_EVENT_IDS = "pipeline_name STRING, event_id STRING, processed_at TIMESTAMP"

# Ingestion output and state stored in files.
CHECKPOINT_FILES = "pipeline_name STRING, body STRING"
QUARANTINE_LINES = "file_name STRING, line_no BIGINT, line_text STRING"

# Tables derived from bronze.
SILVER_EVENTS = "event_id STRING, occurred_at TIMESTAMP, event_value DECIMAL(38,9), ingested_at TIMESTAMP"
DAILY_METRICS = (
    "event_date DATE, event_count BIGINT, total_value DECIMAL(38,9), avg_value DOUBLE"
)

# Operational logs and operator requests.
INGEST_RUNS = (
    "run_id STRING, pipeline_name STRING, started_at TIMESTAMP, finished_at TIMESTAMP, "
    "pages_read BIGINT, records_ingested BIGINT, duplicates_skipped BIGINT, "
    "records_quarantined BIGINT, final_cursor STRING"
)
TASK_ATTEMPTS = (
    "pipeline_name STRING, run_date DATE, task_id STRING, try_number BIGINT, task_state STRING, "
    "started_at TIMESTAMP, ended_at TIMESTAMP"
)
QUARANTINE_FIXES = (
    "fix_id BIGINT, pipeline_name STRING, event_id STRING, fix_action STRING, occurred_at STRING, "
    "payload STRING, submitted_at TIMESTAMP"
)
RELEASES = "event_id STRING, released_at TIMESTAMP"
ALERTS = "pipeline_name STRING, event_type STRING, alert_ref STRING, message STRING, body STRING"
WEBHOOK_RESPONSES = "pipeline_name STRING, event_type STRING, alert_ref STRING, attempt BIGINT, status BIGINT"


def column_names(schema: str) -> list[str]:
    """Return the column names of one of the flat DDL schemas above, in order."""
    return [column.split()[0] for column in schema.split(", ")]
