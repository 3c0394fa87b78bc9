"""Quality rule names and messages. Both are persisted in quarantine, so keep them stable."""

SCHEMA = "schema"
REQUIRED_FIELDS = "required_fields"
UNIQUENESS = "uniqueness"
FRESHNESS = "freshness"

# Failure messages for the schema rule, in evaluation order.
BLANK_ID = "event_id must be non-empty"
BLANK_TIME = "occurred_at must be non-empty"
PAYLOAD_NOT_OBJECT = "payload must be an object"
INVALID_TIMESTAMP = "occurred_at must be a timestamp"

# Failure message prefixes for the other rules; the failing ids are appended.
FAILURE_PREFIXES = {
    REQUIRED_FIELDS: "missing required payload fields for: ",
    UNIQUENESS: "duplicate event_id values: ",
    FRESHNESS: "stale events beyond {days} days: ",
}
DUPLICATE_IN_PAGE = "duplicate event_id in page: "
UNSTORABLE = "bronze needs a readable time and a payload for: "

# Prefix used when a transform repair quarantines a bronze event; the JSON type is appended.
NOT_NUMERIC = "value is not numeric; its JSON type is: "

# Suite messages for a page that passes a rule, in report order.
PASS_MESSAGES = {
    SCHEMA: "record schema is valid",
    REQUIRED_FIELDS: "required payload fields present",
    UNIQUENESS: "event_id values are unique",
    FRESHNESS: "events are within freshness window",
}
