"""Silver layer: bronze events that have a `value` and are not quarantined by any feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions import plain_json
from feedlake.functions.json_values import (
    decimal_sql,
    json_type,
    raw_number_text_sql,
    parse_sql,
)
from feedlake.functions.oversized_json import (
    member_tokens_sql,
    scalar_text_sql,
    type_placeholder_sql,
)
from feedlake.operators.costly import filter_without_pushdown
from feedlake.session import configure
from feedlake.storage.warehouse import BRONZE, QUARANTINE, Warehouse

VIEW_NAME = "stg_events"
COLUMNS = schemas.column_names(schemas.SILVER_EVENTS)

# Expressions that extract a payload's value, shared by the DataFrame functions and the catalog view.
# A payload is parsed only if it misses the plain-JSON fast path, and reparsed only if the VARIANT
# rounded its number or could not represent it.
_VALUE_PARSING_STEPS = {
    "plain_digits": plain_json.number_sql("payload", "value"),
    "odd_payload": "IF(plain_digits = '', payload, NULL)",
    "parsed": parse_sql("odd_payload"),
    "long_token": f"{member_tokens_sql('odd_payload', 'parsed', ['value'])}[0]",
    "odd_value": f"coalesce(try_variant_get(parsed, '$.value'), {type_placeholder_sql('long_token')})",
    "odd_text": (
        f"IF(schema_of_variant(odd_value) = 'DOUBLE', {raw_number_text_sql('payload', 'value')}, "
        f"coalesce({scalar_text_sql('long_token')}, try_cast(odd_value AS STRING)))"
    ),
    "has_value": "plain_digits != '' OR odd_value IS NOT NULL",
    "event_value": (
        f"IF(plain_digits = '', {decimal_sql('odd_text')}, try_cast(plain_digits AS DECIMAL(38,9)))"
    ),
}

# Exploding this drops rows without a value. Because it also produces the join key, the quarantine
# join cannot be pushed below the parsing, so it shuffles small values instead of whole payloads.
_ID_IF_HAS_VALUE_SQL = "IF(has_value, array(event_id), NULL)"


def with_value(bronze: DataFrame) -> DataFrame:
    """Add `has_value` (whether the payload has a top-level `value`) and `event_value`.

    `event_value` is the exact decimal parsed from a JSON number or numeric string. When it is null,
    the field is available as a VARIANT in `odd_value`.
    """
    configure(bronze.sparkSession)
    for name, sql in _VALUE_PARSING_STEPS.items():
        bronze = bronze.withColumn(name, F.expr(sql))
    return bronze.drop(
        "plain_digits", "odd_payload", "parsed", "long_token", "odd_text"
    )


def _exclude_quarantined(parsed_events: DataFrame, quarantine: DataFrame) -> DataFrame:
    events = parsed_events.withColumn(
        "event_id", F.explode(F.expr(_ID_IF_HAS_VALUE_SQL))
    )
    return events.join(
        quarantine.select("event_id").distinct(), "event_id", "left_anti"
    )


def silver_rows(
    bronze: DataFrame, quarantine: DataFrame, strict: bool = False
) -> DataFrame:
    """Build silver rows from a bronze table or stream.

    A non-numeric value produces a null `event_value`. If `strict`, it fails the query
    instead, unless it is JSON null.
    """
    events = _exclude_quarantined(with_value(bronze), quarantine)
    if strict:
        error_message = F.concat(
            F.lit("the value of event "), "event_id", F.lit(" is not numeric")
        )
        error_expr = F.when(
            ~F.is_variant_null("odd_value"), F.raise_error(error_message)
        )
        events = events.withColumn("event_value", F.coalesce("event_value", error_expr))
    return events.select(*COLUMNS)


def find_value_failures(bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return silver events without a numeric value, with the value's JSON type as `cause`."""
    invalid_events = filter_without_pushdown(
        with_value(bronze), F.col("event_value").isNull()
    )
    cause = json_type("odd_value").alias("cause")
    return _exclude_quarantined(invalid_events, quarantine).select(
        "event_id", "occurred_at", cause, "payload"
    )


def _qualified_name(warehouse: Warehouse) -> str:
    return f"{warehouse.namespace('silver')}.{VIEW_NAME}"


def drop_view(warehouse: Warehouse) -> None:
    """Drop the silver view from the catalog if it exists."""
    with warehouse.catalog_lock:
        warehouse.spark.sql(f"DROP VIEW IF EXISTS {_qualified_name(warehouse)}")


def publish_view(warehouse: Warehouse) -> DataFrame:
    """Create the catalog view `silver.stg_events`, which follows both stores, and read it."""
    view_name = _qualified_name(warehouse)
    parsing_sql = ", ".join(
        f"{sql} AS {column}" for column, sql in _VALUE_PARSING_STEPS.items()
    )
    with warehouse.catalog_lock:
        warehouse.publish(BRONZE, QUARANTINE)
        warehouse.spark.sql(f"""
            CREATE OR REPLACE VIEW {view_name} AS
            SELECT valued_id AS event_id, occurred_at, event_value, ingested_at
            FROM (
                SELECT *, explode({_ID_IF_HAS_VALUE_SQL}) AS valued_id
                FROM (SELECT *, {parsing_sql} FROM {warehouse.name_of(BRONZE)})
            )
            LEFT ANTI JOIN (SELECT DISTINCT event_id FROM {warehouse.name_of(QUARANTINE)}) hidden
                ON valued_id = hidden.event_id
        """)
        return warehouse.spark.table(view_name)
