"""Record-level validation rules: schema, required fields and freshness."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json_values import with_member_check
from feedlake.functions.text import is_blank, null_to_empty
from feedlake.functions.times import timestamp_literal, parse_event_time
from feedlake.operators.costly import filter_without_pushdown
from feedlake.quality import messages
from feedlake.quality.messages import FRESHNESS, REQUIRED_FIELDS, SCHEMA, UNIQUENESS

# Rules that validate each record independently, in evaluation order.
RECORD_RULES = (SCHEMA, REQUIRED_FIELDS, FRESHNESS)


@dataclass(frozen=True)
class ValidationRules:
    """Constraints that records must satisfy as of the reference time `clock`.

    `alternatives` maps a required key to other keys that are accepted in its place.
    """

    clock: datetime
    max_age: timedelta = timedelta(days=30)
    required_keys: Sequence[str] = ("value",)
    alternatives: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def complaint(self, rule: str) -> str:
        """Return the failure message prefix for `rule`; callers append the failing ids."""
        return messages.FAILURE_PREFIXES[rule].format(days=self.max_age.days)

    def check_payloads(self, df: DataFrame) -> DataFrame:
        """Add the payload flags `is_object` and `has_members` (all required keys are present)."""
        key_groups = [
            [key, *self.alternatives.get(key, ())] for key in self.required_keys
        ]
        return with_member_check(df, "payload", key_groups)

    def is_stale(self, time_column: str) -> Column:
        """Return a predicate that is true for timestamps more than `max_age` before `clock`."""
        return F.col(time_column) < timestamp_literal(self.clock - self.max_age)


def _with_rule_results(records: DataFrame, rules: ValidationRules) -> DataFrame:
    """Add `event_time` and a failure message column per record rule, null if the rule passes."""
    parsed = rules.check_payloads(records).withColumn(
        "event_time", parse_event_time("occurred_at")
    )

    def build_message(rule: str) -> Column:
        return F.concat(F.lit(rules.complaint(rule)), null_to_empty("event_id"))

    return parsed.select(
        *records.columns,
        "event_time",
        F.when(is_blank("event_id"), messages.BLANK_ID)
        .when(is_blank("occurred_at"), messages.BLANK_TIME)
        .when(~F.col("is_object"), messages.PAYLOAD_NOT_OBJECT)
        .when(F.col("event_time").isNull(), messages.INVALID_TIMESTAMP)
        .alias(SCHEMA),
        F.when(~F.col("has_members"), build_message(REQUIRED_FIELDS)).alias(
            REQUIRED_FIELDS
        ),
        F.when(rules.is_stale("event_time"), build_message(FRESHNESS)).alias(FRESHNESS),
    )


def with_first_failure(records: DataFrame, rules: ValidationRules | None) -> DataFrame:
    """Add `event_time`, and the `failed_rule` and `failure_message` of the first failing rule.

    Both failure columns are null for a valid record, and for every record if `rules` is None.
    """
    if rules is None:
        null_string = F.lit(None).cast("string")
        return records.withColumns(
            {
                "event_time": parse_event_time("occurred_at"),
                "failed_rule": null_string,
                "failure_message": null_string,
            }
        )
    failed_rules = [F.when(F.col(rule).isNotNull(), rule) for rule in RECORD_RULES]
    return _with_rule_results(records, rules).select(
        *records.columns,
        "event_time",
        F.coalesce(*failed_rules).alias("failed_rule"),
        F.coalesce(*RECORD_RULES).alias("failure_message"),
    )


def get_first_failures(records: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return each invalid record with the first rule it fails."""
    return filter_without_pushdown(
        with_first_failure(records, rules), F.col("failed_rule").isNotNull()
    )


def get_all_failures(records: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return one row per record and failed rule, so that all failures can be fixed at once."""
    result_structs = [
        F.struct(F.lit(rule).alias("failed_rule"), F.col(rule).alias("failure_message"))
        for rule in RECORD_RULES
    ]
    results = _with_rule_results(records, rules).select(
        *records.columns, F.inline(F.array(*result_structs))
    )
    return results.filter(F.col("failure_message").isNotNull())


def revalidate(quarantine: DataFrame, rules: ValidationRules) -> DataFrame:
    """Revalidate quarantined rows, adding the first failed rule as `new_rule`.

    A row is `replayable` if no rule fails. One rejected as a duplicate is never replayable.
    """
    is_malformed = (
        is_blank("event_id") | F.col("occurred_at").isNull() | ~F.col("is_object")
    )
    new_rule = (
        F.when(is_malformed, SCHEMA)
        .when(~F.col("has_members"), REQUIRED_FIELDS)
        .when(rules.is_stale("occurred_at"), FRESHNESS)
        .when(F.col("failed_rule") == UNIQUENESS, UNIQUENESS)
    )
    revalidated = rules.check_payloads(quarantine).withColumn("new_rule", new_rule)
    return revalidated.selectExpr(
        *quarantine.columns, "new_rule", "new_rule IS NULL AS replayable"
    )
