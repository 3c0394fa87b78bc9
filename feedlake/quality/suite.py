"""Batch quality suite that runs all four rules on each page and reports the failing ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import null_to_empty
from feedlake.operators.joins import union_all
from feedlake.quality.messages import (
    FAILURE_PREFIXES,
    PASS_MESSAGES,
    SCHEMA,
    UNIQUENESS,
)
from feedlake.quality.rules import ValidationRules, get_all_failures
from feedlake.schemas import PAGE_KEY


def _lookup_by_rule(messages: dict[str, str]) -> Column:
    message_map = F.create_map(
        *[F.lit(text) for pair in messages.items() for text in pair]
    )
    return F.try_element_at(message_map, "rule_name")


def _aggregate_rule_failures(rule: str) -> Column:
    """Aggregate a page's failures for one rule into a struct with their count and details."""
    is_failure = F.col("rule_name") == rule
    if rule == SCHEMA:
        details = F.min_by("schema_message", F.when(is_failure, F.col("pos")))
    else:
        failing_ids = F.collect_list(F.when(is_failure, F.struct("pos", "event_id")))
        details = F.array_join(F.sort_array(failing_ids)["event_id"], ", ")
    failure_count = F.count_if(is_failure).alias("offenders")
    return F.struct(
        F.lit(rule).alias("rule_name"), failure_count, details.alias("details")
    )


def run_page_suite(records: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return four rows per page, with `rule_name`, `passed`, an `offenders` count and a `message`.

    The schema rule reports its first failure; the others list all failing ids. Only these ids
    are collected per page, never the full records.
    """
    records = records.withColumn("event_id", null_to_empty("event_id"))
    is_schema_failure = F.col("failed_rule") == SCHEMA
    failures = get_all_failures(records, rules).select(
        *PAGE_KEY,
        F.col("failed_rule").alias("rule_name"),
        "pos",
        F.when(~is_schema_failure, F.col("event_id")).alias("event_id"),
        F.when(is_schema_failure, F.col("failure_message")).alias("schema_message"),
    )
    # Keep a row for every id in a page, so that passing pages are reported without another scan.
    ids = records.groupBy(*PAGE_KEY, "event_id").count()
    ids = ids.selectExpr(
        *PAGE_KEY, f"IF(count > 1, '{UNIQUENESS}', NULL) AS rule_name", "event_id"
    )
    per_page = union_all(failures, ids).groupBy(*PAGE_KEY)
    checks = per_page.agg(
        F.array(*map(_aggregate_rule_failures, PASS_MESSAGES)).alias("checks")
    )
    checks = checks.select(*PAGE_KEY, F.inline_outer("checks"))
    passed = F.col("offenders") == 0
    prefixes = {rule: rules.complaint(rule) for rule in FAILURE_PREFIXES}
    failure_message = F.concat_ws("", _lookup_by_rule(prefixes), "details")
    return checks.select(
        *PAGE_KEY,
        "rule_name",
        passed.alias("passed"),
        "offenders",
        F.when(passed, _lookup_by_rule(PASS_MESSAGES))
        .otherwise(failure_message)
        .alias("message"),
    )


def find_failed_pages(records: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return the pages that fail the suite, with `failed_rules` and a `report` of the messages."""
    rule_order = F.array_position(F.lit(list(PASS_MESSAGES)), F.col("rule_name"))
    failure = F.struct(
        rule_order, "rule_name", F.concat_ws(": ", "rule_name", "message").alias("text")
    )
    return (
        run_page_suite(records, rules)
        .filter(~F.col("passed"))
        .groupBy(*PAGE_KEY)
        .agg(F.sort_array(F.collect_list(failure)).alias("findings"))
        .select(
            *PAGE_KEY,
            F.array_join("findings.rule_name", ",").alias("failed_rules"),
            F.array_join("findings.text", "; ").alias("report"),
        )
    )
