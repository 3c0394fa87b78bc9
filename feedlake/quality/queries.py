"""Data quality checks over a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.times import parse_event_time
from feedlake.quality import dataset_contracts, duplicates, suite
from feedlake.quality.contract_config import load_contracts
from feedlake.quality.rules import ValidationRules, get_all_failures, get_first_failures
from feedlake.schemas import RECORD_KEY
from feedlake.sources.snapshot import SNAPSHOT_CLOCK, Snapshot
from feedlake.storage.scratch import new_scratch_location

_RULES = ValidationRules(SNAPSHOT_CLOCK)


def event_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each record's ISO-8601 event time into a timestamp, or null if it is unparseable."""
    records = Snapshot(spark, folder).table("feed_records")
    return records.select(
        *RECORD_KEY, parse_event_time("occurred_at").alias("event_time")
    )


def record_first_failure(
    spark: SparkSession, folder: str, rules: ValidationRules = _RULES
) -> DataFrame:
    """Return each invalid record with the first rule it fails."""
    failures = get_first_failures(Snapshot(spark, folder).table("feed_records"), rules)
    return failures.select(*RECORD_KEY, "failed_rule", "failure_message")


def record_all_failures(
    spark: SparkSession, folder: str, rules: ValidationRules = _RULES
) -> DataFrame:
    """Return one row per record and failed rule."""
    failures = get_all_failures(Snapshot(spark, folder).table("feed_records"), rules)
    return failures.select(*RECORD_KEY, "failed_rule", "failure_message")


def page_quality_suite(
    spark: SparkSession, folder: str, rules: ValidationRules = _RULES
) -> DataFrame:
    """Return the results of all four rules for every page, with the failing ids."""
    return suite.run_page_suite(Snapshot(spark, folder).table("feed_records"), rules)


def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids delivered more than once, with their bronze row counts."""
    records, bronze = Snapshot(spark, folder).tables("feed_records", "raw_events")
    return duplicates.find_duplicate_event_ids(records, bronze)


def composite_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (order key, line number) composite keys in `lineitem`."""
    line_items = Snapshot(spark, folder).table("lineitem")
    return duplicates.find_duplicate_keys(line_items, ["l_orderkey", "l_linenumber"])


def dataset_contract_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Export the datasets as CSV and check their pinned contracts, stopping once one fails."""
    snapshot = Snapshot(spark, folder)
    config = load_contracts()
    tables = {name: snapshot.table(name) for name in config.schemas}
    exports = dataset_contracts.export_datasets(
        config, tables, new_scratch_location(spark, "datasets")
    )
    return dataset_contracts.check_contracts(config, exports).results


def contract_violation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the row-level violations of the pinned contracts for repair, and return them."""
    snapshot = Snapshot(spark, folder)
    config = load_contracts()
    tables = {name: snapshot.table(name) for name in config.schemas}
    return dataset_contracts.write_violations(
        config, tables, new_scratch_location(spark, "violations")
    )
