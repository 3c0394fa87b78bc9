"""The transform job: build silver and gold from bronze, then test all three."""

import logging
import uuid

from pyspark.sql import DataFrame

from feedlake.layers import silver
from feedlake.layers.gold import compute_daily_metrics
from feedlake.operators.joins import union_all
from feedlake.quality.column_tests import run_column_tests
from feedlake.quality.reports import CheckReport
from feedlake.storage.scratch import stage
from feedlake.storage.warehouse import BRONZE, GOLD, Warehouse

log = logging.getLogger(__name__)

# The columns of each model that must not be null. The first must also be unique.
TESTED_COLUMNS = {
    BRONZE.name: ["event_id", "occurred_at", "payload"],
    silver.VIEW_NAME: ["event_id", "occurred_at", "event_value"],
    GOLD.name: ["event_date", "event_count", "total_value"],
}


def _publish_gold(warehouse: Warehouse, metrics: DataFrame) -> DataFrame:
    warehouse.gold.replace(metrics)
    warehouse.publish(GOLD)
    return warehouse.gold.read()


def run_transform(warehouse: Warehouse, publish_failing: bool = True) -> CheckReport:
    """Publish the silver view, fully refresh gold, and run the column tests on the result.

    The warehouse determines the target environment and stores the results in its `test_results`
    directory. If `publish_failing` is False, gold is staged first and overwrites the published
    table only if all tests pass.
    """
    # The view is read once, so payloads are parsed once and gold and the tests see the same rows.
    events = stage(silver.publish_view(warehouse).drop("ingested_at"), "silver")
    if publish_failing:
        return _run_column_tests(
            warehouse, events, _publish_gold(warehouse, compute_daily_metrics(events))
        )
    staged_metrics = stage(compute_daily_metrics(events), "gold")
    if (report := _run_column_tests(warehouse, events, staged_metrics)).passed:
        _publish_gold(warehouse, staged_metrics)
    return report


def _run_column_tests(
    warehouse: Warehouse, events: DataFrame, metrics: DataFrame
) -> CheckReport:
    models = {
        BRONZE.name: warehouse.bronze.read(),
        silver.VIEW_NAME: events,
        GOLD.name: metrics,
    }
    tests = union_all(
        *[
            run_column_tests(models[model], model, unique=columns[0], not_null=columns)
            for model, columns in TESTED_COLUMNS.items()
        ]
    )
    results = (warehouse.location / "test_results" / uuid.uuid4().hex).write_table(
        tests
    )
    failures = results.filter("NOT passed").select(
        "model_name", "column_name", "test_name"
    )
    failed_tests = sorted(".".join(row) for row in failures.collect())
    if failed_tests:
        log.error("the transform failed its tests: %s", ", ".join(failed_tests))
    return CheckReport(results, failed_tests)
