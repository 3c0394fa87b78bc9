"""Deliver stored alerts to a webhook from the executors.

Every delivery attempt is recorded, and an alert stays pending until one attempt succeeds.
Delivery is at-least-once because Spark may retry a lost task.
"""

import logging
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.tasks import map_partitions, iter_rows
from feedlake.quality.reports import CheckReport
from feedlake.schemas import ALERT_KEY, WEBHOOK_RESPONSES
from feedlake.storage.scratch import stage
from feedlake.storage.store import TableSpec
from feedlake.storage.warehouse import Warehouse

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

ALERT_POSTS = TableSpec(
    "meta",
    "alert_posts",
    f"{WEBHOOK_RESPONSES}, error STRING",
    key=[*ALERT_KEY, "attempt"],
    optional=["status", "error"],
)

# Takes requests (key columns and `body`) and returns one `ALERT_POSTS` row per request.
Sender = Callable[[DataFrame], DataFrame]


def make_sender(post: Callable[[str], int], connections: int = 8) -> Sender:
    """Create a sender that calls `post` for each body, across `connections` partitions.

    `post` must return the HTTP status code.
    """

    def post_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for *key, body in iter_rows(batches):
            try:
                yield *key, post(body), None
            except (OSError, HTTPException) as error:
                yield *key, error.code if isinstance(error, HTTPError) else None, repr(
                    error
                )

    def send(posts: DataFrame) -> DataFrame:
        return map_partitions(
            posts.repartition(connections, *ALERT_KEY),
            post_partition,
            ALERT_POSTS.schema,
        )

    return send


def post_json(url: str, body: str, timeout_seconds: float = 5.0) -> int:
    """POST a JSON body to `url` and return the HTTP status code."""
    request = Request(url, body.encode(), {"Content-Type": "application/json"})
    with urlopen(request, timeout=timeout_seconds) as response:
        return response.status


def make_http_sender(url: str | None, timeout_seconds: float = 5.0) -> Sender | None:
    """Create a sender that posts each body to `url`, or return None if no URL is set."""
    return (
        make_sender(partial(post_json, url, timeout_seconds=timeout_seconds))
        if url
        else None
    )


def make_stub_sender(responses: DataFrame) -> Sender:
    """Create a sender for dry runs that looks up each response in a `WEBHOOK_RESPONSES` table."""
    stub_responses = responses.distinct().withColumn(
        "error", F.lit(None).cast("string")
    )
    return lambda posts: posts.drop("body").join(
        stub_responses, ALERT_POSTS.key, "left"
    )


def get_delivery_states(warehouse: Warehouse) -> DataFrame:
    """Return every alert with its `delivered` flag, number of `attempts` and `last_status`."""
    posts_by_alert = warehouse.store(ALERT_POSTS).read().groupBy(*ALERT_KEY)
    states = posts_by_alert.agg(
        F.bool_or(F.col("status").between(200, 299)).alias("delivered"),
        F.count("*").alias("attempts"),
        F.max_by("status", "attempt").alias("last_status"),
    )
    alerts = warehouse.alerts.read().join(states, ALERT_KEY, "left")
    return alerts.fillna({"delivered": False, "attempts": 0})


def deliver_alerts(
    warehouse: Warehouse, sender: Sender | None, passes: int = 3
) -> CheckReport:
    """Post each pending alert once per pass and report the delivery state of all alerts.

    A failed alert does not block the others. The check fails if any attempted alert is still
    pending. If `sender` is None, nothing is posted.
    """
    for _ in range(passes if sender else 0):
        pending = get_delivery_states(warehouse).filter("NOT delivered")
        posts = pending.selectExpr(*ALERT_KEY, "attempts + 1 AS attempt", "body")
        if (results := stage(sender(posts), "posts")).isEmpty():
            break
        warehouse.store(ALERT_POSTS).append(results)

    states = get_delivery_states(warehouse).drop("message", "body")
    if failed_count := states.filter("attempts > 0 AND NOT delivered").count():
        log.error("%d alerts were posted and are still pending", failed_count)
    return CheckReport(states, ["alert_delivery"] if failed_count else [])
