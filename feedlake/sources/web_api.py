"""Fetch pages from paginated web APIs, processing feeds in parallel on the executors."""

import json
import math
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from itertools import batched
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlake.functions.json_parts import split
from feedlake.schemas import FEED

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Returns the response body for a feed and a cursor, or raises `OSError` or `HTTPException`.
Transport = Callable[[str, str], str]

_PAGES_PER_ARROW_BATCH = 64
_RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests to `url_template`, substituting `{feed}` and `{cursor}`."""

    url_template: str
    timeout_seconds: float = 5.0
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __call__(self, feed: str, cursor: str) -> str:
        url = self.url_template.format(
            feed=quote(feed, safe=""), cursor=quote(cursor, safe="")
        )
        request = Request(url, headers=dict(self.headers))
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read().decode()


def _is_retryable(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return (
            error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
            or error.code in _RETRYABLE_STATUSES
        )
    return True


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _decode_body(body: str) -> object:
    """Parse a JSON body, leaving records as strings if it exceeds `json` depth or size limits."""
    try:
        return json.loads(body, parse_constant=_reject_json_constant)
    except (RecursionError, ValueError) as error:
        if not isinstance(raw_fields := split(body), dict):
            raise ValueError(f"the response is no JSON object: {error}") from error
    cursor = json.loads(raw_fields.get("next_cursor", "null"))
    return {"records": split(raw_fields.get("records", "null")), "next_cursor": cursor}


def _parse_next_cursor(body: str) -> str:
    """Return the next cursor. Raise `ValueError` if the body is truncated or not a valid page."""
    page = _decode_body(body)
    if not isinstance(page, dict) or not isinstance(page.get("records"), list):
        raise ValueError("the response has no list of records")
    cursor = page.get("next_cursor")
    return (
        cursor
        if isinstance(cursor, str)
        else "" if cursor is None else json.dumps(cursor)
    )


@dataclass(frozen=True)
class WebPages:
    """Paginates each feed through `transport`, fetching up to `pages_per_batch` pages.

    Timeouts, server errors and truncated bodies are retried up to `retries` times with exponential
    backoff. A page that still fails produces a row with its `error` and stops only its own feed.
    `connections` sets the number of tasks, and therefore of concurrent requests. No feed is read
    beyond page number `max_pages`.
    """

    transport: Transport
    pages_per_batch: int = 100
    retries: int = 2
    pause_seconds: float = 1.0
    connections: int = 8
    max_pages: float = math.inf

    page_schema = (
        "pipeline_name STRING, page_cursor STRING, fetch_order BIGINT, next_cursor STRING, "
        "body STRING, attempts BIGINT, error STRING"
    )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch pages and return one row per page with its raw `body` and number of `attempts`."""
        schema = to_arrow_schema(StructType.fromDDL(self.page_schema))

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_requests = (
                request for batch in batches for request in batch.to_pylist()
            )
            pages = (
                page for request in partition_requests for page in self._follow(request)
            )
            for page_batch in batched(pages, _PAGES_PER_ARROW_BATCH):
                yield pa.RecordBatch.from_pylist(list(page_batch), schema)

        repartitioned = requests.repartitionByRange(
            self.connections, FEED
        ).sortWithinPartitions(FEED)
        return repartitioned.mapInArrow(fetch_partition, self.page_schema)

    def _follow(self, request: dict) -> Iterator[dict]:
        seen_cursors = set()
        while (
            len(seen_cursors) < self.pages_per_batch
            and request["fetch_order"] <= self.max_pages
        ):
            seen_cursors.add(request["page_cursor"])
            page = request | self._get(request[FEED], request["page_cursor"])
            yield page
            cursor = page.get("next_cursor")
            if not cursor or cursor in seen_cursors:
                return
            request = request | {
                "page_cursor": cursor,
                "fetch_order": page["fetch_order"] + 1,
            }

    def _get(self, feed: str, cursor: str) -> dict:
        attempts = 0
        while True:
            attempts += 1
            try:
                body = self.transport(feed, cursor)
                return {
                    "body": body,
                    "next_cursor": _parse_next_cursor(body),
                    "attempts": attempts,
                }
            except (OSError, HTTPException, ValueError) as error:
                if attempts > self.retries or not _is_retryable(error):
                    return {"error": repr(error), "attempts": attempts}
            time.sleep(self.pause_seconds * 2 ** (attempts - 1))
