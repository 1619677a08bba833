"""Fetch a DataFrame of URLs on the executors, with a timeout and bounded retries."""

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from http.client import HTTPException
from time import sleep
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from hoplake.schemas import INT, STRING, build_schema

log = logging.getLogger(__name__)

FETCHED = "fetched"
BAD_STATUS = "bad_status"
BAD_BODY = "bad_body"
EXHAUSTED = "exhausted"

RESULT_SCHEMA = build_schema(attempts=INT, status=INT, outcome=STRING, body=STRING)
# Return response bodies to Spark in small batches to limit per-task memory use.
_PAGES_PER_BATCH = 128


@dataclass(frozen=True)
class RetryPolicy:
    attempts: int = 3
    timeout_s: float = 5.0
    delay_s: float = 2.0

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("a request needs at least one attempt")


class Response(NamedTuple):
    status: int
    body: str | None


# Sends one request, given the request row, the 1-based attempt number and the timeout in seconds.
# Raises OSError if no response is received.
Transport = Callable[[Mapping[str, Any], int, float], Response]


def http_get(request: Mapping[str, Any], attempt: int, timeout_s: float) -> Response:
    """Send an HTTP GET request. `file:` URLs have no status code and are treated as 200."""
    headers = {"Accept": "application/json", "User-Agent": "hoplake"}
    try:
        with urlopen(
            Request(request["url"], headers=headers), timeout=timeout_s
        ) as response:
            status = response.status or 200
            content = response.read()
            charset = response.headers.get_content_charset("utf-8")
    except HTTPError as error:
        error.close()
        return Response(error.code, None)
    except (HTTPException, ValueError) as error:
        raise ConnectionError(repr(error)) from error
    try:
        return Response(
            status, content.decode(charset).removeprefix("\N{BYTE ORDER MARK}")
        )
    except (UnicodeDecodeError, LookupError):
        return Response(status, None)


def fetch_json(
    requests: DataFrame,
    policy: RetryPolicy = RetryPolicy(),
    transport: Transport = http_get,
    consumed: Sequence[str] = (),
) -> DataFrame:
    """Fetch each row's `url` and add `attempts`, `status`, `outcome` and `body` columns.

    Requests with no response or a status >= 400 are retried. Any other response is final, and the
    outcome is `fetched` only for status 200 with a valid JSON body. Failed requests are returned
    as rows. Each partition sends one request at a time, so the partitioning of `requests` controls
    server load. `consumed` columns are passed to the transport and dropped from the output.

    The result is lazy and every action resends the requests, so materialize it before reuse.
    """
    result_schema = to_arrow_schema(RESULT_SCHEMA)
    passthrough = requests.drop(*consumed).schema

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                pages = batch.slice(start, _PAGES_PER_BATCH)
                rows = [
                    _fetch_page(request, policy, transport)
                    for request in pages.to_pylist()
                ]
                results = pa.RecordBatch.from_pylist(rows, result_schema)
                columns = pages.select(passthrough.names).columns + results.columns
                yield pa.record_batch(
                    columns, names=passthrough.names + RESULT_SCHEMA.names
                )

    return requests.mapInArrow(
        fetch_partition, build_schema(passthrough, RESULT_SCHEMA)
    )


def _fetch_page(
    request: Mapping[str, Any], policy: RetryPolicy, transport: Transport
) -> dict:
    for attempt in range(1, policy.attempts + 1):
        if attempt > 1:
            sleep(policy.delay_s)
        try:
            status, body = transport(request, attempt, policy.timeout_s)
        except OSError as error:
            status, reason = None, f"no answer ({error})"
        else:
            if status < 400:
                outcome = (
                    BAD_STATUS
                    if status != 200
                    else FETCHED if _is_json(body) else BAD_BODY
                )
                body = body if outcome == FETCHED else None
                return {
                    "attempts": attempt,
                    "status": status,
                    "outcome": outcome,
                    "body": body,
                }
            reason = f"status {status}"
        log.warning(
            "Attempt %d of %d at %s: %s",
            attempt,
            policy.attempts,
            request["url"],
            reason,
        )
    return {
        "attempts": policy.attempts,
        "status": status,
        "outcome": EXHAUSTED,
        "body": None,
    }


def _is_json(body: str | None) -> bool:
    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    try:
        json.loads(body or "", parse_constant=reject_constant, parse_int=float)
    except (ValueError, RecursionError):
        return False
    return True
