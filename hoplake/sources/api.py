"""Page sources for a daily run: the live API or a replay of recorded responses."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Any, Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoplake.sources.http import Response, RetryPolicy, Transport, fetch_json, http_get
from hoplake.sources.parquet import PartitionedTable
from hoplake.sources.scratch import app_scratch_folder


class PagedApi(Protocol):
    def fetch(self, run_date: date) -> DataFrame:
        """Lazily fetch one row per page for `run_date`, with `url` and the `fetch_json` columns."""


@dataclass(frozen=True)
class LiveApi:
    """Fetches each `url` in `pages`, with at most `concurrency` requests in flight."""

    pages: DataFrame
    policy: RetryPolicy = RetryPolicy()
    concurrency: int = 16
    transport: Transport = http_get

    def fetch(self, run_date: date) -> DataFrame:
        urls = self.pages.select("url").distinct().repartition(self.concurrency, "url")
        return fetch_json(urls, self.policy, self.transport)


@dataclass(frozen=True)
class RecordedApi:
    """Replays recorded responses through the same retry logic as live requests.

    Successive attempts for a `url` and `run_date` receive its `responses` in `response_id` order,
    then time out once those are exhausted. No server is involved, so the default retry delay is 0.
    """

    responses: DataFrame
    policy: RetryPolicy = RetryPolicy(delay_s=0)

    def run_dates(self) -> list[date]:
        """Return the distinct recorded run dates in ascending order."""
        return sorted(
            row.run_date
            for row in self._by_date.select("run_date").distinct().collect()
        )

    def fetch(self, run_date: date) -> DataFrame:
        return self._replay(self._by_date.filter(F.col("run_date") == run_date))

    def fetch_all_dates(self) -> DataFrame:
        return self._replay(self._requests())

    @cached_property
    def _by_date(self) -> DataFrame:
        """Requests, written once and partitioned by date so each run scans only its partition."""
        spark = self.responses.sparkSession
        requests = self._requests()
        path = f"{app_scratch_folder(spark, 'recording')}/requests"
        table = PartitionedTable(spark, path, requests.schema, "run_date")
        table.overwrite(requests)
        return table.read()

    def _replay(self, requests: DataFrame) -> DataFrame:
        return fetch_json(requests, self.policy, _replay_response, consumed=["answers"])

    def _requests(self) -> DataFrame:
        # Responses beyond the attempt limit are never replayed. Spark discards them before
        # the shuffle, so a heavily skewed URL still produces one small row.
        attempt = F.row_number().over(
            Window.partitionBy("run_date", "url").orderBy("response_id")
        )
        response = F.struct("call", "status", "elapsed_ms", "body")
        return (
            self.responses.withColumn("call", attempt)
            .filter(F.col("call") <= self.policy.attempts)
            .groupBy("run_date", "url")
            .agg(F.sort_array(F.collect_list(response)).alias("answers"))
        )


def _replay_response(
    request: Mapping[str, Any], attempt: int, timeout_s: float
) -> Response:
    if attempt > len(request["answers"]):
        raise TimeoutError("the recording has ended")
    response = request["answers"][attempt - 1]
    if response["status"] is None or (response["elapsed_ms"] or 0) > timeout_s * 1000:
        raise TimeoutError("timed out")
    return Response(response["status"], response["body"])
