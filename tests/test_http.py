import json
import logging
from datetime import date
from urllib.error import HTTPError

import pytest

from hoplake.sources import http
from hoplake.sources.api import LiveApi
from hoplake.sources.http import Response, RetryPolicy, http_get

PAGE = Response(200, "[]")


def make_fake_transport(*responses):
    def transport(request, attempt, timeout_s):
        if responses[attempt - 1] is None:
            raise TimeoutError
        return responses[attempt - 1]

    return transport


@pytest.mark.parametrize(
    "answers, status, outcome, failed_attempts",
    [
        ([PAGE], 200, "fetched", 0),
        ([None, Response(500, ""), PAGE], 200, "fetched", 2),
        ([Response(404, "{}")] * 3, 404, "exhausted", 3),
        ([Response(429, ""), None, None], None, "exhausted", 3),
        ([Response(204, "[]")], 204, "bad_status", 0),
        ([Response(200, "<html>")], 200, "bad_body", 0),
        ([Response(200, "[NaN]")], 200, "bad_body", 0),
        ([None, Response(200, None)], 200, "bad_body", 1),
    ],
)
def test_fetch_retries_with_delay_and_logs_failures(
    monkeypatch, caplog, answers, status, outcome, failed_attempts
):
    delays = []
    monkeypatch.setattr(http, "sleep", delays.append)
    with caplog.at_level(logging.WARNING):
        result = http._fetch_page(
            {"url": "u"}, RetryPolicy(), make_fake_transport(*answers)
        )

    assert (result["status"], result["outcome"]) == (status, outcome)
    assert result["attempts"] == len(answers)
    assert delays == [2.0] * (len(answers) - 1)
    assert len(caplog.records) == failed_attempts


def test_http_get_returns_error_status_as_response_and_forwards_timeout(monkeypatch):
    def raise_http_error(request, timeout):
        assert timeout == 5
        raise HTTPError(request.full_url, 503, "busy", None, None)

    monkeypatch.setattr(http, "urlopen", raise_http_error)
    assert http_get({"url": "https://api.example/1"}, 1, 5) == Response(503, None)


def test_live_pages_are_fetched_on_executors_and_fail_independently(spark, tmp_path):
    bodies = {
        tmp_path / f"{page}.json": json.dumps([{"id": f"é{page}"}])
        for page in range(300)
    }
    for path, body in bodies.items():
        path.write_text(body, encoding="utf-8-sig")
    urls = [path.as_uri() for path in bodies] + [
        (tmp_path / "missing").as_uri(),
        "not a url",
    ]
    pages_df = spark.createDataFrame([(url,) for url in urls * 2], "url string")

    rows = (
        LiveApi(pages_df, RetryPolicy(delay_s=0), concurrency=2)
        .fetch(date(2025, 2, 1))
        .collect()
    )

    assert sorted(row.body for row in rows if row.outcome == "fetched") == sorted(
        bodies.values()
    )
    assert [row.attempts for row in rows if row.outcome == "exhausted"] == [3, 3]
