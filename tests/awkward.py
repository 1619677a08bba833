"""Small random tables dominated by nulls, ties, duplicates and boundary values.

All data, including the malformed payloads, is synthetic. Values are drawn from small pools to
force key collisions. Timestamps span a year boundary and New York's DST gap in March.
"""

import json
import random
from datetime import date, datetime, timedelta

from hoplake.schemas import RECORD_FIELDS

_FIELD_VALUE_POOLS = {
    "country": ["Veldoria"] * 6
    + ["01", "a/b=c%d", " veldoria", "Ölvenia", "Ölvenia", "", None],
    "state": ["North"] * 4 + ["north  east", "", None],
    "city": ["Port"] * 4 + ["PORT ", "港", " ", "", None],
    "brewery_type": ["micro", "micro", "closed", "Micro", "cidery", "", None],
    "name": [
        "Old Mill Brewery",
        "OLD MILL BREWERY",
        "The Old Mill Brewery",
        "ab",
        "🍺🍺🍺",
        None,
    ],
    "street": ["1 Main St", "1 main st ", "2 High Rd", "", None],
    "address_1": ["1 Main St", " 1 MAIN ST", "line\nbreak", " ", None, None, None],
    "postal_code": ["01234", "99999", "", None],
    "phone": ["(555) 010-0001", "5550100001", "5550100002", "0000000", "12"]
    + [None] * 20,
    "website_url": [
        "HTTP://www.a.example/x",
        " a.example:80",
        "https://www.www.b.example?q",
        "http://",
        "soon",
        "a.example\n",
        None,
    ],
}
_EDGE_CASE_COORDINATES = [
    ("0", "0"),
    ("0", "3.5"),
    ("NaN", "1"),
    ("1", "-Infinity"),
    ("1,5", "2"),
    ("", "2"),
    (None, "2"),
    ("90.01", "0"),
    (" 1.25e1\t", "7"),
    ("12.5", "7.0"),
]
_STATES = (
    ["success"] * 3 + ["failed"] * 3 + ["running"] * 2 + ["queued", "FAILED", None]
)
_WORKFLOWS = ["etl", "etl", "ETL", "sync", "", "uncatalogued", None]
_TASKS = ["a", "b", "c", "d", "e"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "api_responses": _make_responses(rng),
        "bronze_pages": _make_pages(rng),
        "brewery_records": _with_duplicates(
            rng, [_make_record(rng, ids=120) for _ in range(300)]
        ),
        "brewery_snapshots": _make_snapshots(rng),
        "brewery_updates": _with_duplicates(
            rng, [_make_update(rng, i) for i in range(120)]
        ),
        "dag": _make_catalog(rng),
        "dag_run": [_make_run(rng, i) for i in range(200)],
        "task_instance": _make_task_instances(rng),
        "task_edges": _make_task_edges(rng),
        "run_events": _with_duplicates(rng, [_make_event(rng, i) for i in range(250)]),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 4)


def _maybe_null(rng: random.Random, value):
    return value if rng.random() < 0.85 else None


def _random_timestamp(rng: random.Random) -> datetime:
    start = rng.choice(
        [datetime(2024, 12, 31, 22), datetime(2025, 3, 9), datetime(2025, 3, 2)]
    )
    return start + timedelta(
        hours=rng.choice([0, 1, 2, 3, 8, 14, 26]),
        minutes=rng.choice([0, 0, 30]),
        microseconds=rng.choice([0, 0, 1]),
    )


def _random_time_range(rng: random.Random) -> dict:
    start = _random_timestamp(rng)
    duration = timedelta(seconds=rng.choice([-5, 0, 0.25, 1800, 3600, 7200, 200_000]))
    return {
        "start_date": _maybe_null(rng, start),
        "end_date": _maybe_null(rng, start + duration),
    }


def _make_record(rng: random.Random, ids: int) -> dict:
    wrapped_longitude = (rng.uniform(179.99, 180.01) + 180) % 360 - 180
    near_date_line = (
        f"{rng.uniform(-18.005, -17.995):.6f}",
        f"{wrapped_longitude:.6f}",
    )
    latitude, longitude = (
        near_date_line if rng.random() < 0.6 else rng.choice(_EDGE_CASE_COORDINATES)
    )
    return {
        **dict.fromkeys(RECORD_FIELDS),
        **{name: rng.choice(pool) for name, pool in _FIELD_VALUE_POOLS.items()},
        "id": rng.choice([f"id{rng.randrange(ids)}"] * 18 + ["", None]),
        "latitude": latitude,
        "longitude": longitude,
    }


def _make_update(rng: random.Random, update_id: int) -> dict:
    fetched_at = _random_timestamp(rng)
    return {
        **_make_record(rng, ids=150),
        "update_id": update_id,
        "fetched_at": fetched_at,
        "published_at": fetched_at
        + timedelta(minutes=rng.choice([0, 10, 11, 200_000])),
        "is_deleted": rng.random() < 0.3,
    }


def _make_snapshots(rng: random.Random) -> list[dict]:
    versions = [_make_record(rng, ids=25) for _ in range(40)]
    snapshot_dates = [date(2025, 2, day) for day in (1, 2, 4, 5, 9)]
    rows = [
        {**row, "snapshot_date": day}
        for day in snapshot_dates
        for row in rng.sample(versions, 28)
    ]
    return _with_duplicates(rng, rows)


def _make_pages(rng: random.Random) -> list[dict]:
    def make_raw_record() -> dict:
        unknown_fields = {"tags": [1], "open": True, "hours": {}}
        extra_fields = rng.choice([{}, {"ID": "x"}, {"phone": 5550100}, unknown_fields])
        sampled_fields = {
            key: value
            for key, value in _make_record(rng, ids=50).items()
            if rng.random() < 0.95
        }
        return {**sampled_fields, **extra_fields, "address_3": 'a "quoted" \\ word'}

    payloads = [
        json.dumps([make_raw_record() for _ in range(5)], ensure_ascii=i % 2)
        for i in range(20)
    ]
    payloads += [payloads[0], payloads[1][:-9], payloads[2] + payloads[3]]
    payloads += [f" {json.dumps(make_raw_record())}"]
    payloads += [
        "",
        " \t",
        "[]",
        "[{}]",
        "null",
        "3",
        '"text"',
        "<html>",
        "{'id': 'a'}",
    ]
    payloads += [
        '[{"id":"a"},null]',
        '[{"id":"a"},1]',
        '[[{"id":"a"}]]',
        '{"id":"a"},{"id":"b"}',
    ]
    return [
        {"line_id": line_id, "landed_at": _random_timestamp(rng), "payload": payload}
        for line_id, payload in enumerate(payloads)
    ]


def _make_responses(rng: random.Random) -> list[dict]:
    def make_page(**overrides) -> str:
        location = {"country": "01", "state": "", "city": rng.choice("TU")}
        valid_record = {"id": "a", **location, "brewery_type": "x"}
        return json.dumps(
            [valid_record, {**valid_record, **overrides}], indent=rng.choice([None, 2])
        )

    timed_out = (200, 5001, make_page())
    no_response = (None, None, None)
    daily_responses = [
        {
            "p": [(204, 1, make_page()), (200, 1, make_page())],
            "q": [(200, 1, make_page())],
        },
        {"p": [(200, 1, "[]")], "q": [(200, 1, "[]")]},
        {
            "p": [timed_out, (400, 1, ""), (200, 5000, make_page())],
            "q": [(200, None, make_page()), (500, 1, "")],
        },
        {
            "p": [no_response, timed_out, (503, 1, ""), (200, 1, make_page())],
            "q": [(500, 1, "")],
            "r": [(200, 1, "[")],
        },
        {"p": [(200, 1, make_page(country=""))], "q": [(200, 1, "null")]},
        {"p": [(200, 1, make_page(country="a/b"))]},
        {"p": [(200, 1, '{"message": "busy"}')], "P": [(200, 1, make_page())]},
        {"p": [(200, 1, None)]},
    ]
    rows = [
        dict(
            run_date=date(2025, 2, day),
            url=url,
            status=status,
            elapsed_ms=elapsed_ms,
            body=body,
        )
        for day, responses_by_url in enumerate(daily_responses, start=1)
        for url, responses in responses_by_url.items()
        for status, elapsed_ms, body in responses
    ]
    return [
        {**row, "response_id": response_id} for response_id, row in enumerate(rows)
    ][::-1]


def _make_catalog(rng: random.Random) -> list[dict]:
    owners_by_dag = {
        "etl": " a , b,a,,B",
        "ETL": None,
        "sync": " , ",
        "": "a b",
        "idle": "b",
    }
    return [
        {
            "dag_id": dag_id,
            "owners": owners,
            "is_active": dag_id == "etl" or rng.choice([True, True, False, None]),
            "is_paused": None if dag_id == "etl" else rng.choice([False, False, True]),
            "schedule_interval": "@weekly" if dag_id == "" else "@daily",
            "last_parsed_time": _maybe_null(rng, _random_timestamp(rng)),
        }
        for dag_id, owners in owners_by_dag.items()
    ]


def _make_run(rng: random.Random, run_id: int) -> dict:
    period_boundaries = [datetime(2025, 2, day, 8, 4, 20, 290_000) for day in (5, 13)]
    return {
        "id": run_id,
        "dag_id": rng.choice(_WORKFLOWS),
        "execution_date": (
            period_boundaries[run_id]
            if run_id < 2
            else _maybe_null(rng, _random_timestamp(rng))
        ),
        "state": rng.choice(_STATES),
        "run_type": rng.choice(["manual", "scheduled", None]),
        "queued_at": _maybe_null(rng, _random_timestamp(rng)),
        "updated_at": _maybe_null(rng, _random_timestamp(rng)),
        **_random_time_range(rng),
    }


def _make_task_instances(rng: random.Random) -> list[dict]:
    return [
        {
            "dag_run_id": run_id,
            "dag_id": ["etl", "sync", "ETL"][run_id % 3] if rng.random() < 0.95 else "",
            "task_id": task_id,
            "state": rng.choice(_STATES),
            "try_number": rng.choice([1, 2, None]),
            **_random_time_range(rng),
        }
        for run_id in range(40)
        for task_id in _TASKS
        if rng.random() < 0.75
    ]


def _make_task_edges(rng: random.Random) -> list[dict]:
    acyclic = [("etl", *sorted(rng.sample(_TASKS, 2))) for _ in range(8)]
    cyclic = [("sync", src, dst) for src, dst in ["ab", "bc", "ca", "cd", "ee"]]
    return [
        dict(dag_id=dag_id, task_id=src, downstream_task_id=dst)
        for dag_id, src, dst in acyclic + cyclic
    ]


def _make_event(rng: random.Random, event_id: int) -> dict:
    return {
        "event_id": event_id,
        "dag_run_id": rng.choice([rng.randrange(190, 215), 7, -3, 5_000_000]),
        "dag_id": rng.choice(_WORKFLOWS),
        "execution_date": _maybe_null(rng, _random_timestamp(rng)),
        "state": rng.choice(_STATES),
        "event_time": _random_timestamp(rng),
        "published_at": _random_timestamp(rng),
    }
