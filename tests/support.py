"""Helpers for building test tables and comparing results."""

import io
import itertools
import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hoplake.schemas import INPUT_TABLES
from hoplake.statements import statement

MIDNIGHT = datetime(2025, 2, 1)


def at(
    days: float = 0, hours: float = 0, minutes: float = 0, seconds: float = 0
) -> datetime:
    return MIDNIGHT + timedelta(
        days=days, hours=hours, minutes=minutes, seconds=seconds
    )


def record(id: str | None = "a", **overrides) -> dict:
    """Build a raw record from valid defaults, with `overrides` applied."""
    return {
        "id": id,
        "country": "C",
        "state": "S",
        "city": "T",
        "brewery_type": "micro",
        **overrides,
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the input table's schema. Missing fields are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for table_name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert rows are equal as multisets, allowing floating-point error. NaN equals NaN."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    result = connect_duckdb(data_dir).execute(statement(query_name))
    assert df.columns == [column[0] for column in result.description]
    assert_same_rows(df, result.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_task_metrics(
    spark: SparkSession, folder: Path, job: Callable[[], DataFrame]
) -> list[dict]:
    """Run a job and return per-task metrics from an event log written to a new `folder`."""
    folder.mkdir()
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        job().write.format("noop").mode("overwrite").save()
        sc.listenerBus().waitUntilEmpty(120_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    lines = (
        line
        for path in folder.rglob("events_*")
        for line in path.read_bytes().splitlines()
    )
    return [
        metrics for line in lines if (metrics := json.loads(line).get("Task Metrics"))
    ]


def measure_io_bytes(
    spark: SparkSession, folder: Path, job: Callable[[], DataFrame]
) -> int:
    """Run a job and return its total shuffle write, disk spill and output bytes."""
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + metrics["Disk Bytes Spilled"]
        + metrics["Output Metrics"]["Bytes Written"]
        for metrics in collect_task_metrics(spark, folder, job)
    )


@contextmanager
def stopping_after(
    owner: type, method: str, calls: int, surfaces_as: type[Exception] = RuntimeError
) -> Iterator[None]:
    """Inject a failure right after a method's n-th call and assert that the block raises."""
    original = getattr(owner, method)
    counter = itertools.count(1)

    def call_with_injected_failure(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == calls:
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        surfaces_as, match="stopped by"
    ):
        patch.setattr(owner, method, call_with_injected_failure)
        yield


def get_data_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map each data file under `folder` to its modification time, to detect rewrites."""
    files = Path(folder).rglob("part-*")
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def great_circle_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_a, lat_b, delta_lon = map(math.radians, (a[0], b[0], b[1] - a[1]))
    delta_lat = math.radians(b[0] - a[0])
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1.0, math.sqrt(math.sin(delta_lat / 2) ** 2 + lon_term)))
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> list[tuple]:
    """Return (node, smallest node in its component, component size) for each node."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value:.7g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted and type(got) is type(wanted)
