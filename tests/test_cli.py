import json

import pyarrow.parquet as pq
import pytest

from hoplake.cli import main
from tests.support import make_arrow_table, assert_same_rows, at, make_input_df, record


@pytest.fixture
def run(spark, lake):
    return lambda *args: main([*map(str, args), "--lake", lake.root], spark)


def write_page(folder, name, records):
    (folder / name).write_text(json.dumps(records, indent=2))
    return (folder / name).as_uri()


def table(path, schema_name, rows):
    pq.write_table(make_arrow_table(schema_name, rows), path)
    return path


def test_each_stage_runs_as_separate_command(run, lake, tmp_path, caplog, capsys):
    assert run("silver") == 1
    assert (
        run("bronze", "--url", write_page(tmp_path, "1", [record(), record(city=None)]))
        == 0
    )
    assert run("silver") == 0
    assert run("validate") == 1
    assert f"1 rows of {lake.silver.path}" in caplog.text
    assert run("gold") == 0
    assert run("sql", "SELECT sum(count) * 111 FROM gold_brewery_counts") == 0
    assert "222" in capsys.readouterr().out


def test_refresh_then_apply_updates(run, lake, tmp_path):
    urls = [write_page(tmp_path, name, [record(name)]) for name in "ab"]
    (tmp_path / "urls").write_text("\n\n".join(urls))
    tombstone = {"id": "a", "update_id": 1, "fetched_at": at(), "is_deleted": True}

    assert run("refresh", "--url-file", tmp_path / "urls", "--date", "2025-02-10") == 0
    assert run("restart", "--date", "2025-02-10") == 0
    assert run("restart", "--date", "2025-02-11") == 1
    assert run("ledger") == 0
    assert (
        run(
            "apply-updates", table(tmp_path / "updates", "brewery_updates", [tombstone])
        )
        == 0
    )
    assert_same_rows(lake.gold.read(), [("C", "S", "T", "micro", 1)])


def test_quarantine_publishes_valid_records(run, lake, tmp_path):
    page_row = {"line_id": 1, "payload": json.dumps([record(), record(None)])}
    assert run("quarantine", table(tmp_path / "pages", "bronze_pages", [page_row])) == 0
    assert (lake.silver.read().count(), lake.quarantine.read().count()) == (1, 1)


def test_stale_snapshot_is_rejected_before_overwriting_data(run, lake, tmp_path):
    new_path, old_path = (
        table(tmp_path / name, "brewery_records", [record(name=name)]) for name in "no"
    )
    assert run("load-pull", new_path, "--date", "2025-02-10") == 0
    assert run("load-pull", old_path, "--date", "2025-02-09") == 1
    assert run("compact", "--rows-per-file", 10) == 0
    assert_same_rows(lake.silver.read().select("name"), [("n",)])


def test_stream_processes_available_data_and_stops(spark, run, lake, tmp_path):
    make_input_df(spark, "brewery_records", [record()] * 2).write.parquet(
        str(tmp_path / "inbox")
    )
    assert run("stream", "gold_counts", "--inbox", tmp_path / "inbox") == 0
    assert run("stream-result", "gold_counts", "--out", tmp_path / "out") == 0
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out").select("count"), [(2,)])
