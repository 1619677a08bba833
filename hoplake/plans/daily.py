"""The daily pipeline: bronze, silver, validation and gold, stopping at the first failure."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hoplake.errors import InvalidRowsError, StageError, StaleLayerError
from hoplake.operators.grouping import count_tables_by
from hoplake.plans import stages
from hoplake.plans.lake import Lake
from hoplake.plans.ledger import Ledger, Stage
from hoplake.schemas import DATE, LONG, STRING, build_schema
from hoplake.sources.api import PagedApi
from hoplake.sources.parquet import PartitionedTable

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = build_schema(
    run_date=DATE, failed_stage=STRING, reason=STRING, invalid_rows=LONG
)
RUN_REPORT_SCHEMA = build_schema(
    OUTCOME_SCHEMA, bronze_pages=LONG, silver_rows=LONG, gold_rows=LONG
)


@dataclass(frozen=True)
class RunOutcome:
    """The result of a pipeline run. `invalid_rows` is None unless validation ran."""

    run_date: date
    failed_stage: str | None = None
    reason: str | None = None
    invalid_rows: int | None = None


def refresh(
    lake: Lake, api: PagedApi, run_date: date, until: Stage = Stage.GOLD
) -> RunOutcome:
    """Run the pipeline for `run_date` from the first stage up to and including `until`.

    A failed fetch leaves all three layers unchanged, and an empty bronze leaves silver and gold
    unchanged. A failed validation keeps the new silver for inspection and leaves gold unchanged.
    """
    Ledger(lake).record(run_date, [])
    return _run_pending_stages(lake, api, run_date, [], until)


def restart(lake: Lake, run_date: date) -> RunOutcome:
    """Resume a run from its first incomplete stage, using only persisted state.

    Nothing is fetched and no completed layer is rewritten, so restarting a completed run is a
    no-op. Use `refresh` if the run never landed bronze or its layers have since been overwritten.
    """
    completed_stages = Ledger(lake).finished(run_date)
    if Stage.BRONZE not in completed_stages:
        log.error("The run of %s cannot be restarted: it landed no bronze", run_date)
        return RunOutcome(run_date, Stage.BRONZE.value, "the run landed no bronze")
    return _run_pending_stages(lake, None, run_date, completed_stages, Stage.GOLD)


def backfill(lake: Lake, api: PagedApi, run_dates: Iterable[date]) -> list[RunOutcome]:
    """Refresh each date in order and write its run report. A failure does not stop later dates."""
    outcomes = []
    for run_date in sorted(run_dates):
        outcomes.append(refresh(lake, api, run_date))
        write_run_report(lake, outcomes[-1])
    return outcomes


def run_reports(lake: Lake) -> PartitionedTable:
    return lake.table("run_reports", RUN_REPORT_SCHEMA, partition_by="run_date")


def write_run_report(lake: Lake, outcome: RunOutcome) -> None:
    """Write the run outcome and each layer's row count to the report partition for the run date."""
    row_counts = count_tables_by(
        {
            "bronze_pages": lake.bronze.pages(),
            "silver_rows": lake.silver.read(),
            "gold_rows": lake.gold.read(),
        }
    )
    outcome_columns = {
        c.name: F.lit(getattr(outcome, c.name)).cast(c.dataType) for c in OUTCOME_SCHEMA
    }
    run_reports(lake).overwrite_partitions(row_counts.withColumns(outcome_columns))


def _run_pending_stages(
    lake: Lake,
    api: PagedApi | None,
    run_date: date,
    completed_stages: list[Stage],
    until: Stage,
) -> RunOutcome:
    ledger = Ledger(lake)
    stage_order = list(Stage)
    for stage in stage_order[len(completed_stages) : stage_order.index(until) + 1]:
        try:
            _run_stage(stage, ledger, api, run_date)
        except (StageError, PySparkException, Py4JJavaError) as error:
            log.error("The run of %s failed at %s: %s", run_date, stage, error)
            ledger.record(run_date, completed_stages, failed=stage, reason=str(error))
            return RunOutcome(
                run_date,
                stage.value,
                str(error),
                _get_invalid_row_count(completed_stages, error),
            )
        completed_stages = [*completed_stages, stage]
        ledger.record(run_date, completed_stages)
    return RunOutcome(run_date, invalid_rows=_get_invalid_row_count(completed_stages))


def _run_stage(
    stage: Stage, ledger: Ledger, api: PagedApi | None, run_date: date
) -> None:
    lake = ledger.lake
    if stage is Stage.BRONZE:
        stages.ingest_bronze(lake, api, run_date)
        ledger.sign(lake.bronze.pages_path, run_date)
        return

    source_path = lake.bronze.pages_path if stage is Stage.SILVER else lake.silver.path
    if not ledger.is_signed(source_path, run_date):
        raise StaleLayerError(f"{source_path} no longer holds the data of {run_date}")
    if stage is Stage.SILVER:
        stages.build_silver(lake)
        ledger.sign(lake.silver.path, run_date)
    elif stage is Stage.VALIDATION:
        stages.validate_silver(lake)
    else:
        stages.build_gold(lake)


def _get_invalid_row_count(
    completed_stages: list[Stage], error: Exception | None = None
) -> int | None:
    if isinstance(error, InvalidRowsError):
        return error.invalid_rows
    return 0 if Stage.VALIDATION in completed_stages else None
