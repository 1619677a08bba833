"""Stage progress of a lake's daily runs, persisted alongside the data."""

import json
from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame

from hoplake.operators.columns import empty_dataframe
from hoplake.plans.lake import Lake
from hoplake.schemas import DATE, BOOLEAN, STRING, build_schema
from hoplake.sources import filesystem
from hoplake.sources.parquet import SIGNATURE_FILE

ENTRY_SCHEMA = build_schema(
    run_date=DATE, stage=STRING, finished=BOOLEAN, reason=STRING
)


class Stage(StrEnum):
    BRONZE = "bronze"
    SILVER = "silver"
    VALIDATION = "validation"
    GOLD = "gold"


@dataclass(frozen=True)
class Ledger:
    """Run state, stored as one JSON Lines file per run with a line per completed or failed stage.

    Runs share the layers, so a completed stage's output may since have been overwritten. Each run
    therefore also writes a signature file containing its run date to bronze and silver. Any write
    to a layer invalidates its signature, so an overwritten, merged or partially written layer has
    none.
    """

    lake: Lake

    def finished(self, run_date: date) -> list[Stage]:
        """Return the completed stages of a run, in order."""
        text = filesystem.read_text(self.lake.spark, self._file(run_date)) or ""
        # Ignore a final line with no trailing newline, as it was truncated by a crash.
        entries = [json.loads(line) for line in text.split("\n")[:-1]]
        return [Stage(entry["stage"]) for entry in entries if entry["finished"]]

    def record(
        self,
        run_date: date,
        finished: list[Stage],
        failed: Stage | None = None,
        reason: str | None = None,
    ) -> None:
        entries = [{"stage": stage, "finished": True} for stage in finished]
        if failed:
            entries.append({"stage": failed, "finished": False, "reason": reason})
        lines = (
            json.dumps({"run_date": run_date.isoformat(), **entry}) for entry in entries
        )
        text = "".join(f"{line}\n" for line in lines)
        filesystem.write_text(self.lake.spark, self._file(run_date), text)

    def entries(self) -> DataFrame:
        """Return the ledger entries of all runs as a DataFrame."""
        spark = self.lake.spark
        ledger_dir = f"{self.lake.root}/ledger"
        if not filesystem.exists(spark, ledger_dir):
            return empty_dataframe(spark, ENTRY_SCHEMA)
        return spark.read.schema(ENTRY_SCHEMA).json(ledger_dir)

    def sign(self, layer_path: str, run_date: date) -> None:
        signature_path = f"{layer_path}/{SIGNATURE_FILE}"
        filesystem.write_text(self.lake.spark, signature_path, run_date.isoformat())

    def is_signed(self, layer_path: str, run_date: date) -> bool:
        signature = filesystem.read_text(
            self.lake.spark, f"{layer_path}/{SIGNATURE_FILE}"
        )
        return signature == run_date.isoformat()

    def _file(self, run_date: date) -> str:
        return f"{self.lake.root}/ledger/{run_date.isoformat()}.json"
