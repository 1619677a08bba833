"""Gold star schema: daily count facts that reference location and type by stable surrogate keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.operators.columns import null_if_empty
from hoplake.operators.joins import skew_join
from hoplake.plans.lake import Lake
from hoplake.schemas import CITY_KEYS, DATE, GOLD_KEYS, LONG, STRING, build_schema
from hoplake.sources.parquet import PartitionedTable
from hoplake.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one member per distinct combination of `fields`, including nulls.

    The table is append-only. Each load writes new members to a separate partition, with surrogate
    keys above all existing ones, so keys are never changed or reused.
    """

    lake: Lake
    name: str
    fields: Sequence[str]

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    def members(self) -> DataFrame:
        """Return each member's `fields`, surrogate key and first loaded snapshot date."""
        return self._table.read().drop("load")

    def extend(self, df: DataFrame) -> None:
        """Append the members in `df` that are not yet in the dimension."""
        first_seen = F.min("snapshot_date").alias(f"{self.name}_first_seen")
        existing = self.members()
        incoming = df.groupBy(*self.fields).agg(first_seen)
        new_members = materialize(
            skew_join(incoming, existing, self.fields, "left_anti")
        )
        if new_members.isEmpty():
            return
        first_key = existing.agg(F.zeroifnull(F.max(self.key))).first()[0] + 1
        keys = {
            self.key: first_key + F.monotonically_increasing_id(),
            "load": F.lit(first_key),
        }
        self._table.overwrite_partitions(new_members.withColumns(keys))

    @property
    def _table(self) -> PartitionedTable:
        columns = dict.fromkeys(self.fields, STRING)
        columns |= {self.key: LONG, f"{self.name}_first_seen": DATE}
        return self.lake.table(
            f"dim_{self.name}", build_schema(**columns, load=LONG), "load"
        )


def dimension_tables(lake: Lake) -> tuple[Dimension, Dimension]:
    return Dimension(lake, "location", CITY_KEYS), Dimension(
        lake, "type", ["brewery_type"]
    )


def fact_table(lake: Lake) -> PartitionedTable:
    schema = build_schema(
        snapshot_date=DATE, location_key=LONG, type_key=LONG, count=LONG
    )
    return lake.table("fact_brewery_counts", schema, "snapshot_date")


@scratch_scope()
def load_pulls(lake: Lake, pulls: DataFrame) -> None:
    """Load one or more snapshots idempotently by overwriting their fact table partitions."""
    pulls = null_if_empty(pulls, "country")
    counts = materialize(pulls.groupBy("snapshot_date", *GOLD_KEYS).count())
    for dimension in dimension_tables(lake):
        dimension.extend(counts)
    for dimension in dimension_tables(lake):
        counts = skew_join(counts, dimension.members(), dimension.fields)
    fact_table(lake).overwrite_partitions(counts)


def read_facts_with_dimensions(lake: Lake) -> DataFrame:
    """Read the fact table joined to its location and type dimensions."""
    facts = fact_table(lake).read()
    for dimension in dimension_tables(lake):
        facts = skew_join(facts, dimension.members(), [dimension.key])
    keys = (dimension.key for dimension in dimension_tables(lake))
    return facts.select(
        "snapshot_date", *GOLD_KEYS, *keys, "location_first_seen", "count"
    )
