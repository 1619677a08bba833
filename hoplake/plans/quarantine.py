"""A bronze-to-gold pipeline that quarantines invalid records instead of failing the run."""

from pyspark.sql import DataFrame

from hoplake.operators.gates import filter_valid_rows, filter_invalid_rows
from hoplake.operators.grouping import count_tables_by
from hoplake.plans.lake import Lake
from hoplake.plans.stages import validate_silver
from hoplake.sources.raw import parse_pages
from hoplake.sources.scratch import materialize, scratch_scope


@scratch_scope()
def publish_with_quarantine(lake: Lake, pages: DataFrame) -> None:
    """Overwrite quarantine, silver and gold from `pages`, which must have `line_id` and `payload`.

    Each record is written to exactly one of silver and quarantine. Quarantined records include
    their `line_id` and the names of their missing fields.
    """
    dataset = lake.dataset
    # Parsing is the expensive step, so materialize the result once for both outputs.
    records = parse_pages(pages.select("line_id", "payload"), dataset.schema)
    records = materialize(dataset.refine(records))
    lake.quarantine.overwrite(filter_invalid_rows(records, dataset.required))
    lake.silver.overwrite(filter_valid_rows(records, dataset.required))
    validate_silver(lake)
    lake.gold.overwrite(dataset.aggregate(lake.silver.read()))


def quarantine_summary(lake: Lake) -> DataFrame:
    """Count the silver, quarantine and gold rows by the dataset's partition column."""
    tables = {
        "silver_rows": lake.silver.read(),
        "quarantined_rows": lake.quarantine.read(),
        "gold_rows": lake.gold.read(),
    }
    return count_tables_by(tables, [lake.dataset.partition_by])
