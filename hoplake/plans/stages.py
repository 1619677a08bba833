"""The four pipeline stages. Each reads only persisted data, so each can run independently."""

import logging
from datetime import date

from pyspark.sql import Observation
from pyspark.sql import functions as F

from hoplake.errors import FetchError
from hoplake.operators.gates import require_fields, require_non_empty
from hoplake.plans.lake import Lake
from hoplake.schemas import DATE, STRING, build_schema
from hoplake.sources.api import PagedApi
from hoplake.sources.http import FETCHED
from hoplake.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Source metadata that the bronze manifest records for each fetched page.
PAGE_ORIGIN_SCHEMA = build_schema(url=STRING, run_date=DATE)


@scratch_scope()
def ingest_bronze(lake: Lake, api: PagedApi, run_date: date) -> None:
    """Fetch all pages and overwrite bronze. If any fetch fails, raise and leave bronze unchanged.

    Responses are materialized first so that validating and writing them does not re-call the API.
    """
    failure = F.when(F.col("outcome") != FETCHED, F.concat_ws(": ", "url", "outcome"))
    metrics = F.struct(F.count("*"), F.count(failure), F.min(failure))
    observation = Observation()
    pages = materialize(
        api.fetch(run_date).observe(observation, metrics.alias("tally"))
    )
    total, failed, example = observation.get["tally"]
    if not total:
        raise FetchError(f"there are no pages to fetch for {run_date}")
    if failed:
        raise FetchError(
            f"{failed} of {total} pages were not fetched, such as {example}"
        )
    lake.bronze.land(
        pages.select(
            "url", F.lit(run_date).alias("run_date"), F.col("body").alias("payload")
        )
    )
    log.info("Landed %d pages in %s", total, lake.bronze.path)


def build_silver(lake: Lake) -> None:
    """Overwrite silver with refined bronze records. Raise before writing if there are none."""
    records = lake.bronze.records(lake.dataset.schema)
    require_non_empty(records, lake.bronze.path)
    lake.silver.overwrite(lake.dataset.refine(records))
    log.info("Wrote %s", lake.silver.path)


def validate_silver(lake: Lake) -> None:
    """Raise if any silver row is missing a required field. Does not modify the table."""
    require_fields(lake.silver.read(), lake.dataset.required, lake.silver.path)


def build_gold(lake: Lake) -> None:
    """Overwrite gold with counts from silver. Raise before writing if silver is empty."""
    silver = lake.silver.read()
    require_non_empty(silver, lake.silver.path)
    lake.gold.overwrite(lake.dataset.aggregate(silver))
    log.info("Wrote %s", lake.gold.path)
