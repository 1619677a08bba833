"""Parse and validate the coordinates of raw records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.sphere import is_valid_point
from hoplake.functions.text import to_double

POINT = ("latitude", "longitude")


def with_point(records: DataFrame) -> DataFrame:
    """Replace the string coordinates with a `point` struct, which is null if they are invalid."""
    typed = records.withColumns({name: to_double(name) for name in POINT})
    return typed.withColumn(
        "point", F.when(is_valid_point(*POINT), F.struct(*POINT))
    ).drop(*POINT)


def located(records: DataFrame) -> DataFrame:
    """Return the records that have a valid point, with numeric `latitude` and `longitude`."""
    # Use inline to parse the strings only once; the optimizer would push a filter below the casts.
    points = F.when(F.isnotnull("point"), F.array("point"))
    return with_point(records).select("*", F.inline(points)).drop("point")


def sites(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate to one valid point per non-null id: the lowest by `latitude`, then `longitude`.

    Ids with no valid point are dropped. `aggregates` cover all rows of an id, geocoded or not.
    """
    records_with_id = with_point(records.filter(F.isnotnull("id")))
    deduplicated = records_with_id.groupBy("id").agg(
        F.min("point").alias("point"), *aggregates
    )
    return (
        deduplicated.filter(F.isnotnull("point")).select("*", "point.*").drop("point")
    )
