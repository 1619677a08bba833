"""Bronze payload audits, schema drift detection and reconciliation with downstream layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from hoplake.functions.logic import any_of
from hoplake.functions.payloads import (
    is_json,
    parse_json_objects,
    first_non_whitespace_char,
)
from hoplake.operators.columns import null_if_empty
from hoplake.operators.joins import union_all
from hoplake.plans.lake import BREWERIES, Dataset, Lake
from hoplake.schemas import RECORD_FIELDS, STRING

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"


def audit_payloads(pages: DataFrame, dataset: Dataset = BREWERIES) -> DataFrame:
    """Return the payload `kind` and the total and invalid silver record counts per `line_id`.

    `kind` is 'blank', 'array' (of objects), 'object', 'wrong_shape' (other valid JSON) or
    'broken' (malformed JSON). The last two produce one all-null record, which counts as invalid.
    """
    required_schema = StructType([dataset.schema[name] for name in dataset.required])

    def is_invalid(record):
        missing = [record[name].isNull() for name in dataset.required]
        if dataset.partition_by in dataset.required:
            missing.append(record[dataset.partition_by] == "")
        return any_of(missing)

    prefix = first_non_whitespace_char("payload")
    error_kind = F.when(is_json("payload"), "wrong_shape").otherwise("broken")
    parsed_kind = (
        F.when(prefix == "", "blank").when(prefix == "{", "object").otherwise("array")
    )

    def size_or_one(records):
        return F.coalesce(F.array_size(records), F.lit(1)).cast("long")

    return pages.withColumn(
        "parsed", parse_json_objects("payload", required_schema)
    ).select(
        "line_id",
        F.when(F.isnull("parsed"), error_kind).otherwise(parsed_kind).alias("kind"),
        size_or_one("parsed").alias("records"),
        size_or_one(F.filter("parsed", is_invalid)).alias("invalid_records"),
    )


def detect_schema_drift(
    pages: DataFrame, expected: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Return the record count and first `line_id` for each top-level field and JSON type.

    Expected fields absent from a record count as 'missing'. Duplicate keys use the last value.
    """
    # Parsing into a map casts every value to string, so "1" and 1 are indistinguishable. Prefix all
    # JSON strings, including keys, with a marker so a value's first character identifies its type.
    marked = F.regexp_replace("payload", _JSON_STRING, f'"{_STRING_MARKER}$1"')
    records = (
        pages.select("line_id", marked.alias("payload"))
        .select(
            "line_id",
            F.explode_outer(parse_json_objects("payload", MapType(STRING, STRING))),
        )
        .toDF("line_id", "record")
    )
    name = F.explode(
        F.array_union("names", F.lit([_STRING_MARKER + name for name in expected]))
    )
    fields = (
        records.select(
            "line_id",
            F.reverse(F.map_keys("record")).alias("names"),
            F.reverse(F.map_values("record")).alias("values"),
        )
        .withColumn("name", name)
        .withColumn("position", F.array_position("names", F.col("name")).cast("int"))
    )
    first_char = F.substring(F.get("values", F.col("position") - 1), 1, 1)
    json_type = (
        F.when(F.col("position") == 0, "missing")
        .when(F.isnull("first"), "null")
        .when(F.col("first") == _STRING_MARKER, "string")
        .when(F.col("first") == "{", "object")
        .when(F.col("first") == "[", "array")
        .when(F.col("first").isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        fields.withColumn("first", first_char)
        .groupBy(
            F.substr("name", F.lit(2)).alias("field_name"), json_type.alias("json_type")
        )
        .agg(F.count("*").alias("records"), F.min("line_id").alias("first_line_id"))
        .withColumn("in_schema", F.col("field_name").isin(*expected))
    )


def reconcile_layers(lake: Lake) -> DataFrame:
    """Compare bronze, silver and gold record counts for each partition.

    `distinct_ids` shows how much duplicate ids inflate the gold counts.
    """
    key = lake.dataset.partition_by
    bronze = lake.bronze.records(StructType([lake.dataset.schema[key]]))
    layer_counts = [
        null_if_empty(bronze, key)
        .groupBy(key)
        .agg(F.count("*").alias("bronze_records")),
        lake.silver.read()
        .groupBy(key)
        .agg(
            F.count("*").alias("silver_rows"),
            F.count_distinct("id").alias("distinct_ids"),
        ),
        lake.gold.read().groupBy(key).agg(F.sum("count").alias("gold_total")),
    ]
    count_cols = ("bronze_records", "silver_rows", "gold_total", "distinct_ids")
    bronze_records, silver_rows, gold_total, _ = map(F.col, count_cols)
    return (
        union_all(layer_counts)
        .groupBy(key)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols))
        .withColumn(
            "balanced", (bronze_records == silver_rows) & (silver_rows == gold_total)
        )
    )
