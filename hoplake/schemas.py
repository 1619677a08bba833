"""Schemas and field lists for the brewery directory and scheduler tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
# Timestamps are stored as UTC without a time zone, so results do not depend on the session's.
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*schemas: StructType, **types: DataType) -> StructType:
    """Concatenate the fields of `schemas` and append one nullable field per keyword argument."""
    fields = [field for schema in schemas for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in types.items()]
    )


# Fields of a brewery directory record, in column order.
RECORD_FIELDS = (
    "country",
    "id",
    "name",
    "brewery_type",
    "state_province",
    "state",
    "city",
    "street",
    "address_1",
    "address_2",
    "address_3",
    "postal_code",
    "phone",
    "website_url",
    "latitude",
    "longitude",
)
# Fields required for a record to be counted in gold.
REQUIRED_FIELDS = ("country", "id", "state", "city", "brewery_type")
CITY_KEYS = ("country", "state", "city")
GOLD_KEYS = (*CITY_KEYS, "brewery_type")

RECORD_SCHEMA = build_schema(**dict.fromkeys(RECORD_FIELDS, STRING))

INPUT_TABLES = {
    "api_responses": build_schema(
        response_id=LONG,
        run_date=DATE,
        url=STRING,
        status=INT,
        elapsed_ms=INT,
        body=STRING,
    ),
    "bronze_pages": build_schema(line_id=LONG, landed_at=TIMESTAMP_NTZ, payload=STRING),
    "brewery_records": RECORD_SCHEMA,
    "brewery_snapshots": build_schema(build_schema(snapshot_date=DATE), RECORD_SCHEMA),
    "brewery_updates": build_schema(
        build_schema(
            update_id=LONG,
            fetched_at=TIMESTAMP_NTZ,
            published_at=TIMESTAMP_NTZ,
            is_deleted=BOOLEAN,
        ),
        RECORD_SCHEMA,
    ),
    "dag": build_schema(
        dag_id=STRING,
        is_active=BOOLEAN,
        owners=STRING,
        last_parsed_time=TIMESTAMP_NTZ,
        is_paused=BOOLEAN,
        schedule_interval=STRING,
    ),
    "dag_run": build_schema(
        id=LONG,
        dag_id=STRING,
        execution_date=TIMESTAMP_NTZ,
        state=STRING,
        run_type=STRING,
        queued_at=TIMESTAMP_NTZ,
        start_date=TIMESTAMP_NTZ,
        end_date=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
    ),
    "task_instance": build_schema(
        dag_run_id=LONG,
        dag_id=STRING,
        task_id=STRING,
        state=STRING,
        try_number=INT,
        start_date=TIMESTAMP_NTZ,
        end_date=TIMESTAMP_NTZ,
    ),
    "task_edges": build_schema(
        dag_id=STRING, task_id=STRING, downstream_task_id=STRING
    ),
    "run_events": build_schema(
        event_id=LONG,
        dag_run_id=LONG,
        dag_id=STRING,
        execution_date=TIMESTAMP_NTZ,
        state=STRING,
        event_time=TIMESTAMP_NTZ,
        published_at=TIMESTAMP_NTZ,
    ),
}
