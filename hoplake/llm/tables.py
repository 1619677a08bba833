"""Schemas and loader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.schemas import LONG, STRING, build_schema

CORPUS_TABLES = {
    "documents": build_schema(
        doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
    ),
    "labels": build_schema(doc_id=LONG, toxic=LONG),
    "benchmark": build_schema(item_id=LONG, text=STRING),
    "pages": build_schema(page_id=LONG, url=STRING, html=STRING),
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` (a file or directory) with the table's declared schema."""
    return spark.read.schema(CORPUS_TABLES[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )
