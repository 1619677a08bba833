"""Raw JSON pages, stored one per line in a directory of text files."""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoplake.functions.payloads import parse_json_objects, quote_numbers, to_single_line
from hoplake.operators.columns import empty_dataframe
from hoplake.operators.joins import skew_join
from hoplake.schemas import STRING, build_schema
from hoplake.sources import filesystem


def parse_pages(pages: DataFrame, schema: StructType) -> DataFrame:
    """Parse each `payload` with `schema` and explode it into records, keeping the other columns.

    An array of objects yields one record per element, a single object yields one, and a blank line
    or `[]` yields none. Anything else yields one all-null record, so that validation catches the
    malformed payload. Unknown fields are ignored, missing fields are null, field names are
    case-sensitive and numbers keep their original text.
    """
    pages = pages.withColumn("payload", quote_numbers("payload"))
    return pages.select(
        *(name for name in pages.columns if name != "payload"),
        _parse_records_expr(schema),
    )


@lru_cache
def _parse_records_expr(schema: StructType) -> Column:
    """Build the parsing expression. Cached to avoid hundreds of JVM calls on every run."""
    return F.inline(
        F.coalesce(
            parse_json_objects("payload", schema), F.array(F.lit(None).cast(schema))
        )
    )


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read records from JSON files that contain one page per line; see `parse_pages`."""
    return parse_pages(
        spark.read.text(path).select(F.col("value").alias("payload")), schema
    )


@dataclass(frozen=True)
class RawSnapshot:
    """The latest complete set of pages, stored with no schema applied.

    `<path>/content=pages` contains the raw pages. `<path>/content=manifest` contains each page's
    source metadata and references the page by its SHA-256 hash.
    """

    spark: SparkSession
    path: str

    @property
    def pages_path(self) -> str:
        return f"{self.path}/content=pages"

    def land(self, pages: DataFrame) -> None:
        """Overwrite the snapshot with `payload`, writing all other columns to the manifest.

        A static overwrite would clear the directory before the first task runs. In dynamic mode
        Spark stages the output and swaps it in at commit, so a failed job changes nothing.
        """
        metadata_cols = [name for name in pages.columns if name != "payload"]
        entry = F.to_json(
            F.struct(*metadata_cols, F.sha2("payload", 256).alias("sha256"))
        )
        lines = F.stack(F.lit(2), F.lit("pages"), "payload", F.lit("manifest"), entry)
        (
            pages.withColumn("payload", to_single_line("payload"))
            .select(lines.alias("content", "line"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("content")
            .text(self.path)
        )

    def pages(self) -> DataFrame:
        """Return one `payload` per stored page, or no rows if nothing has landed yet."""
        return self._lines(self.pages_path).toDF("payload")

    def records(self, schema: StructType) -> DataFrame:
        if not filesystem.exists(self.spark, self.pages_path):
            return empty_dataframe(self.spark, schema)
        return read_json(self.spark, self.pages_path, schema)

    def pages_with_origin(self, metadata_schema: StructType) -> DataFrame:
        """Return each page's `payload` with its `metadata_schema` columns from the manifest."""
        entries = self._lines(f"{self.path}/content=manifest")
        entry = F.from_json("value", build_schema(metadata_schema, sha256=STRING))
        manifest = entries.select(entry.alias("entry")).select("entry.*")
        payloads = self.pages().withColumn("sha256", F.sha2("payload", 256))
        return skew_join(
            manifest, payloads.dropDuplicates(["sha256"]), ["sha256"]
        ).drop("sha256")

    def _lines(self, path: str) -> DataFrame:
        if not filesystem.exists(self.spark, path):
            return empty_dataframe(self.spark, build_schema(value=STRING))
        return self.spark.read.text(path)
