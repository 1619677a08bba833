"""Pipeline that turns raw documents into training shards.

Language ID, near-duplicate removal, benchmark decontamination, source mixing and sharding run in
that order. Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus
tables. Its output is materialized as Parquet and read back as the next stage's `docs`.

Every stage processes the full text and preserves all input columns, except that the last stage
overwrites `shard` and `slot`. Empty input produces empty output. Duplicate rows are treated
identically until the second stage deduplicates them, and ties are broken by a row hash.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.llm import decontamination, language_id, mixing, sharding, simhash
from hoplake.llm.queries import MIX_CONFIG, SIMHASH_CONFIG, NUM_SHARDS
from hoplake.llm.tables import load
from hoplake.sources.scratch import materialize_large


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no corpus language, such as null texts or texts without letters.

    The classifier is trained on rows with a `lang` label. Without labels, all rows are dropped.
    """
    return language_id.filter_by_language_score(
        docs, language_id.fit_language_classifier(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest `doc_id` in each group."""
    return simhash.drop_near_duplicates(docs, SIMHASH_CONFIG)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources (including null) weighted by sqrt(size), dropping surplus documents."""
    return mixing.mix_sources(
        docs, mixing.compute_temperature_weights(docs, with_unrounded=True), MIX_CONFIG
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign `shard` and `slot` in storage order, so each shard preserves the source mix."""
    # File numbers gain a sixth digit at 100,000, so sort by file name length first.
    storage_order = F.struct(
        F.length(F.input_file_name()).alias("name_length"),
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    return sharding.assign_shards(docs, NUM_SHARDS, order=storage_order)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the remaining documents with their `shard` and `slot`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize_large(stage(spark, docs, sf_dir))
    return docs
