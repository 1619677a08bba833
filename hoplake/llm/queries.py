"""Run the corpus operators with their production settings on a directory of tables."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.llm import language_id, mixing, sharding, toxicity, url_filter
from hoplake.llm.decontamination import find_contamination
from hoplake.llm.line_dedup import dedup_lines
from hoplake.llm.line_frequency import remove_frequent_lines
from hoplake.llm.ngram_scoring import score_documents
from hoplake.llm.simhash import SimHashConfig, label_near_duplicates
from hoplake.llm.tables import load
from hoplake.llm.text_statistics import too_short_or_repetitive, with_text_statistics

TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 8
SIMHASH_CONFIG = SimHashConfig(shingle_words=4, max_distance=4)
MIX_CONFIG = mixing.PfairConfig(max_idle_share=0.02)
# Action, host and path of each URL rule.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and offending sentences, holding out a third of labels."""
    docs = load(spark, data_dir, "documents")
    held_out = _is_held_out(folds=3, fold=1)
    model = toxicity.fit_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out, "score", predicted, "offending")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(load(spark, data_dir, "documents").select("doc_id", "text"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, keeping identical texts together."""
    digests = load(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        sharding.text_digest().alias("digest"),
    )
    return sharding.assign_shards(
        digests, NUM_SHARDS, F.col("size"), F.col("digest")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    held_out = _is_held_out(folds=5, fold=1)
    return score_documents(load(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, based on the rule matching its URL or an alias."""
    rules = pa.table(list(zip(*URL_RULES)), names=["action", "host", "path"])
    verdicts = url_filter.apply_url_rules(
        load(spark, data_dir, "pages"), spark.createDataFrame(rules)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "decided_by")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the length, repetition and per-source boilerplate filters."""
    docs_with_stats = with_text_statistics(load(spark, data_dir, "documents"))
    failed = too_short_or_repetitive()
    return remove_frequent_lines(docs_with_stats, host="source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.col("depleted")).alias("kept"),
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "kept_share",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents slots in a mix that weights each source by the square root of its size."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.schedule_sources(
        docs, mixing.compute_temperature_weights(docs, with_unrounded=True), MIX_CONFIG
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id among its near duplicates."""
    labelled = label_near_duplicates(load(spark, data_dir, "documents"), SIMHASH_CONFIG)
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return labelled.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = load(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4, fold=2)
    model = language_id.fit_language_classifier(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the top similarity and match locations."""
    docs, benchmark = (
        load(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    similarity = F.zeroifnull(F.array_max("matches.similarity")).alias("similarity")
    contamination = find_contamination(docs, benchmark)
    return contamination.select("doc_id", "contaminated", similarity, "matches")


def _is_held_out(folds: int, fold: int) -> Column:
    id_hash = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (id_hash % folds == fold).alias("held_out")
