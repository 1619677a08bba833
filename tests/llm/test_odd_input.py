"""Test every operator on nulls, duplicates, very long texts, column name conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hoplake.llm import language_id, mixing, toxicity
from hoplake.llm.decontamination import find_contamination
from hoplake.llm.line_dedup import dedup_lines
from hoplake.llm.line_frequency import remove_frequent_lines
from hoplake.llm.ngram_scoring import score_documents
from hoplake.llm.sharding import assign_shards
from hoplake.llm.simhash import label_near_duplicates
from hoplake.llm.text_statistics import with_text_statistics
from hoplake.llm.url_filter import apply_url_rules
from tests.llm.support import EDGE_CASE_TEXTS, generate_text

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "_key",
    "_0",
    "line",
    "size",
    "count",
    "weight",
    "label",
    "component",
    "a.b",
)


def judged(docs):
    rules = docs.sparkSession.createDataFrame(
        [("block", "test", "/")], ["action", "host", "path"]
    )
    return apply_url_rules(docs, rules)


def scored_for_toxicity(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))


# Each operator is paired with one of its output columns that is never null.
OPERATORS = {
    "toxicity": (scored_for_toxicity, "score"),
    "line_dedup": (dedup_lines, "removed_lines"),
    "sharding": (lambda docs: assign_shards(docs, 3), "slot"),
    "ngrams": (lambda docs: score_documents(docs, F.col("doc_id") > 2), "score"),
    "urls": (judged, "verdict"),
    "line_frequency": (lambda docs: remove_frequent_lines(docs, "source"), "depleted"),
    "statistics": (with_text_statistics, "n_words"),
    "mixing": (
        lambda docs: mixing.schedule_sources(
            docs, mixing.compute_temperature_weights(docs)
        ),
        "slot",
    ),
    "simhash": (label_near_duplicates, "fingerprint"),
    "languages": (
        lambda docs: language_id.identify_languages(
            docs, language_id.fit_language_classifier(docs)
        ),
        "score",
    ),
    "leaks": (
        lambda docs: find_contamination(
            docs, docs.filter("doc_id < 21").withColumn("item_id", F.lit(1))
        ),
        "contaminated",
    ),
}


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    rows = [
        *(
            (doc_id, text, "north", "web", None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[(20, generate_text(1, 30), "north", None, "http://a.test/")] * 3,
        (20, generate_text(2, 30, "south"), "south", "web", "no scheme"),
        *[(None, None, None, None, None)] * 2,
        (None, generate_text(3, 30), None, "", "://"),
        (
            21,
            "again and " * 40_000 + generate_text(4, 40_000),
            "north",
            "books",
            "http://a.test/",
        ),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, url string"
    )
    # Deliberately inject invalid UTF-8.
    malformed_text = F.when(
        F.col("text") == "x", F.unhex(F.lit("78FF")).cast("string")
    ).otherwise(F.col("text"))
    conflicting_columns = {
        name: F.create_map(F.lit(name), "doc_id") for name in CONFLICTING_COLUMN_NAMES
    }
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    docs.withColumns(
        {"text": malformed_text, "html": F.col("text"), **conflicting_columns}
    ).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_rows_and_columns(odd, name):
    operator, output_col = OPERATORS[name]
    result = operator(odd.withColumn(output_col.upper(), F.lit(None).cast("string")))
    rows = result.collect()

    def count_passthrough_values(rows):
        return Counter(
            repr(
                [row[column] for column in ("doc_id", "url", *CONFLICTING_COLUMN_NAMES)]
            )
            for row in rows
        )

    assert (
        result.columns[: len(odd.columns)] == odd.columns
        and output_col.upper() not in result.columns
    )
    assert count_passthrough_values(rows) == count_passthrough_values(odd.collect())
    assert all(row[output_col] is not None for row in rows)
    duplicate_row_outputs = {
        repr(row[output_col]) for row in rows if row.doc_id == 20 and row.source is None
    }
    assert len(duplicate_row_outputs) == (3 if output_col == "slot" else 1)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(odd, name):
    operator, output_col = OPERATORS[name]
    result = operator(odd.limit(0))
    assert output_col in result.columns and not result.collect()
