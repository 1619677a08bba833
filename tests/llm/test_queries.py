"""Test the predefined queries against the sample tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

from hoplake.llm import queries
from hoplake.llm.rows import document_key, select_by_key
from hoplake.llm.tables import load
from hoplake.session import overridden
from hoplake.sources import scratch
from hoplake.statements import statement
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize(
    "query", [queries.language_model_scores, queries.quality_verdicts]
)
def test_queries_match_reference_sql(spark, data_dir, query):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.execute(statement(query.__name__))
    result = query(spark, data_dir)
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result, expected.fetchall())


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark, data_dir):
    scored = queries.toxicity_scores(spark, data_dir).join(
        load(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.65 and positive_rates[0] < 0.02


def test_language_id_accuracy_on_held_out_data(spark, data_dir):
    predictions = queries.language_predictions(spark, data_dir).where("held_out")
    joined = predictions.join(load(spark, data_dir, "documents"), "doc_id")
    assert (
        joined.agg(F.avg((joined.lang == joined.lang_pred).cast("int"))).first()[0]
        > 0.98
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.source_mix,
        queries.benchmark_contamination,
    ],
)
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, data_dir, monkeypatch, query
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or original_write(df)),
    )
    assert not scratch.materialize(query(spark, data_dir)).isEmpty()
    for operator in ("EvalPython", "InPandas", "InArrow", "Cartesian", "NestedLoop"):
        assert not any(operator in plan for plan in plans)


def test_select_by_key_shuffles_documents_once(spark, data_dir):
    docs = load(spark, data_dir, "documents")
    join_key = document_key("*")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            select_by_key(docs, join_key, scratch.materialize(docs.select(join_key)))
        )
    assert plan.count("hashpartitioning") == 2
