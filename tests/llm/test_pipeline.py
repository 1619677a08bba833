from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hoplake.llm.tables import CORPUS_TABLES, load
from hoplake.sources.scratch import materialize
from tests.llm.support import generate_text, write_corpus

# A synthetic benchmark item.
BENCHMARK_ITEM = generate_text("item", 20)


def make_document(doc_id, text, source="small", lang="north"):
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


@pytest.fixture
def folder(tmp_path):
    documents = [
        *(make_document(n, generate_text(n, 60), "large") for n in range(160)),
        *(
            make_document(n, generate_text(n, 60, "south"), None, "south")
            for n in range(160, 200)
        ),
        *(make_document(n, generate_text(n, 60)) for n in range(200, 237)),
        *[make_document(237, generate_text("repeated", 60), lang=None)] * 2,
        make_document(None, generate_text("unnamed", 60)),
        make_document(238, generate_text("long", 30_000)),
        *(make_document(300 + n, text) for n, text in enumerate([None, "", "404 ..."])),
        make_document(400, generate_text(0, 60)),
        make_document(401, generate_text("long", 30_001)),
        make_document(
            500, f"{generate_text(500, 30)} {BENCHMARK_ITEM} {generate_text(501, 30)}"
        ),
    ]
    return write_corpus(
        tmp_path,
        documents=documents,
        benchmark=[{"item_id": 1, "text": BENCHMARK_ITEM}],
    )


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, folder):
    conflicting_names = ("score", "fingerprint", "matches", "position", "key", "slot")
    docs = load(spark, folder, "documents").withColumns(
        {name: F.lit(name) for name in conflicting_names}
    )
    columns, input_rows, removed_ids = docs.columns, docs.collect(), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns and all(
            row[-6:] == conflicting_names for row in input_rows
        )
        docs = materialize(stage(spark, docs, folder))
        rows = docs.collect()
        removed_ids.append(
            Counter(r.doc_id for r in input_rows) - Counter(r.doc_id for r in rows)
        )
        input_rows = rows

    assert [sorted(ids.elements()) for ids in removed_ids[:3]] == [
        [300, 301, 302],
        [237, 400, 401],
        [500],
    ]
    assert Counter(row.source for row in rows) == {"large": 81, "small": 40, None: 40}
    assert not removed_ids[4]
    for position, row in enumerate(sorted(rows, key=lambda row: (row.shard, row.slot))):
        assert row.source == ["large", None, "large", "small"][position % 4]


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    sharded = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert sharded.columns == [*CORPUS_TABLES["documents"].names, "shard", "slot"]
    assert sharded.isEmpty()
