import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoplake.llm.arrays import factorize_hashes
from hoplake.llm.automaton import Arcs, FailureArcs, traverse
from hoplake.llm.ngram_scoring import BackoffConfig, score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    tokenize_ascii,
    make_corpus_df,
    collect_sorted,
    generate_text,
)
from tests.support import measure_io_bytes

BOUNDARY_TOKEN = None


def events(text, order):
    tokens = [BOUNDARY_TOKEN, *tokenize_ascii(text), BOUNDARY_TOKEN]
    return [
        (tuple(tokens[max(n - order + 1, 0) : n]), tokens[n])
        for n in range(1, len(tokens))
    ]


def reference_scores(texts, train_texts, order, discount):
    counts_by_history = defaultdict(Counter)
    for history, token in (
        event for text in train_texts for event in events(text, order)
    ):
        for start in range(len(history) + 1):
            counts_by_history[history[start:]][token] += 1

    def probability(history, token):
        counts = counts_by_history[history]
        if not history:
            return (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        backoff_prob = probability(history[1:], token)
        discounted_count = max(counts[token] - discount, 0)
        return (
            (discounted_count + discount * len(counts) * backoff_prob) / counts.total()
            if counts
            else backoff_prob
        )

    return [
        sum(math.log10(probability(*event)) for event in events(text, order))
        for text in texts
    ]


@pytest.mark.parametrize("order, discount", [(1, 0.5), (3, 0.9), (4, 1.0)])
def test_scores_match_smoothed_reference_model(spark, order, discount):
    rng = random.Random(order)
    words = [f"W{i}" for i in range(200)]
    zipf_weights = [1 / rank**1.5 for rank in range(1, 201)]
    texts = [
        " ".join(rng.choices(words, zipf_weights, k=rng.choice([1, 2, 30, 300])))
        for _ in range(60)
    ]
    texts += EDGE_CASE_TEXTS + texts[:7]
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 4]
    train_counts = Counter(
        token for text in train_texts for _, token in events(text, 1)
    )

    config = BackoffConfig(order, discount, block_bytes=2000)
    rows = collect_sorted(
        score_documents(make_corpus_df(spark, texts), F.col("doc_id") % 4 > 0, config)
    )
    assert [row.score for row in rows] == pytest.approx(
        reference_scores(texts, train_texts, order, discount)
    )
    assert [row.base_score for row in rows] == pytest.approx(
        reference_scores(texts, train_texts, 1, 0)
    )
    for row, text in zip(rows, texts):
        in_vocab = [token in train_counts for _, token in events(text, 1)]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(in_vocab),
            sum(in_vocab),
            train_counts.total(),
        )


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    rows = score_documents(
        make_corpus_df(spark, ["a b"]), F.lit(False), BackoffConfig(order=2)
    ).collect()
    assert [
        (row.n_known, row.train_tokens, row.base_score, row.score) for row in rows
    ] == [(0, 0, 0, 0)]


def test_training_counts_every_duplicate_and_null_id_row_across_blocks(spark):
    input_rows = [(1, "a b c a b d", True)] * 3 + [
        (1, "a b c", False),
        (None, "a b e", True),
    ]
    input_rows += [(None, None, True), (2, "", True), (3, "b c a b e f", None)]
    docs = spark.createDataFrame(input_rows, "doc_id long, text string, learn boolean")
    rows = score_documents(docs, F.col("learn"), BackoffConfig(block_bytes=1)).collect()
    train_texts = [text for _, text, is_train in input_rows if is_train]
    assert Counter(row[:3] for row in rows) == Counter(input_rows)
    assert [row.score for row in rows] == pytest.approx(
        reference_scores([row.text for row in rows], train_texts, 3, 0.9)
    )


def test_ngram_io_excludes_history_hashes(spark, tmp_path):
    num_docs, num_words = 300, 2000
    docs = make_corpus_df(
        spark, [generate_text(seed, num_words) for seed in range(num_docs)]
    )
    docs.write.parquet(path := str(tmp_path / "docs"))
    io_bytes = measure_io_bytes(
        spark,
        tmp_path / "log",
        lambda: score_documents(spark.read.parquet(path), F.lit(True)),
    )
    # The hashes of a bigram, a trigram and their two histories alone would take 32 bytes.
    assert io_bytes < 32 * num_docs * num_words


def test_traverse_carries_state_across_lanes_and_adds_failure_arc_weights():
    # The root has arcs for 0 and 1. State 1 is reached on a 1 and only has an arc for another 1.
    arcs = Arcs(*np.array([(0, 0, 0, -1), (0, 1, 1, -2), (1, 1, 1, -4)]).T)
    failure_arcs = FailureArcs(np.array([0, 0]), np.array([0, -8]))
    assert (
        traverse(np.tile([0, 1, 1], 100), arcs, failure_arcs, 1).tolist()
        == [-1, -2, -4] + [-9, -2, -4] * 99
    )


def test_factorize_distinguishes_hashes_differing_only_in_low_bits():
    codes, first_indices = factorize_hashes(np.array([7, 5, 7, 2**63, 5, 7], np.uint64))
    assert (codes.tolist(), first_indices.tolist()) == ([0, 1, 0, 2, 1, 0], [0, 1, 3])
