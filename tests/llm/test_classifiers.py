import numpy as np
import pytest
from pyspark.sql import functions as F

from hoplake.llm.language_id import (
    KernelRidgeConfig,
    fit_language_classifier,
    identify_languages,
    filter_by_language_score,
)
from hoplake.llm.samples import sample_by_label
from hoplake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import SYLLABLES, make_corpus_df, collect_sorted, generate_text

LANGUAGES = sorted(SYLLABLES)
# Made-up words that stand in for insults.
INSULTS = ("grumblewit", "snarfle")


def make_multilingual_corpus(spark, num_docs, num_words, seed):
    languages = [LANGUAGES[i % 3] for i in range(num_docs)]
    texts = [
        generate_text((seed, n), num_words, language)
        for n, language in enumerate(languages)
    ]
    return make_corpus_df(spark, texts, lang=languages)


def test_locates_toxic_sentences_from_document_level_labels(spark):
    def make_text(doc_id, *extra_words):
        sentences = [generate_text((doc_id, n), 7) for n in range(4 + doc_id % 9)]
        sentences[doc_id % 4] = " ".join([sentences[doc_id % 4], *extra_words])
        return ". ".join(sentences)

    texts = [make_text(n, *INSULTS[n % 10 : n % 10 + 1]) for n in range(300)]
    docs = make_corpus_df(spark, texts, toxic=[n % 10 < 2 for n in range(300)])
    model = fit_toxicity_model(docs, docs.select("doc_id", "toxic"))

    clean_text = ". ".join(make_text(n) for n in range(1000, 1020))
    unseen_texts = [
        f"İ😀 {clean_text}! You SNARFLES, you?\nBye",
        "grumblewit",
        clean_text,
        "...",
        None,
    ]
    rows = collect_sorted(score_toxicity(make_corpus_df(spark, unseen_texts), model))
    assert [row.score >= 0.7 for row in rows] == [True, True, False, False, False]
    assert rows[-1].score == rows[-2].score == 0
    flagged_sentences = [
        [row.text[span.start : span.stop] for span in row.offending] for row in rows
    ]
    assert flagged_sentences == [["You SNARFLES, you"], ["grumblewit"], [], [], []]

    first, second, combined = collect_sorted(
        score_toxicity(make_corpus_df(spark, ["sna", "vo", "sna. vo"]), model)
    )
    assert 1 - combined.score == pytest.approx((1 - first.score) * (1 - second.score))


def test_identifies_language_of_short_texts_and_rejects_unrecognized_input(spark):
    model = fit_language_classifier(
        make_multilingual_corpus(spark, 90, 40, "seen"), KernelRidgeConfig(landmarks=12)
    )
    rows = identify_languages(
        make_multilingual_corpus(spark, 60, 3, "unseen"), model
    ).collect()
    assert all(row.lang_pred == row.lang and 0.4 < row.score <= 1 for row in rows)

    unrecognized_docs = make_corpus_df(
        spark, [None, "", "12 ?!", "\u0301", "這是另一種文字"]
    )
    rows = collect_sorted(identify_languages(unrecognized_docs, model))
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0)] * 4
    assert (
        rows[4].lang_pred in LANGUAGES
        and filter_by_language_score(unrecognized_docs, model).isEmpty()
    )


def test_matches_exact_kernel_ridge_when_all_examples_are_landmarks(spark):
    def kernel(left_rows, right_rows):
        def char_ngrams(row):
            text = f" {row.text} "
            return {
                text[start : start + n]
                for n in (1, 2)
                for start in range(len(text) - n + 1)
            }

        ngram_sets = [[*map(char_ngrams, side)] for side in (left_rows, right_rows)]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[1]]
                for a in ngram_sets[0]
            ]
        )

    docs = make_multilingual_corpus(spark, 12, 3, "few")
    mixed_language_docs = make_corpus_df(
        spark,
        [f"{generate_text(n, n)} {generate_text(n, 3, 'south')}" for n in range(1, 5)],
    )
    rows = collect_sorted(
        identify_languages(
            mixed_language_docs,
            fit_language_classifier(docs, KernelRidgeConfig(2, ridge=0.5)),
        )
    )

    train_rows = collect_sorted(docs)
    targets = [[row.lang == language for language in LANGUAGES] for row in train_rows]
    raw_scores = kernel(rows, train_rows) @ np.linalg.solve(
        kernel(train_rows, train_rows) + 0.5 * np.eye(12), targets
    )
    expected_scores = raw_scores.max(axis=1) / (
        raw_scores.clip(min=0).sum(axis=1) + 0.02
    )
    assert [row.lang_pred for row in rows] == [
        LANGUAGES[index] for index in raw_scores.argmax(axis=1)
    ]
    assert [row.score for row in rows] == pytest.approx(expected_scores, abs=1e-4)


def test_sampling_respects_max_rows_and_keeps_all_rare_label_rows(spark):
    label = (
        F.when(F.col("id") < 10, "rare")
        .when(F.col("id") < 5000, "common")
        .alias("label")
    )
    examples = spark.range(5100).select("id", label, F.lit(1).alias("weight"))
    sample = sample_by_label(examples, "id", max_rows=200).toPandas()
    assert len(sample) <= 200 and (sample.label == "rare").sum() == 10
    assert sample.weight.sum() == pytest.approx(5000, rel=0.3)
