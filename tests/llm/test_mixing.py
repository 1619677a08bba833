from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

import corpus_pipeline
from hoplake.llm.mixing import (
    PfairConfig,
    mix_sources,
    schedule_sources,
    compute_temperature_weights,
)
from tests.llm.support import make_corpus_df, collect_sorted


def sources(spark, counts):
    names = list(Counter(counts).elements())
    return make_corpus_df(spark, [""] * len(names), source=names)


def table(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def earliest_deadline_first(shares, block_counts):
    scheduled = Counter()
    while True:
        released = [
            s
            for s in sorted(shares)
            if floor(scheduled[s] / shares[s]) <= scheduled.total()
        ]
        source = min(released, key=lambda s: ceil((scheduled[s] + 1) / shares[s]))
        if scheduled[source] == block_counts[source]:
            return
        scheduled[source] += 1
        yield source


@pytest.mark.parametrize("block_size", [1, 3])
def test_sources_stay_within_one_block_of_target_share(spark, block_size):
    # Sorting by deadline alone would schedule "a" far ahead of the many low-weight sources.
    weights = {"a": 13, "b": 5, **dict.fromkeys("cdefghi", 1)}
    counts = {"a": 400, "b": 100, **dict.fromkeys("cdefghi", 25)}
    shares = {source: Fraction(weight, 25) for source, weight in weights.items()}
    schedule = schedule_sources(
        sources(spark, counts), table(spark, weights), PfairConfig(block_size)
    )
    mix = collect_sorted(schedule.filter("selected"), "position")

    assert [row.position for row in mix] == list(range(len(mix)))
    assert all(row.release <= row.slot < row.deadline for row in mix)
    slots = [row.source for row in mix[::block_size]]
    block_counts = {source: count // block_size for source, count in counts.items()}
    assert slots == list(earliest_deadline_first(shares, block_counts))
    for length in range(len(slots) + 1):
        assert all(
            abs(slots[:length].count(s) - length * shares[s]) < 1 for s in shares
        )


def test_long_tail_sources_meet_deadlines(spark):
    counts = {"hot": 22_500, **{f"site {n}": 1 if n % 4 else 4 for n in range(24_000)}}
    docs = sources(spark, counts)
    weights = compute_temperature_weights(docs, temperature=1.5)
    mix = collect_sorted(schedule_sources(docs, weights).filter("selected"), "position")

    assert [row.slot for row in mix] == list(range(len(mix)))
    assert all(row.release <= row.slot < row.deadline for row in mix)
    expected_counts = Counter(dict(weights.collect()))
    assert expected_counts["hot"] == 100
    assert (
        Counter(row.source for row in mix[: expected_counts.total()]) == expected_counts
    )


def test_equal_weight_groups_interleave_in_earliest_deadline_first_order(spark):
    weights = {
        "a": 17,
        **dict.fromkeys("bcd", 2),
        **dict.fromkeys("efghi", 7),
        "j": 3,
        "k": 3,
    }
    counts = {source: 2 * weight + 1 for source, weight in weights.items()}
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    mix = mix_sources(sources(spark, counts), table(spark, weights))
    assert [row.source for row in mix.collect()] == list(
        earliest_deadline_first(shares, counts)
    )


def test_handles_null_unweighted_and_missing_sources(spark):
    docs = sources(spark, {None: 2, "a": 9, "unweighted": 3, "zero": 3})
    weights = table(spark, {None: 1, "a": 2, "zero": 0, "absent": 5})
    mix = mix_sources(docs, weights)
    assert mix.columns == docs.columns
    assert [row.source for row in mix.collect()] == [
        "a",
        None,
        "a",
        "a",
        None,
        "a",
        "a",
    ]


def test_max_idle_share_allows_mixing_after_small_source_is_exhausted(spark):
    docs = sources(spark, {"a": 90, "tiny": 1})
    weights = table(spark, {"a": 9, "tiny": 1})
    row_counts = [
        mix_sources(docs, weights, PfairConfig(max_idle_share=s)).count()
        for s in (0, 0.1)
    ]
    assert row_counts == [19, 91]


@pytest.mark.parametrize("strays", [50, 2000])
def test_single_document_sources_do_not_truncate_large_corpus(spark, strays):
    # On their own, "large" and "small" mix at a 2:1 ratio until "small" is exhausted.
    counts = {
        "large": 40_000,
        "small": 10_000,
        **{f"stray {n}": 1 for n in range(strays)},
    }
    mix = corpus_pipeline.mix_sources(spark, sources(spark, counts), "")
    output_counts = dict(mix.groupBy("source").count().collect())
    assert output_counts == {**counts, "large": pytest.approx(20_000, rel=0.01)}


def test_idle_share_uses_unrounded_weights(spark):
    # "c" has 7.7% of the total weight before rounding, but 10% after.
    docs = sources(spark, {"a": 100, "b": 100, "c": 16})
    weights = compute_temperature_weights(
        docs, temperature=1.025, total=20, with_unrounded=True
    )
    assert mix_sources(docs, weights, PfairConfig(max_idle_share=0.09)).count() == 216


def test_temperature_weights_are_integers_and_invalid_weights_are_rejected(spark):
    docs = sources(spark, {"a": 90, "b": 10})
    assert dict(compute_temperature_weights(docs, total=100).collect()) == {
        "a": 75,
        "b": 25,
    }
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(docs, spark.createDataFrame([("a", 0.5)], ["source", "weight"]))
    with pytest.raises(ValueError, match="scale them"):
        mix_sources(docs, table(spark, {"a": 10**6}))
