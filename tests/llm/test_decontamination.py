"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
from collections import Counter

import pytest

from hoplake.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    make_corpus_df,
    perturb_text,
    collect_sorted,
    generate_text,
)


def benchmark(spark, items):
    return make_corpus_df(spark, items).withColumnRenamed("doc_id", "item_id")


def shingles(text):
    words = text.split()
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def brute_force_similarities(text, items):
    """Return the best weighted Jaccard similarity for each item that matches a window of the text."""
    doc_freq = Counter(shingle for item in items for shingle in set(shingles(item)))

    def total_weight(counts):
        return sum(
            n * math.log1p(len(items) / max(doc_freq[shingle], 1))
            for shingle, n in counts.items()
        )

    similarities = {}
    for item_id, item in enumerate(Counter(shingles(item)) for item in items):
        padded = shingles(text) + [None] * item.total()
        windows = (
            Counter(padded[start : start + item.total()])
            for start in range(len(shingles(text)))
        )
        if (
            best := max(
                total_weight(window & item) / total_weight(window | item)
                for window in windows
            )
        ) >= 0.8:
            similarities[item_id] = pytest.approx(best)
    return similarities


@pytest.mark.parametrize(
    "search",
    [DecontaminationConfig(), DecontaminationConfig(radius=23, max_broadcast_rows=0)],
)
def test_matches_brute_force_sliding_window_search(spark, search):
    template = generate_text("template", 12, "east")
    items = [
        f"{template} {generate_text(size, size, 'east')}" for size in (4, 25, 60, 90)
    ]
    items.append(" ".join([generate_text("refrain", 7, "east")] * 5))
    snippets = [
        *items,
        *(perturb_text(item, changes, changes) for item in items for changes in (1, 6)),
        *(
            item.rsplit(" ", num_dropped)[0]
            for item in items
            for num_dropped in (1, 12)
        ),
        f"{items[1]} {items[0]} {items[1]}",
        template,
    ]
    texts = [
        f"{generate_text(n, 30)} {snippet} {generate_text(-n, n % 2 * 30)}"
        for n, snippet in enumerate(snippets)
    ]

    rows = collect_sorted(
        find_contamination(
            make_corpus_df(spark, texts), benchmark(spark, items), search
        )
    )
    actual = [
        {match.item_id: match.similarity for match in row.matches} for row in rows
    ]
    assert actual == [brute_force_similarities(text, items) for text in texts]
    assert [tuple(match) for match in rows[-2].matches] == [(0, 1.0, 67), (1, 1.0, 30)]
    assert any(similarity < 1 for matches in actual for similarity in matches.values())


def test_ignores_case_and_punctuation_and_requires_full_match_for_short_items(spark):
    items = [
        "Wie groß ist die Straße, in der zwölf Häuser stehen?",
        "two words",
        "",
        None,
    ]
    texts = [
        "so!! WIE GROSS IST DIE\nSTRASSE | IN DER ZWÖLF HÄUSER STEHEN.!! ja",
        "Two words.",
        "these two words are among a few others",
        "",
        None,
    ]
    cleaned = drop_contaminated(make_corpus_df(spark, texts), benchmark(spark, items))
    assert [tuple(row) for row in collect_sorted(cleaned)] == list(enumerate(texts))[2:]


def test_skips_windows_outside_search_radius(spark):
    item = generate_text("item", 100)
    docs = make_corpus_df(spark, [item, perturb_text(item, 1)])
    items = benchmark(spark, [item])
    rows = collect_sorted(
        find_contamination(docs, items, DecontaminationConfig(radius=0))
    )
    assert [row.contaminated for row in rows] == [True, False]


def test_long_item_matches_full_text_and_long_excerpts(spark):
    item = generate_text("book", 2000)
    long_excerpt, short_excerpt = (
        " ".join(item.split()[1000:stop]) for stop in (1600, 1050)
    )
    docs = make_corpus_df(spark, [item, long_excerpt, short_excerpt])
    rows = collect_sorted(find_contamination(docs, benchmark(spark, [item])))
    assert [len(row.matches) for row in rows] == [1, 1, 0]
