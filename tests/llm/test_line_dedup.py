import itertools

import pytest

from hoplake.llm.line_dedup import LineMinHashConfig, dedup_lines
from tests.llm.support import (
    make_corpus_df,
    perturb_text,
    collect_sorted,
    generate_text,
)
from tests.support import find_connected_components


def brute_force_duplicate_lines(texts):
    """Return each text's duplicate lines as (line number, doc ID of the canonical line) pairs."""
    shingles = {
        (doc_id, line_number): {line[n : n + 5] for n in range(max(len(line) - 4, 1))}
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate(text.split("\n"))
    }
    edges = [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(shingles.items(), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    ]
    duplicates = [
        (line_key, canonical)
        for line_key, canonical, _ in find_connected_components(shingles, edges)
        if line_key != canonical
    ]
    return [
        [(n, canonical[0]) for (doc_id, n), canonical in duplicates if doc_id == i]
        for i in range(len(texts))
    ]


@pytest.mark.parametrize(
    "settings", [LineMinHashConfig(), LineMinHashConfig(band_rows=2, slice_size=6)]
)
def test_components_match_brute_force_pairwise_comparison(spark, settings):
    lines = [
        generate_text(seed, 8 + 4 * seed, "east" if seed % 2 else "north")
        for seed in range(10)
    ]
    for seed in range(260):
        lines.append(perturb_text(lines[seed // 3], seed, changes=seed % 3))
    texts = ["\n".join(lines[start::45]) for start in range(45)]

    rows = collect_sorted(dedup_lines(make_corpus_df(spark, texts), settings))
    assert [
        list(zip(row.removed_lines, row.kept_in)) for row in rows
    ] == brute_force_duplicate_lines(texts)


def test_removes_duplicate_lines_and_preserves_remaining_text(spark):
    cases = [
        ("abcdefgh\n\nok\n \nok", "abcdefgh\n\nok\n "),
        # Four of five shingles are shared, exactly meeting the Jaccard threshold.
        ("abcdefghi\n\nOK\nok!", "\nOK\nok!"),
        ("stuvwxy\nstuvwxyz", "stuvwxy\nstuvwxyz"),
        ("ok", ""),
        ("", ""),
        (None, None),
    ]
    texts, expected = zip(*cases)
    assert (
        tuple(
            row.text
            for row in collect_sorted(dedup_lines(make_corpus_df(spark, texts)))
        )
        == expected
    )
