from hoplake.llm.line_frequency import LineFrequencyConfig, remove_frequent_lines
from hoplake.llm.text_statistics import with_text_statistics
from tests.llm.support import make_corpus_df, collect_sorted


def test_text_statistics(spark):
    # Counts of words, word characters, symbols, duplicate lines and words in repeated n-grams.
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "a\u00a0😀\x0b<b>|": (2, 7, 3, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c\nx\na b c\nA b c \nx": (11, 11, 0, 2, 10),
    }
    rows = with_text_statistics(make_corpus_df(spark, expected)).collect()
    assert {row.text: tuple(row[2:]) for row in rows} == expected


def test_line_frequency_counts_distinct_documents_per_host(spark):
    cases = [
        ("a", "Page 1 of 9!\nthe first story\n---", "the first story\n---", False),
        ("a", "the other story\npage 22  OF 31\n---", "the other story\n---", False),
        ("a", "PAGE 3 of 4\nok\n---", "ok\n---", True),
        ("a", "twice\ntwice\ntwice", "twice\ntwice\ntwice", False),
        ("a", "twice", "twice", False),
        ("b", "Page 1 of 9!", "Page 1 of 9!", False),
        *[(None, "menu", "", True)] * 3,
        ("a", None, None, True),
    ]
    hosts, texts, *_ = zip(*cases)
    docs = make_corpus_df(spark, texts, site=hosts)
    duplicate_row = docs.filter("text = 'twice'")
    cleaned = remove_frequent_lines(
        docs.union(duplicate_row), "site", LineFrequencyConfig(max_documents=2)
    )
    assert [(row.text, row.depleted) for row in collect_sorted(cleaned.distinct())] == [
        c[2:] for c in cases
    ]


def test_line_frequency_threshold_scales_with_host_size(spark):
    texts = ["common"] * 6 + ["x" * length for length in range(1, 28)]
    docs = make_corpus_df(spark, texts, site=["small"] * 3 + ["large"] * 30)
    cleaned = remove_frequent_lines(
        docs, "site", LineFrequencyConfig(max_documents=2, max_share=0.1)
    )
    assert [row.doc_id for row in collect_sorted(cleaned.filter("depleted"))] == [
        0,
        1,
        2,
    ]


def test_removes_long_boilerplate_regardless_of_host_size(spark):
    # These lines are synthetic. Each appears in under 0.1% of the "hot" host's documents.
    footer = "All rights reserved by the owner"
    short_line = "Thanks"
    line_at_limit = "A saying that is often quoted"
    repeated_texts = (
        [footer] * 101
        + [short_line] * 101
        + [f"{line_at_limit}\n{line_at_limit}"] * 100
    )
    hot_host_texts = repeated_texts + [None] * 110_000
    docs = make_corpus_df(
        spark,
        repeated_texts + hot_host_texts,
        site=["small"] * len(repeated_texts) + ["hot"] * len(hot_host_texts),
    )
    cleaned = remove_frequent_lines(docs.withColumn("before", docs.text), "site")
    depleted_counts = (
        cleaned.filter("depleted AND before IS NOT NULL")
        .groupBy("site", "before")
        .count()
    )
    assert {tuple(row) for row in depleted_counts.collect()} == {
        ("hot", footer, 101),
        *(("small", text, repeated_texts.count(text)) for text in set(repeated_texts)),
    }
