"""URL filter tests. All hosts and pages are synthetic."""

from pyspark.sql import functions as F

from hoplake.llm.queries import URL_RULES
from hoplake.llm.url_filter import apply_url_rules
from hoplake.llm.urls import extract_url_aliases

RULES = [
    ("block", "bad.test", None),
    ("allow", "Good.test", "/"),
    ("warn", "a.test", "/"),
]


def run_url_filter(spark, pages, rules=RULES, redirects=()):
    result_df = apply_url_rules(
        spark.createDataFrame(list(pages.items()), "url string, html string"),
        spark.createDataFrame(list(rules), "action string, host string, path string"),
        spark.createDataFrame(list(redirects), "url string, target string"),
    )
    return {row.url: row for row in result_df.collect()}


def make_canonical_link(target):
    return f'<link rel="canonical" href="{target}">'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://M.Example.COM/en/1?q=/x": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/#top": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://Ä.net/es/http://b.org/": (
            "Ä.net",
            "/es/http://b.org/",
            "net/es/",
            "block",
        ),
        "http://tie.org/a": ("tie.org", "/a", "tie.org/", "allow"),
        "a.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [*URL_RULES, ("block", "tie.org", "/"), ("allow", "tie.org", "/")]
    rows_by_url = run_url_filter(spark, dict.fromkeys(expected), rules)
    assert {
        url: (r.host, r.path, r.rule, r.verdict) for url, r in rows_by_url.items()
    } == expected


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(spark):
    cases = {
        "http://a.test/1": (
            make_canonical_link("http://bad.test/"),
            "block",
            "http://bad.test/",
        ),
        "https://a.test:443/1/?utm_source=x#y": (None, "block", "http://bad.test/"),
        "http://a.test/2": (
            "<meta http-equiv=refresh content='0; URL=1'>",
            "block",
            "http://bad.test/",
        ),
        "http://a.test/1?page=2": ("", "allow", None),
        "http://bad.test/copy": (
            make_canonical_link("//good.test/"),
            "block",
            "http://bad.test/copy",
        ),
        "http://good.test/": (
            make_canonical_link("http://a.test/3"),
            "allow",
            "http://good.test/",
        ),
        "http://a.test/3": (
            make_canonical_link("http://bad.test/copy"),
            "allow",
            "http://good.test/",
        ),
    }
    rows_by_url = run_url_filter(
        spark, {url: html for url, (html, *_) in cases.items()}
    )
    assert {
        url: (r.html, r.verdict, r.decided_by) for url, r in rows_by_url.items()
    } == cases


def test_block_propagates_through_long_redirect_chain_with_high_fan_in(spark):
    chain_urls = [f"http://hop.test/{i}" for i in range(60)]
    source_urls = [f"http://spoke{i}.test/" for i in range(300)]
    redirects = [
        *zip(chain_urls, [*chain_urls[1:], "http://bad.test/"]),
        *((url, chain_urls[0]) for url in source_urls),
    ]
    rows_by_url = run_url_filter(
        spark, dict.fromkeys([*source_urls, "http://free.test/"]), redirects=redirects
    )
    assert [url for url, row in rows_by_url.items() if row.verdict == "allow"] == [
        "http://free.test/"
    ]


def test_alias_extraction_handles_markup_variants(spark):
    expected = {
        "<LINK HREF='../c?x=1&amp;y=2' REL='alternate Canonical'/>": [
            "http://h.test/c?x=1&y=2"
        ],
        make_canonical_link("/x")
        + make_canonical_link("?p=1"): ["http://h.test/x", "http://h.test/a/b?p=1"],
        '<meta content="5;url=\'./d\'" http-equiv="Refresh">': ["http://h.test/a/d"],
        f"<!-- {make_canonical_link('/x')} --><script>'{make_canonical_link('/y')}'</script>": [],
        '<link rel="stylesheet" href="/s.css"><meta http-equiv="refresh" content="30">': [],
    }
    pages_df = spark.createDataFrame([(html,) for html in expected], ["html"])
    aliases_df = pages_df.select(
        "html", extract_url_aliases(F.lit("http://h.test/a/b"), F.col("html"))
    )
    assert dict(aliases_df.collect()) == expected
