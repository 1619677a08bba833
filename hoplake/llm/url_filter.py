"""URL filtering that follows redirects and canonical links, in built-in functions only.

URLs that redirect to each other or name each other as canonical are aliases of one resource. The
connected components of those links carry a block on one URL over to all its aliases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.llm.rows import left_join_by_key
from hoplake.llm.urls import (
    normalize_url,
    extract_url_aliases,
    domain_suffixes,
    extract_host,
    lower_ascii,
    extract_path,
)
from hoplake.operators.components import components_by_joins
from hoplake.operators.joins import skew_join
from hoplake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `decided_by` to pages with a `url` and `html`.

    A rule (`action`, `host`, `path`) fits its host and all subdomains if the URL's path starts
    with its own. The longest rule wins, and of equally long ones an allow. The verdict is

    1. that of the URL's own `rule`, so an explicitly allowed URL is never blocked;
    2. else allow, if a rule allows one of its aliases;
    3. else block, if a rule blocks one of its aliases;
    4. else allow.

    `decided_by` is the URL whose rule decided, the smallest if several did. Aliases come from the
    pages' HTML and from `redirects` (`url`, `target`), such as a crawler's log. They need not be
    pages themselves, and they may form cycles and chains of any length.

    A URL that is null or lacks "://" has an empty host and path and no aliases, and is allowed.
    Null HTML declares nothing. Rows with equal URLs get equal results. A rule with a null path
    covers its whole host; one without a host or a known action is ignored. Long pages are read
    whole. An empty table stays empty, and columns named like the added ones are replaced.
    """
    aliases = extract_url_aliases(F.col("url"), F.col("html"))
    links = pages.select("url", F.explode_outer(aliases).alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = materialize(links)
    ends = links.select(
        normalize_url(F.col("url")).alias("a"),
        normalize_url(F.col("target")).alias("b"),
    )
    components = components_by_joins(ends).toDF("address", "component")

    url = F.col("url")
    urls = links.select(F.explode(F.array("url", "target")).alias("url")).distinct()
    parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "address": normalize_url(url),
    }
    urls = urls.withColumns(parts)
    ruled = skew_join(urls, _match_longest_rules(urls, rules), ["url"], "left")
    placed = materialize(
        skew_join(ruled, components, ["address"], "left")
        .withColumn("component", F.coalesce("component", "address"))
        .drop("address")
    )
    # "allow" sorts before "block", which gives it precedence.
    decisions = (
        placed.dropna(subset=["action", "component"])
        .groupBy("component")
        .agg(F.min(F.struct("action", "url")).alias("shared"))
    )
    findings = skew_join(placed, decisions, ["component"], "left").select(
        url.alias("key"),
        "host",
        "path",
        "rule",
        F.coalesce("action", "shared.action", F.lit(ALLOW)).alias("verdict"),
        F.when(F.isnotnull("rule"), url)
        .otherwise(F.col("shared.url"))
        .alias("decided_by"),
    )
    return left_join_by_key(pages, url, findings)


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """`url`, `rule` and `action` for the URLs that some rule fits."""
    usable = rules.filter(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "action",
    )
    by_domain = urls.withColumn("domain", F.explode(domain_suffixes(F.col("host"))))
    rule = F.concat("domain", "prefix").alias("rule")
    best = F.min(F.struct(-F.length(rule), "action", rule))
    return (
        skew_join(by_domain, materialize(usable.distinct()), ["domain"])
        .filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("url")
        .agg(best["rule"].alias("rule"), best["action"].alias("action"))
    )
