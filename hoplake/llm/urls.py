"""Column expressions for parsing URLs and extracting URL aliases from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Maximum number of labels in a DNS name.
_MAX_LABELS = 127
_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"^(?:utm_[a-z]+|gclid|fbclid)(?:=|$)"
# Also matches comments and scripts so that any tags inside them are skipped.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first "://" to the next "/", "?" or "#", with A-Z lowercased.

    Returns an empty string if the URL has no "://".
    """
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path between the host and "?" or "#", or an empty string if there is no "://"."""
    return _extract_url_part(url, 2)


def domain_suffixes(host: Column) -> Column:
    """Return the host and all its parent domains, excluding any that exceed the DNS label limit."""
    num_labels = F.least(F.regexp_count(host, F.lit(r"\.")) + 1, F.lit(_MAX_LABELS))
    return F.transform(
        F.sequence(F.lit(1), num_labels),
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent forms compare equal. Returns null if it has no host.

    Strips the scheme, default port, trailing slash, tracking parameters and fragment.
    """
    host = F.regexp_replace(extract_host(url), r":(?:80|443)\z", "")
    path = F.regexp_replace(extract_path(url), r"/\z", "")
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return F.when(
        host != "", F.concat(host, path, F.lit("?"), F.array_join(query_params, "&"))
    )


def extract_url_aliases(url: Column, html: Column) -> Column:
    """Extract the targets of a page's canonical links and meta refresh redirects as absolute URLs."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(?:^|\s)canonical(?:\s|$)"
        )
        is_refresh = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        redirect = F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )
        raw_target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, redirect
        )
        return F.replace(F.trim(raw_target), F.lit("&amp;"), F.lit("&"))

    tags = F.array_remove(
        F.regexp_extract_all(html, F.lit(_LINK_OR_META_PATTERN), 1), ""
    )
    targets = F.filter(F.transform(tags, extract_target), lambda target: target != "")
    return F.transform(targets, lambda target: resolve_url(url, target))


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve `link` against `base` to produce an absolute URL."""
    scheme = F.regexp_extract(base, _SCHEME_PATTERN, 0)
    link_path, query_and_fragment = (
        F.regexp_extract(link, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.coalesce(
        F.regexp_substr(extract_path(base), F.lit("(?s)^.*/")), F.lit("/")
    )
    path = (
        F.when(link_path == "", extract_path(base))
        .when(link_path.startswith("/"), link_path)
        .otherwise(F.concat(base_dir, link_path))
    )
    return (
        F.when(link.rlike(_SCHEME_PATTERN), link)
        .when(link.startswith("//"), F.concat(scheme, link))
        .otherwise(
            F.concat(
                scheme,
                F.lit("//"),
                extract_host(base),
                _remove_dot_segments(path),
                query_and_fragment,
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    return F.array_join(
        F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), apply_segment),
        "/",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return F.regexp_replace(raw_value, r"""^["']|["']\z""", "")
