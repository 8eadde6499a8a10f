"""Column expressions for parsing and normalising URLs, and for extracting canonical and meta refresh links."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapstar.llm.text import ascii_lower, evaluate_once, null_to_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Host prefixes of site mirrors, and query parameters used only for traffic attribution.
_MIRROR_PREFIX_PATTERN = r"^(?:www|m)\.(?=[^./]+\.)"
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*&?"
# Also match comments and scripts, so that tags inside them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link\b.*\srel\s*=\s*["']?canonical\b"""
_META_REFRESH_PATTERN = r"""(?is)^meta\b.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^\s"']+)"""
_REFRESH_URL_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^\s"']+)"""


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def address(url: Column) -> Column:
    """Strip the scheme and fragment, which do not affect page identity; null if the URL has no host."""
    return F.concat(
        F.lit("://"),
        F.nullif(host(url), F.lit("")),
        path(url),
        _extract_query_string(url),
    )


def normalize_url(url: Column) -> Column:
    """Strip the mirror host prefix, tracking parameters and trailing slash, as typical site redirects do."""
    query = F.regexp_replace(
        F.regexp_replace(_extract_query_string(url), _TRACKING_PARAM_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    normalized_host = F.nullif(
        F.regexp_replace(host(url), _MIRROR_PREFIX_PATTERN, ""), F.lit("")
    )
    return F.concat(
        F.lit("://"), normalized_host, F.regexp_replace(path(url), r"/\z", ""), query
    )


def extract_target_urls(url: Column, html: Column) -> Column:
    """Extract a page's canonical link and meta refresh targets as absolute URLs."""

    def extract_link(tag: Column) -> Column:
        canonical = F.when(
            tag.rlike(_CANONICAL_LINK_PATTERN), F.regexp_extract(tag, _HREF_PATTERN, 1)
        )
        link = canonical.when(
            tag.rlike(_META_REFRESH_PATTERN),
            F.regexp_extract(tag, _REFRESH_URL_PATTERN, 1),
        )
        return F.replace(link, F.lit("&amp;"), F.lit("&"))

    links = F.filter(
        F.transform(
            F.regexp_extract_all(null_to_empty(html), F.lit(_HTML_TAG_PATTERN), 1),
            extract_link,
        ),
        lambda x: x != "",
    )
    return F.transform(links, lambda link: _to_absolute_url(link, url))


def _extract_query_string(url: Column) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 3)


def _to_absolute_url(link: Column, base_url: Column) -> Column:
    origin = F.concat(F.lit("://"), host(base_url))
    base_dir = F.regexp_replace(path(base_url), r"/[^/]*\z", "")
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit(":"), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, path(base_url), link))
        .when(link.startswith("#"), base_url)
        .otherwise(
            F.concat(
                origin,
                evaluate_once(
                    F.concat(base_dir, F.lit("/"), link), _remove_dot_segments
                ),
            )
        )
    )


def _remove_dot_segments(target: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    segments = F.split(F.regexp_extract(target, r"^/([^?#]*)", 1), "/")
    return F.concat(
        F.aggregate(segments, F.lit(""), apply_segment),
        F.regexp_extract(target, r"(?s)[?#].*", 0),
    )
