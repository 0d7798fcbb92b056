"""Column expressions for parsing URLs and extracting canonical and refresh links from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fondsmith.llm.frames import ascii_lower

_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking parameters identify the traffic source and do not affect page content.
_TRACKING_PARAM = r"^(?:utm_[a-z]+|gclid|fbclid)(?:=|$)|^$"
# Also match comments and scripts so that tags inside them are skipped.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_TARGET = r"""(?is)^\s*[0-9.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, group_index), F.lit(""))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. A URL without ``://`` has an empty host and path."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that variants that conventionally redirect to each other compare equal.

    Strips the scheme, ``www.``, default ports, a trailing slash, tracking parameters and the
    fragment. Returns null for a URL without a host.
    """
    host = F.regexp_replace(extract_host(url), r"^www\.|:(?:80|443)\z", "")
    path = F.regexp_replace(extract_path(url), r"/\z", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM),
    )
    return F.concat(
        F.nullif(host, F.lit("")), path, F.lit("?"), F.array_join(parameters, "&")
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.aggregate(
        F.split(path, "/"), F.array().cast("array<string>"), apply_segment
    )
    return F.when(path.contains("/."), F.array_join(segments, "/")).otherwise(path)


def resolve_url(reference: Column, base: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL."""
    ref_path, suffix = (
        F.regexp_extract(reference, r"(?s)^([^?#]*)(.*)", n) for n in (1, 2)
    )
    base_dir = F.regexp_extract(extract_path(base), r"(?s)^(.*)/", 1)
    path = (
        F.when(ref_path == "", extract_path(base))
        .when(ref_path.startswith("/"), ref_path)
        .otherwise(F.concat(base_dir, F.lit("/"), ref_path))
    )
    scheme = F.substring_index(base, "://", 1)
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("#"), base)
        .when(reference.startswith("//"), F.concat(scheme, F.lit(":"), reference))
        .otherwise(
            F.concat(
                scheme,
                F.lit("://"),
                extract_host(base),
                _remove_dot_segments(path),
                suffix,
            )
        )
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return F.replace(F.btrim(value, F.lit("\"' \t\r\n")), F.lit("&amp;"), F.lit("&"))


def extract_alias_references(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(?:^|\s)canonical(?:\s|$)"
        )
        is_refresh = _extract_attribute(tag, "http-equiv").rlike("(?i)^refresh$")
        refresh_url = F.trim(
            F.regexp_extract(_extract_attribute(tag, "content"), _REFRESH_TARGET, 1)
        )
        return F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )

    tags = F.filter(
        F.regexp_extract_all(html, F.lit(_HEAD_TAGS), 1), lambda tag: tag != ""
    )
    return F.filter(
        F.transform(tags, extract_target), lambda reference: reference != ""
    )
