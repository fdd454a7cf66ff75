"""Column expressions for URL normalization. Malformed URLs never raise an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: scheme, host, port, path, query. The scheme is optional, so a bare hostname also matches.
URL_PATTERN = (
    r"(?s)^(?:(?:([A-Za-z][A-Za-z0-9+.-]*):)?//)?"
    r"(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)(?::([^/?#]*))?"
    r"([^?#]*)\??([^#]*)"
)
DEFAULT_PORTS = ("http:80", "https:443")
# Campaign and click tracking parameters, which do not identify the resource.
TRACKING_PARAM_PATTERN = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"
# Percent-encodings of unreserved characters (letters, digits and -._~), which are safe to decode.
UNRESERVED_ESCAPE_PATTERN = "^(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)$"


def host_of(url: Column) -> Column:
    """Return the lowercase host of a URL or bare hostname without ``www.``, or null if there is none."""
    return F.nullif(
        F.regexp_replace(_extract_host(F.trim(url.cast("string"))), r"^www\.", ""),
        F.lit(""),
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL (RFC 3986, section 6), or null if the scheme or host is missing.

    Lowercases the scheme and host, removes userinfo, default ports, fragments and dot segments, and decodes
    unreserved characters. Sorts query parameters, drops tracking parameters and strips enclosing angle brackets.
    """
    url = F.regexp_replace(url, r"^\s*<?|>?\s*$", "")
    scheme = F.lower(F.regexp_extract(url, URL_PATTERN, 1))
    port = F.regexp_extract(url, URL_PATTERN, 3)
    has_port = (port != "") & ~F.concat_ws(":", scheme, port).isin(*DEFAULT_PORTS)
    params = F.split(
        _normalize_percent_encoding(F.regexp_extract(url, URL_PATTERN, 5)), "&"
    )
    query = F.array_join(
        F.sort_array(
            F.filter(
                params,
                lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
            )
        ),
        "&",
    )
    return F.concat(
        F.nullif(scheme, F.lit("")),
        F.lit("://"),
        F.nullif(_extract_host(url), F.lit("")),
        F.when(has_port, F.concat(F.lit(":"), port)).otherwise(""),
        F.concat_ws(
            "?",
            _remove_dot_segments(
                _normalize_percent_encoding(F.regexp_extract(url, URL_PATTERN, 4))
            ),
            F.nullif(query, F.lit("")),
        ),
    )


def _extract_host(url: Column) -> Column:
    return F.rtrim(F.lower(F.regexp_extract(url, URL_PATTERN, 2)), F.lit("."))


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        code = F.upper(F.regexp_extract(part, r"^%(\p{XDigit}{2})", 1))
        normalized = F.when(
            code.rlike(UNRESERVED_ESCAPE_PATTERN), F.unhex(code).cast("string")
        ).otherwise(F.concat(F.lit("%"), code))
        return F.when(code == "", part).otherwise(
            F.concat(normalized, F.substr(part, F.lit(4)))
        )

    return F.when(
        text.contains("%"),
        F.array_join(F.transform(F.split(text, "(?=%)"), normalize_escape), ""),
    ).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", parent)
            .otherwise(F.concat(acc, segment))
        )

    # A path ending in a dot segment refers to a directory, so add a trailing slash.
    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit("/[^/]*"), 0
    )
    resolved = F.when(
        path.contains("/."), F.aggregate(segments, F.lit(""), resolve_segment)
    )
    return F.when(path == "", "/").otherwise(F.coalesce(resolved, path))
