"""Normalize equivalent URLs to a canonical form (RFC 3986, section 6)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.llm.columns import evaluate_once

# Query parameters used only for traffic attribution.
TRACKING_PARAMETER_PATTERN = "utm_[a-z]+|fbclid|gclid|msclkid"

_URL_PATTERN = (
    r"(?s)^<?([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#>]*)([^?#>]*)\??([^#>]*).*"
)
_DEFAULT_PORT_PATTERN = r"^(http://.*?)\.?(?::80|:)?$|^(https://.*?)\.?(?::443|:)?$"
_UNRESERVED_PATTERN = "(?i)^(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonicalize_url(url: Column) -> Column:
    """Normalize case, default ports, dot segments and percent-encoding, and sort the query parameters.

    Credentials, the fragment and tracking parameters are removed. Values that are not absolute URLs are only trimmed.
    """

    def normalize_components(absolute_url: Column) -> Column:
        scheme, host, path, query = (
            F.regexp_extract(absolute_url, _URL_PATTERN, group) for group in range(1, 5)
        )
        origin = F.regexp_replace(
            F.lower(F.concat(scheme, host)), _DEFAULT_PORT_PATTERN, "$1$2"
        )
        params = F.filter(
            F.split(query, "&"),
            lambda param: ~param.rlike(f"^({TRACKING_PARAMETER_PATTERN})(=|$)|^$"),
        )
        sorted_query = evaluate_once(
            F.array_join(F.sort_array(params), "&"),
            lambda joined: F.when(joined != "", joined),
        )
        return F.concat_ws(
            "?",
            F.concat(origin, evaluate_once(path, _remove_dot_segments)),
            sorted_query,
        )

    def normalize_if_absolute(value: Column) -> Column:
        return F.when(
            value.rlike(_URL_PATTERN),
            evaluate_once(_normalize_percent_encoding(value), normalize_components),
        ).otherwise(value)

    return evaluate_once(F.trim(url), normalize_if_absolute)


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column, index: Column) -> Column:
        hex_code = F.substring(part, 1, 2)
        suffix = F.substr(part, F.lit(3))
        decoded = F.when(
            part.rlike(_UNRESERVED_PATTERN), F.unhex(hex_code).cast("string")
        )
        normalized = decoded.otherwise(F.concat(F.lit("%"), F.upper(hex_code)))
        return F.when(index == 0, part).otherwise(F.concat(normalized, suffix))

    parts = F.transform(F.split(url, r"%(?=\p{XDigit}{2})"), normalize_escape)
    return F.when(url.contains("%"), F.array_join(parts, "")).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"
    )
    return (
        F.when(path == "", "/")
        .when(path.contains("/."), F.aggregate(segments, F.lit(""), apply_segment))
        .otherwise(path)
    )
