"""Relative URL resolution per RFC 3986. Percent-encoding and HTML entities are left unchanged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sponsorscope.functions.text import ColumnOrName

# Captures scheme, authority, path, query and fragment with their delimiters, so an empty group means absent.
_URL_COMPONENTS_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
)


def resolve_url(base: ColumnOrName, link: ColumnOrName) -> Column:
    """Resolve ``link`` against ``base``, the URL of the page containing it."""
    scheme, host, path, query, fragment = (
        F.regexp_extract(link, _URL_COMPONENTS_PATTERN, i) for i in range(1, 6)
    )
    base_scheme, base_host, base_path, base_query = (
        F.regexp_extract(base, _URL_COMPONENTS_PATTERN, i) for i in range(1, 5)
    )
    is_relative = (scheme == "") & (host == "")
    origin = F.concat(
        F.when(scheme == "", base_scheme).otherwise(scheme),
        F.when(is_relative, base_host).otherwise(host),
    )
    base_dir = F.when((base_host != "") & (base_path == ""), "/").otherwise(
        F.regexp_extract(base_path, "(?s)^.*/", 0)
    )
    merged_path = F.when(
        is_relative & ~path.startswith("/"), F.concat(base_dir, path)
    ).otherwise(path)
    base_target = F.concat(base_path, F.when(query == "", base_query).otherwise(query))
    target = F.when(is_relative & (path == ""), base_target).otherwise(
        F.concat(_remove_dot_segments(merged_path), query)
    )
    return F.concat(origin, target, fragment)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` path segments without traversing above the root."""
    normalized_path = F.regexp_replace(
        F.regexp_replace(path, r"(?<![^/])\.\.?\z", "$0/"), r"^(?:\.\.?/)++", ""
    )
    return F.aggregate(
        F.regexp_extract_all(normalized_path, F.lit("/[^/]*|[^/]+"), 0),
        F.lit(""),
        lambda acc, segment: (
            F.when(segment == "/..", F.regexp_replace(acc, r"/?[^/]*\z", ""))
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        ),
    )
