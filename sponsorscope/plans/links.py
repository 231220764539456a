"""Extract release file links from the publisher's download pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.text import sql_string
from sponsorscope.functions.urls import resolve_url
from sponsorscope.operators.latest import latest_per_key

# The publisher's naming convention for release files.
RELEASE_NAME_PATTERN = r"(?i)LCA_Disclosure_Data_FY\d{4}_Q\d[^/]*\.xlsx\z"

# Capture the href in a lookahead so that an unbalanced quote cannot make the match consume the next link.
_WORKBOOK_LINK_PATTERN = r'(?i)href="(?=([^"]*+)(?<=\.xlsx)")'


def extract_release_links(pages: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode ``html`` into one row per linked ``file_name``, with the ``download_url`` of its last link.

    Links are deduplicated within each page's row, which avoids a shuffle and also works on streaming
    DataFrames. With ``keep_empty``, a page without release links yields one row with null link columns.
    """
    links_expr = f"""sort_array(transform(
        regexp_extract_all(html, {sql_string(_WORKBOOK_LINK_PATTERN)}),
        (href, place) -> struct(regexp_extract(href, {sql_string(RELEASE_NAME_PATTERN)}, 0) AS file_name, place, href)
    ))"""
    dedup_expr = """filter(
        links, (link, i) -> link.file_name <> '' AND NOT link.file_name <=> get(links, i + 1).file_name
    )"""
    links = pages.selectExpr("* EXCEPT (html)", f"{links_expr} AS links").selectExpr(
        "* EXCEPT (links)",
        f"{'inline_outer' if keep_empty else 'inline'}({dedup_expr})",
    )
    return links.withColumn("download_url", resolve_url("url", "href")).drop(
        "place", "href"
    )


def find_unseen_releases(pages: DataFrame, seen_releases: DataFrame) -> DataFrame:
    """Return the unannounced files in each page's latest fetch, and flag pages with no release links.

    ``seen_releases`` should be deduplicated and materialized, so that Spark can apply its skew join
    optimization when a file name appears on many pages.
    """
    links = extract_release_links(
        latest_per_key(pages, ["url"], ["fetched_at", "fetch_id"]), keep_empty=True
    )
    return links.join(seen_releases, "file_name", "left_anti").select(
        F.expr("url AS page_url"),
        "file_name",
        F.expr("if(file_name IS NULL, 'no_links', 'new') AS status"),
        "download_url",
    )
