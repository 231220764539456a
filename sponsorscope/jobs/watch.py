"""Detection of new release files on the publisher's pages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.plans.links import find_unseen_releases
from sponsorscope.schemas import SEEN_RELEASES
from sponsorscope.sources.keyed_table import KeyedTable
from sponsorscope.storage.scratch import materialize


@dataclass(frozen=True)
class WatchResult:
    """A report with one row per page and new file, plus a ``no_links`` row for each page without release links."""

    report: DataFrame

    @property
    def errors(self) -> DataFrame:
        """Pages without release links, reported so that a likely layout change does not fail silently."""
        return self.report.filter("status = 'no_links'").select("page_url")


def open_seen_files(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of file names that have already been reported."""
    return KeyedTable(spark, path, SEEN_RELEASES, ["file_name"])


def watch_releases(
    pages: DataFrame, seen: KeyedTable, location: str, *, update: bool = False
) -> WatchResult:
    """Write the new file names and URLs to ``new_releases`` in ``location``, as JSON Lines sorted by name.

    If ``update`` is set, the files are then added to ``seen`` so that the next run does not report them.
    """
    seen_df = seen.read()
    report_df = materialize(find_unseen_releases(pages, seen_df))
    new_files_df = report_df.filter("status = 'new'")
    output_df = new_files_df.selectExpr(
        "file_name AS file", "download_url AS url"
    ).distinct()
    output_df.orderBy("file", "url").write.json(
        f"{location}/new_releases", mode="overwrite"
    )
    if update:
        seen.overwrite(seen_df.union(new_files_df.select("file_name")).distinct())
    return WatchResult(report_df)
