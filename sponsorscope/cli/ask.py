"""Commands that run reports and queries."""

import inspect
from argparse import Namespace
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorscope import schemas
from sponsorscope.cli import options
from sponsorscope.errors import InvalidInputError
from sponsorscope.jobs.gold import query_gold
from sponsorscope.learning import denial_rates, title_clusters, title_roles, wages
from sponsorscope.queries.catalog import all_queries
from sponsorscope.reports import (
    dashboard,
    estimates,
    growth,
    market,
    profiles,
    sponsors,
    titles,
)
from sponsorscope.sources.rules import collect_ordered_rules, read_labels, read_rules
from sponsorscope.sources.tables import read_table
from sponsorscope.warehouse import open_warehouse

# Reports that can run on a built warehouse without the bronze tables.
REPORTS = {
    function.__name__: function
    for function in (
        sponsors.top_sponsors,
        sponsors.denial_leaderboard,
        sponsors.lowest_denial_sponsors,
        sponsors.denial_rates_by_sector,
        dashboard.role_totals,
        dashboard.role_summary,
        dashboard.top_states,
        profiles.recent_sponsors,
        growth.same_month_growth,
        growth.growth_ranking,
        growth.state_role_growth,
        market.role_market_overview,
        market.entry_pay_by_state,
        market.wage_premium,
        titles.classify_titles,
        titles.rule_overlaps,
        titles.unclassified_titles,
        titles.employer_title_mix,
        estimates.approx_wage_distribution,
        estimates.approx_employer_counts,
        estimates.approx_leading_sponsors,
        denial_rates.learned_denial_rates,
        wages.learned_wage_estimate,
        title_roles.learned_title_roles,
        title_clusters.cluster_unclassified_titles,
    )
}


def _get_choice(
    choices: Mapping[str, Callable[..., DataFrame]], name: str
) -> Callable[..., DataFrame]:
    if name not in choices:
        raise InvalidInputError(f"{name} is not one of: {', '.join(sorted(choices))}")
    return choices[name]


def _output_result(df: DataFrame, output: str | None, name: str) -> None:
    """Write a result to ``output``, or display it sorted by its leading columns, which contain its key."""
    options.deliver(df if output else df.orderBy(*df.columns[:4]), output, name)


def report(spark: SparkSession, chosen: Namespace) -> None:
    """Run a report, such as top_sponsors, on a built warehouse."""
    report_fn = _get_choice(REPORTS, chosen.name)
    warehouse = open_warehouse(spark, chosen.warehouse)
    available = {"labels": read_labels(spark, chosen.labels), "rules": warehouse.rules}
    kwargs = {
        name: value
        for name, value in available.items()
        if name in inspect.signature(report_fn).parameters
    }
    _output_result(report_fn(warehouse, **kwargs), chosen.output, chosen.name)


def query(spark: SparkSession, chosen: Namespace) -> None:
    """Run any query directly on a directory of input tables, without a built warehouse."""
    _output_result(
        _get_choice(all_queries(), chosen.name)(spark, chosen.tables),
        chosen.output,
        chosen.name,
    )


def search(spark: SparkSession, chosen: Namespace) -> None:
    """Run a sponsor search for each request in a table of dashboard views."""
    warehouse = open_warehouse(spark, chosen.warehouse)
    labels = read_labels(spark, chosen.labels)
    views_df = read_table(spark, chosen.views, schemas.DASHBOARD_VIEWS)
    _output_result(
        dashboard.sponsor_search(warehouse, labels, views_df),
        chosen.output,
        "sponsor_search",
    )


def reclassify(spark: SparkSession, chosen: Namespace) -> None:
    """Show how many cases would change role family under an edited rule table."""
    edited_rules = collect_ordered_rules(read_rules(spark, chosen.edited), strict=True)
    warehouse = open_warehouse(spark, chosen.warehouse)
    transitions_df = titles.family_moves(warehouse, warehouse.rules, edited_rules)
    options.deliver(transitions_df.orderBy("old_family", "new_family"))


def sql(spark: SparkSession, chosen: Namespace) -> None:
    """Run trusted SQL on the gold tables and show the first rows, rounding doubles to four decimal places."""
    result_df = query_gold(spark, chosen.gold, chosen.text)
    double_columns = (name for name, dtype in result_df.dtypes if dtype == "double")
    options.deliver(
        result_df.withColumns(
            {name: F.round(f"`{name}`", 4) for name in double_columns}
        )
    )


COMMANDS = {
    report: "name --warehouse [--labels] [--output]",
    query: "name --tables [--output]",
    search: "--views --warehouse [--labels] [--output]",
    reclassify: "--edited --warehouse",
    sql: "text --gold",
}
