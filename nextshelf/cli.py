"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from nextshelf.errors import JobStopped
from nextshelf.models import acceptance, demand, peer_groups, tastes, uplift
from nextshelf.plans.audit import (
    backtest,
    comparison,
    coverage,
    quality,
    reconciliation,
    sample,
)
from nextshelf.plans.baskets import next_order, similar_customers, together, walk
from nextshelf.plans.lists import (
    category_gaps,
    chain,
    eligible,
    located,
    merged_shops,
    nearby,
    prospects,
    recent,
    reorder,
    rep_picks,
    returns,
    segment,
    similar_products,
    stock,
)
from nextshelf.plans.maps import (
    area_lookup,
    cells,
    drilldown,
    penetration,
    pins,
    trade_clusters,
    value,
)
from nextshelf.plans.refresh import gate, jobs, prepare, process, rollout, views
from nextshelf.plans.reports import (
    adoption,
    best_sellers,
    bridge,
    estimates,
    offers,
    repeat_offers,
)
from nextshelf.plans.upkeep import (
    accounts,
    area_history,
    backfill,
    corrections,
    duplicates,
    export,
    inbox,
    incremental,
    nightly,
    successors,
    sync,
)
from nextshelf.session import build_session
from nextshelf.sources.folders import Folder
from nextshelf.sources.tables import Table
from nextshelf.streaming import (
    lapse_alerts,
    offer_acceptance,
    offer_orders,
    suggestions,
    weekly_top_ten,
)

JOBS: Sequence[Callable[..., DataFrame]] = (
    jobs.suggest_refresh,
    nightly.suggest_refresh_from_feeds,
    jobs.suggest_refresh_warehouse,
    jobs.suggest_checks,
    jobs.suggest_rollback,
    jobs.suggest_attach,
    prepare.suggest_prepare,
    process.suggest_process,
    views.suggest_map,
    views.top_ten_suggested_products,
    rollout.suggest_change_rollout,
    rollout.suggest_logic_rollout,
    gate.suggest_release_gate,
    rollout.suggest_publish_rollback,
    backtest.suggest_backtest,
    comparison.suggest_diff,
    comparison.suggest_list_churn,
    coverage.suggest_coverage,
    quality.source_quality_report,
    reconciliation.prepare_reconciliation,
    sample.suggest_trial_sample,
    accounts.accounts_upsert,
    area_history.account_area_history,
    backfill.top_ten_backfill,
    corrections.order_lines_merge,
    duplicates.account_duplicate_groups,
    export.suggest_export_files,
    inbox.order_inbox_load,
    incremental.suggest_prepare_incremental,
    successors.prepare_with_successors,
    sync.suggest_sync_account_moves,
    category_gaps.suggest_category_gaps,
    chain.suggest_within_chain,
    eligible.suggest_eligible,
    located.suggest_by_located_area,
    merged_shops.suggest_for_merged_shops,
    nearby.suggest_nearby,
    prospects.product_prospects,
    recent.suggest_recent,
    reorder.suggest_reorder,
    rep_picks.suggest_with_rep_picks,
    returns.suggest_net_of_returns,
    segment.suggest_by_segment,
    similar_products.suggest_from_similar_products,
    stock.suggest_within_stock,
    next_order.next_order_products,
    similar_customers.approx_similar_customers,
    together.bought_together_rules,
    together.frequent_bundles,
    walk.area_product_walk,
    best_sellers.top_ten_sold_products,
    best_sellers.top_ten_sold_as_of_area,
    best_sellers.top_ten_monthly_movers,
    estimates.approx_top_ten_preview,
    estimates.approx_rolling_buyers,
    estimates.approx_product_spend_quantiles,
    offers.offer_conversion,
    offers.offer_version_comparison,
    repeat_offers.offer_repeat_response,
    adoption.offer_lasting_adoption,
    bridge.area_revenue_bridge,
    area_lookup.map_area_lookup,
    cells.map_cells_top_ten,
    drilldown.map_drilldown_totals,
    penetration.map_product_penetration,
    pins.map_customer_pins,
    trade_clusters.map_trade_clusters,
    value.map_suggestion_value,
    lapse_alerts.stream_lapse_alerts,
    offer_acceptance.stream_offer_acceptance,
    offer_orders.stream_offer_orders,
    suggestions.stream_suggestions,
    weekly_top_ten.stream_weekly_top_ten,
    acceptance.offer_acceptance_model,
    demand.top_ten_demand_forecast,
    peer_groups.customer_peer_groups,
    tastes.suggest_learned,
    uplift.offer_uplift_model,
)

# Help text for options shared across jobs. Job-specific options are documented in each job's docstring.
COMMON_OPTIONS = {
    "source": "folder with the source tables, each as <name>.parquet",
    "output": "folder in which the job keeps its tables from run to run",
    "namespace": "database that holds the two reporting views",
    "run_id": "name of the run; a new run without one is named after the time",
    "resume": "go on with a stopped run of this id",
    "strict": "fail the command if a check fails",
    "start": "count only orders placed at this time or later",
    "end": "count only orders placed before this time",
    "list_length": "suggestions per customer",
    "batches": "about how many batches to take the feed's files in",
}


def main(
    argv: Sequence[str] | None = None,
    offered: Sequence[Callable[..., DataFrame]] = JOBS,
) -> None:
    """Run a job and write its result as a table to `--result`, or print the first rows if that is not set."""
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    result_folder = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nextshelf").setLevel(logging.INFO)
    spark = build_session(f"nextshelf {job.__name__}")
    try:
        result_df = job(spark, **options)
    except JobStopped as error:
        sys.exit(f"{job.__name__} stopped: {error}")
    if result_folder:
        (data_folder,) = (
            Table(Folder(spark, result_folder)).replace(result_df).live_folders()
        )
        print(data_folder.path)
    else:
        result_df.show(truncate=False)


def build_parser(
    offered: Sequence[Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job in `offered`."""
    parser = argparse.ArgumentParser(
        prog="nextshelf", description="Product suggestions on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in offered:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_kwargs(parameter)
            )
        subparser.add_argument(
            "--result", help="folder in which to store what the job returns"
        )
    return parser


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    help_text = COMMON_OPTIONS.get(parameter.name, "")
    # A trial run's tables are deleted when the process exits, so the CLI always requires `output`.
    if default is parameter.empty or parameter.name == "output":
        return {"required": True, "help": help_text}
    # Default to strict, since a scheduler can only detect a failed check through the exit status.
    if parameter.name == "strict":
        default = True
    kwargs = {"default": default, "help": f"{help_text} (default: {default})"}
    if isinstance(default, bool):
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return kwargs | {"nargs": "*", "type": type(default[0])}
    return kwargs | {"type": str if default is None else type(default)}
