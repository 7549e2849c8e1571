"""End-to-end refresh jobs, from source files to published views."""

import logging

from pyspark.sql import DataFrame, SparkSession

from nextshelf.errors import ChecksFailedError
from nextshelf.functions.dates import DateLike
from nextshelf.plans.refresh.checks import get_failed_checks
from nextshelf.plans.refresh.logics import ORIGINAL
from nextshelf.plans.refresh.process import LIST_LENGTH
from nextshelf.plans.refresh.publish import NAMESPACE, Reporting
from nextshelf.plans.refresh.runs import CHECKS, SUGGESTIONS, Run, RunSettings
from nextshelf.plans.refresh.views import MAP_VIEW, TOP_TEN_VIEW
from nextshelf.sources.folders import Folder
from nextshelf.sources.reader import read_sales, read_table
from nextshelf.sources.scratch import output_folder
from nextshelf.sources.warehouse import read_warehouse

log = logging.getLogger(__name__)


def publish_if_valid(reporting: Reporting, run: Run, strict: bool = False) -> bool:
    """Publish `run` and return whether it succeeded. Validation failures are logged, or raised if `strict`."""
    try:
        reporting.publish(run)
    except ChecksFailedError as exc:
        if strict:
            raise
        log.error("run %s is not published: %s", run.run_id, exc)
        return False
    return True


def published_map(reporting: Reporting, run: Run, strict: bool) -> DataFrame:
    """Publish `run` and return its suggestion map with top-ten ranks, or no rows if validation fails."""
    suggestion_map = run.read(MAP_VIEW)
    product_ranks = run.read(TOP_TEN_VIEW).select(
        "area_id", "product_id", "product_rank"
    )
    ranked = suggestion_map.join(product_ranks, ["area_id", "product_id"], "left")
    ranked = ranked.select(*suggestion_map.columns, "product_rank")
    return ranked if publish_if_valid(reporting, run, strict) else ranked.limit(0)


def suggest_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    namespace: str = NAMESPACE,
    run_id: str | None = None,
    resume: bool = False,
    start: DateLike | None = None,
    end: DateLike | None = None,
    list_length: int = LIST_LENGTH,
    strict: bool = False,
    logic: str = ORIGINAL,
) -> DataFrame:
    """Stage purchases, compute and validate suggestions, and publish the map and top-ten views.

    Each stage is written under `runs/<run_id>` in `output`. The views in `namespace` are switched, map view
    first, only after all stages complete, the checks pass and the map reconciles with the suggestion count.
    Run IDs cannot be reused, but `resume` continues an interrupted run from its last completed stage.

    The prepare `logic` is 'original', 'successors', 'paid', 'located_areas' or 'net_of_returns'. It is recorded
    with the run and cannot be changed on resume.

    Returns the published map with each product's top-ten rank. If a check fails, nothing is published and the
    result is empty; with `strict`, the job raises `ChecksFailedError` instead.
    """
    sales = read_sales(spark, source)
    areas = read_table(spark, source, "areas")
    reporting = Reporting(output_folder(spark, output), namespace)
    run = reporting.run(run_id).build(
        sales, areas, RunSettings(start, end, list_length, logic), resume=resume
    )
    return published_map(reporting, run, strict)


def suggest_refresh_warehouse(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    namespace: str = f"{NAMESPACE}_warehouse",
    run_id: str | None = None,
    resume: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run the refresh on the shared warehouse tables, using nations as sales areas.

    Returns the published top ten: one row per area and rank, with names, account count and score.
    """
    sales, areas = read_warehouse(spark, source)
    reporting = Reporting(output_folder(spark, output), namespace)
    run = reporting.run(run_id).build(sales, areas, resume=resume)
    top_ten = run.read(TOP_TEN_VIEW).drop("best_rank")
    return top_ten if publish_if_valid(reporting, run, strict) else top_ten.limit(0)


def suggest_checks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    namespace: str = f"{NAMESPACE}_rep_picks",
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate suggestions entered by sales reps and publish them only if all seven checks pass.

    The picks are used as is, with `priority` as the rank and `confidence` as the score. The areas table is
    read only after the checks pass, to add labels to the suggestion map.

    Returns the validation report, which is saved either way: one row per check, with its violations.
    """
    sales = read_sales(spark, source)
    rep_picks = (
        read_table(spark, source, "rep_picks")
        .selectExpr(
            "customer_id",
            "product_id",
            "double(confidence) AS score",
            "priority AS suggest_rank",
        )
        .join(sales.accounts.select("customer_id", "area_id"), "customer_id", "left")
    )
    reporting = Reporting(output_folder(spark, output), namespace)
    run = reporting.run(run_id)
    run.claim(RunSettings())
    run.table(SUGGESTIONS).replace(rep_picks)
    run.build(sales, None, resume=True, until=CHECKS)
    if not get_failed_checks(run.read(CHECKS)):
        run.build(sales, read_table(spark, source, "areas"), resume=True)
    publish_if_valid(reporting, run, strict)
    return run.read(CHECKS)


def suggest_attach(
    spark: SparkSession, output: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Register both views for the run published in `output` in a catalog that does not have them yet.

    No data is computed or written. Returns the current top-ten view.
    """
    reporting = Reporting(Folder(spark, output), namespace)
    reporting.attach()
    return reporting.view(TOP_TEN_VIEW)


def suggest_rollback(
    spark: SparkSession, output: str, run_id: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Roll both views back to a previously published run without computing or writing any data.

    Returns the top-ten view after the rollback.
    """
    reporting = Reporting(Folder(spark, output), namespace)
    reporting.roll_back(run_id)
    return reporting.view(TOP_TEN_VIEW)
