"""Jobs for safely rolling out changes to the refresh and rolling them back."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nextshelf.errors import RunIdConflictError
from nextshelf.functions.dates import DateLike
from nextshelf.operators.diff import diff_runs
from nextshelf.plans.refresh.jobs import publish_if_valid, published_map
from nextshelf.plans.refresh.publish import NAMESPACE, Reporting
from nextshelf.plans.refresh.runs import RunSettings
from nextshelf.plans.refresh.views import TOP_TEN_VIEW
from nextshelf.sources.reader import read_sales, read_table
from nextshelf.sources.scratch import output_folder

log = logging.getLogger(__name__)


def compare_top_ten(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the old and new rank and customer count of each product in either top ten, null where absent."""
    return diff_runs(before, after, ["area_id", "product_id"]).selectExpr(
        "area_id",
        "product_id",
        "old.product_rank AS old_rank",
        "new.product_rank AS new_rank",
        "old.suggested_customers AS old_customers",
        "new.suggested_customers AS new_customers",
    )


def suggest_change_rollout(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    namespace: str = NAMESPACE,
    start: DateLike | None = "2024-01-01",
    end: DateLike | None = "2025-01-01",
    strict: bool = False,
) -> DataFrame:
    """Roll out a prepare step limited to a date range and report how each area's top ten changed.

    If nothing is published yet, a baseline run over all orders is published first. The baseline is retained
    and stays live if the candidate run, over orders in [`start`, `end`), fails a check.

    Returns one row per area and product in either top ten, with its rank and customer count before and after.
    """
    sales = read_sales(spark, source)
    areas = read_table(spark, source, "areas")
    reporting = Reporting(output_folder(spark, output), namespace)
    baseline_run = reporting.current_run() or reporting.run().build(sales, areas)
    publish_if_valid(reporting, baseline_run, strict)
    candidate_run = reporting.run().build(sales, areas, RunSettings(start, end))
    live_run = (
        candidate_run
        if publish_if_valid(reporting, candidate_run, strict)
        else baseline_run
    )
    return compare_top_ten(baseline_run.read(TOP_TEN_VIEW), live_run.read(TOP_TEN_VIEW))


def suggest_logic_rollout(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    namespace: str = NAMESPACE,
    logic: str = "successors",
    run_id: str | None = None,
    resume: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Roll out a different prepare logic to the published views.

    `logic` accepts the same values as in `suggest_refresh`. If nothing is published yet, a baseline run with the
    original logic is published first. The baseline is retained and stays live if the new run fails a check or
    the map reconciliation.

    Returns the final published state: one row per area and suggested product, with the logic name, the number
    of accounts it is suggested to, and its top-ten rank.
    """
    sales = read_sales(spark, source)
    areas = read_table(spark, source, "areas")
    settings = RunSettings(logic=logic)
    reporting = Reporting(output_folder(spark, output), namespace)
    baseline_run = reporting.current_run() or reporting.run().build(sales, areas)
    publish_if_valid(reporting, baseline_run, strict)
    publish_if_valid(
        reporting,
        reporting.run(run_id).build(sales, areas, settings, resume=resume),
        strict,
    )
    live_run = reporting.current_run() or baseline_run
    live_map = published_map(reporting, live_run, strict).withColumn(
        "logic", lit(live_run.recorded_settings()["logic"])
    )
    return live_map.select(
        "area_id", "product_id", "logic", "suggested_customers", "product_rank"
    )


def suggest_publish_rollback(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    namespace: str = f"{NAMESPACE}_rehearsal",
    cutoff: DateLike = "2024-10-01",
) -> DataFrame:
    """Run a rollback drill and return a snapshot of the top-ten view after each of its four steps.

    1. Publish 'old', built from orders before `cutoff`.
    2. Publish 'new', built from all orders.
    3. Try to republish the old run as 'new', which is rejected as a run ID conflict.
    4. Roll back to 'old'.

    The `non_empty` check is waived for the drill, so a run with no suggestions is published as empty views.
    """
    sales = read_sales(spark, source)
    areas = read_table(spark, source, "areas")
    reporting = Reporting(output_folder(spark, output), namespace)

    def build_and_publish(run_id: str, settings: RunSettings) -> None:
        reporting.publish(
            reporting.run(run_id).build(sales, areas, settings), waived=["non_empty"]
        )

    def snapshot_top_ten(step_no: int) -> DataFrame:
        return reporting.view(TOP_TEN_VIEW).select(
            lit(step_no).alias("step_no"),
            lit(reporting.current_run().run_id).alias("run_id"),
            "area_id",
            "product_rank",
            "product_id",
            "suggested_customers",
        )

    build_and_publish("old", RunSettings(end=cutoff))
    snapshots = [snapshot_top_ten(1)]
    build_and_publish("new", RunSettings())
    snapshots.append(snapshot_top_ten(2))
    try:
        build_and_publish("new", RunSettings(end=cutoff))
    except RunIdConflictError as exc:
        log.info("refused, as it should be: %s", exc)
    snapshots.append(snapshot_top_ten(3))
    reporting.roll_back("old")
    snapshots.append(snapshot_top_ten(4))
    return reduce(DataFrame.unionByName, snapshots)
