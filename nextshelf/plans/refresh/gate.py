"""Release gate that blocks runs which pass validation but change the live suggestions too much."""

import logging
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from nextshelf.functions.dates import DateLike
from nextshelf.plans.refresh.jobs import publish_if_valid
from nextshelf.plans.refresh.prepare import PAIR_KEYS
from nextshelf.plans.refresh.publish import NAMESPACE, Reporting
from nextshelf.plans.refresh.runs import SUGGESTIONS, Run, RunSettings
from nextshelf.plans.refresh.views import MAP_VIEW
from nextshelf.sources.folders import Journal
from nextshelf.sources.reader import read_sales, read_table
from nextshelf.sources.scratch import output_folder

log = logging.getLogger(__name__)

COMPARISON = "comparison"
RECENT = "recent"


def count_pair_changes(live: DataFrame, candidate: DataFrame) -> DataFrame:
    """Count the customer-product pairs `kept`, `dropped` and `added` by the candidate in each area."""
    join_keys = ["area_id", *PAIR_KEYS]
    pairs = live.selectExpr(*join_keys, "true AS was").join(
        candidate.selectExpr(*join_keys, "true AS will"), join_keys, "full"
    )
    return pairs.groupBy("area_id").agg(
        expr("count_if(was AND will) AS kept"),
        expr("count_if(will IS NULL) AS dropped"),
        expr("count_if(was IS NULL) AS added"),
    )


def decision_journal(run: Run) -> Journal:
    """Return the journal of a run's release decisions and their supporting metrics."""
    return Journal(run.folder / "_decision")


def release_candidate(reporting: Reporting, candidate: Run, max_dropped: float) -> bool:
    """Publish a built run if it is valid and the fraction of live pairs it drops is at most `max_dropped`.

    The comparison and decision are saved with the run either way. Returns whether the views were switched.
    """
    live_run = reporting.current_run()
    candidate_suggestions = candidate.read(SUGGESTIONS)
    changes = count_pair_changes(
        live_run.read(SUGGESTIONS) if live_run else candidate_suggestions.limit(0),
        candidate_suggestions,
    )
    changes = candidate.table(COMPARISON).replace(changes).read()
    dropped_count, live_count = (
        total or 0
        for total in changes.selectExpr("sum(dropped)", "sum(kept + dropped)").first()
    )
    within_threshold = dropped_count <= Fraction(str(max_dropped)) * live_count
    if not within_threshold:
        log.warning(
            "run %s is refused: it drops %d of %d suggestions",
            candidate.run_id,
            dropped_count,
            live_count,
        )
    switched = within_threshold and publish_if_valid(reporting, candidate)
    metrics = {
        "live_run": live_run and live_run.run_id,
        "live_pairs": live_count,
        "dropped": dropped_count,
    }
    decision_journal(candidate).add(
        metrics | {"max_dropped": max_dropped, "switched": switched}
    )
    return switched


def suggest_release_gate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    namespace: str = NAMESPACE,
    candidates: tuple[str, ...] = (RECENT, "paid"),
    max_dropped: float = 0.2,
    recent_from: DateLike = "2024-07-01",
) -> DataFrame:
    """Compare each candidate run with the live run and reject it if it drops too many suggestions.

    If nothing is published yet, a baseline run over all purchases is published first. Each entry in `candidates`
    names a prepare logic, or is 'recent' for orders on or after `recent_from`. Candidates are evaluated in order.
    Each is published if it passes validation and the fraction of currently live customer-product pairs it drops
    is at most `max_dropped`.

    Returns one row per candidate and area with the kept, dropped and added pair counts, whether the views were
    switched, and the suggestion count in the map view after the decision.
    """
    sales = read_sales(spark, source)
    areas = read_table(spark, source, "areas")
    candidate_settings = [
        RunSettings(start=recent_from) if name == RECENT else RunSettings(logic=name)
        for name in candidates
    ]
    reporting = Reporting(output_folder(spark, output), namespace)
    publish_if_valid(
        reporting, reporting.current_run() or reporting.run().build(sales, areas)
    )

    def build_and_release(name: str, settings: RunSettings) -> DataFrame:
        run = reporting.run().build(sales, areas, settings)
        switched = lit(release_candidate(reporting, run, max_dropped)).alias("switched")
        live_map = (
            reporting.view(MAP_VIEW)
            if reporting.current_run()
            else run.read(MAP_VIEW).limit(0)
        )
        live_counts = live_map.groupBy("area_id").agg(
            F.sum("suggested_customers").alias("live_suggestions")
        )
        report = (
            run.read(COMPARISON)
            .withColumn("switched", switched)
            .join(live_counts, "area_id", "left")
        )
        return report.fillna(0, "live_suggestions").select(
            lit(name).alias("candidate"), "*"
        )

    return reduce(
        DataFrame.unionByName, map(build_and_release, candidates, candidate_settings)
    )
