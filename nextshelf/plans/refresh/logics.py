"""Registry of the prepare logic variants available to a run.

Each variant transforms the source tables before staging. Suggestions are generated for the transformed accounts.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from nextshelf.operators.chains import resolve_roots
from nextshelf.plans.lists.located import repair_account_areas
from nextshelf.plans.lists.returns import prepare_uncancelled
from nextshelf.plans.refresh.prepare import prepare
from nextshelf.sources.reader import Sales
from nextshelf.sources.scratch import materialize

ORIGINAL = "original"


@dataclass(frozen=True)
class PrepareLogic:
    """A variant of the prepare step.

    `adjust` transforms the sales tables given the areas, `stage` builds the staging table, and `popular` is a
    SQL predicate selecting the staged rows that count toward popularity.
    """

    adjust: Callable[[Sales, DataFrame], Sales] = lambda sales, areas: sales
    stage: Callable[[Sales], DataFrame] = prepare
    popular: str = "true"


def _map_to_successors(sales: Sales, areas: DataFrame) -> Sales:
    successor_lookup = materialize(
        resolve_roots(sales.products, "product_id", "successor_id", "current_id")
    )
    lines = sales.lines.join(successor_lookup, "product_id").drop("product_id")
    return replace(sales, lines=lines.withColumnRenamed("current_id", "product_id"))


def _filter_paid_lines(sales: Sales, areas: DataFrame) -> Sales:
    return replace(sales, lines=sales.lines.filter("price > 0"))


def _assign_areas_by_location(sales: Sales, areas: DataFrame) -> Sales:
    accounts = repair_account_areas(sales.accounts, areas, correct_conflicts=False)
    return replace(sales, accounts=materialize(accounts))


PREPARE_LOGICS = {
    ORIGINAL: PrepareLogic(),
    "successors": PrepareLogic(_map_to_successors),
    "paid": PrepareLogic(_filter_paid_lines),
    "located_areas": PrepareLogic(_assign_areas_by_location),
    "net_of_returns": PrepareLogic(stage=prepare_uncancelled, popular="NOT sent_back"),
}
