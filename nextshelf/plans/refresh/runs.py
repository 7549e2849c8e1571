"""A single refresh run, with each stage stored as a table in the run's folder."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from nextshelf.errors import RunIdConflictError
from nextshelf.functions.dates import DateLike, in_time_range
from nextshelf.functions.money import total_revenue
from nextshelf.plans.refresh.checks import check_suggestions
from nextshelf.plans.refresh.logics import PREPARE_LOGICS, ORIGINAL
from nextshelf.plans.refresh.process import LIST_LENGTH, suggest
from nextshelf.plans.refresh.views import (
    MAP_VIEW,
    TOP_TEN_VIEW,
    rank_most_suggested,
    suggestion_map,
)
from nextshelf.sources.folders import Folder, Journal
from nextshelf.sources.reader import Sales
from nextshelf.sources.tables import Table

log = logging.getLogger(__name__)

STAGING = "staging"
SUGGESTIONS = "suggestions"
CHECKS = "checks"
STAGES = (STAGING, SUGGESTIONS, CHECKS, MAP_VIEW, TOP_TEN_VIEW)


@dataclass(frozen=True)
class RunSettings:
    """Run configuration: the order date range [`start`, `end`), suggestion list length and prepare logic."""

    start: DateLike | None = None
    end: DateLike | None = None
    list_length: int = LIST_LENGTH
    logic: str = ORIGINAL

    def __post_init__(self):
        if self.logic not in PREPARE_LOGICS:
            raise ValueError(
                f"the prepare logic must be one of {', '.join(PREPARE_LOGICS)}, not {self.logic!r}"
            )


@dataclass(frozen=True)
class Run:
    """The outputs of one run. A stage is complete if and only if its table exists."""

    run_id: str
    folder: Folder

    def table(self, stage: str) -> Table:
        """Return the output table for a stage."""
        return Table(self.folder / stage)

    def read(self, stage: str) -> DataFrame:
        """Read the output of a completed stage."""
        return self.table(stage).read()

    def recorded_settings(self) -> dict[str, str] | None:
        """Return the settings the run was started with, as strings. A missing `logic` defaults to 'original'."""
        recorded = Journal(self.folder / "_settings").latest()
        return recorded and {"logic": ORIGINAL} | recorded

    def claim(self, settings: RunSettings, resume: bool = False) -> None:
        """Reserve the run ID. An existing run can only be resumed, and only with the same settings."""
        requested = {name: str(value) for name, value in asdict(settings).items()}
        recorded = self.recorded_settings()
        if recorded is None:
            Journal(self.folder / "_settings").add(requested)
        elif not resume:
            raise RunIdConflictError(f"run {self.run_id} already exists")
        elif recorded != requested:
            raise RunIdConflictError(
                f"run {self.run_id} was started with other settings: {recorded}"
            )

    def build(
        self,
        sales: Sales,
        areas: DataFrame | None,
        settings: RunSettings = RunSettings(),
        *,
        resume: bool = False,
        until: str = STAGES[-1],
    ) -> "Run":
        """Compute and write the incomplete stages up to and including `until`. Published data is unaffected.

        `areas` is required only by the map stage and by a prepare logic that assigns areas by location.
        """
        stages = STAGES[: STAGES.index(until) + 1]
        self.claim(settings, resume)
        list_length = settings.list_length
        logic = PREPARE_LOGICS[settings.logic]
        headers = sales.headers.filter(
            in_time_range("order_ts", settings.start, settings.end)
        )
        get_adjusted_sales = cache(
            lambda: logic.adjust(replace(sales, headers=headers), areas)
        )
        stage_builders: dict[str, Callable[[], DataFrame]] = {
            STAGING: lambda: logic.stage(get_adjusted_sales()),
            SUGGESTIONS: lambda: suggest(
                self.read(STAGING),
                get_adjusted_sales().accounts,
                list_length,
                logic.popular,
            ),
            CHECKS: lambda: check_suggestions(
                self.read(SUGGESTIONS),
                self.read(STAGING),
                get_adjusted_sales().accounts,
                sales.products,
                list_length,
            ),
            MAP_VIEW: lambda: suggestion_map(
                self.read(SUGGESTIONS), areas, sales.products
            ),
            TOP_TEN_VIEW: lambda: rank_most_suggested(self.read(MAP_VIEW)),
        }
        for stage in stages:
            if self.table(stage).exists():
                log.info("run %s: keeping the finished stage %s", self.run_id, stage)
            else:
                self.table(stage).replace(stage_builders[stage]())
        return self

    def contents(self) -> DataFrame:
        """Summarize a completed run by area: staged revenue and the row count of each output."""
        combined = self.read(STAGING).select(
            "area_id", "revenue", lit(STAGING).alias("stage")
        )
        for stage in (SUGGESTIONS, MAP_VIEW, TOP_TEN_VIEW):
            stage_output = self.read(stage).select("area_id", lit(stage).alias("stage"))
            combined = combined.unionByName(stage_output, allowMissingColumns=True)
        stage = col("stage")
        return combined.groupBy("area_id").agg(
            count_if(stage == STAGING).alias("staged_rows"),
            total_revenue(),
            count_if(stage == SUGGESTIONS).alias("suggestion_rows"),
            count_if(stage == MAP_VIEW).alias("map_rows"),
            count_if(stage == TOP_TEN_VIEW).alias("top_rows"),
        )
