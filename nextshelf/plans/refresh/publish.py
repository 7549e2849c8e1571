"""Publish runs behind stable view names so that downstream reports do not need to change."""

import logging
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from nextshelf.errors import ChecksFailedError, RunNotPublishedError, ViewsInUseError
from nextshelf.plans.refresh.checks import get_failed_checks
from nextshelf.plans.refresh.runs import CHECKS, SUGGESTIONS, Run
from nextshelf.plans.refresh.views import MAP_VIEW, TOP_TEN_VIEW
from nextshelf.sources.folders import Folder, Journal
from nextshelf.sources.scratch import is_scratch

log = logging.getLogger(__name__)

NAMESPACE = "commercial"

# Views are switched in this order.
_VIEWS = (MAP_VIEW, TOP_TEN_VIEW)

# View comment that marks a trial run. Its files are deleted when the session ends, so it may only replace
# other trial views.
_TRIAL = "trial run"


@dataclass(frozen=True)
class Reporting:
    """Manages the runs stored under `folder` and the two views in `namespace` that expose the current run."""

    folder: Folder
    namespace: str = NAMESPACE

    def run(self, run_id: str | None = None) -> Run:
        """Return the run for `run_id`, whether or not it has been built. Generates a new ID if none is given."""
        run_id = run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", run_id):
            raise ValueError(
                f"{run_id!r} cannot name a folder, so it cannot be a run id"
            )
        return Run(run_id, self.folder / "runs" / run_id)

    def current_run(self) -> Run | None:
        """Return the run that the views point to, or None if nothing has been published."""
        record = self._journal.latest()
        return self.run(record["run_id"]) if record else None

    def view(self, name: str) -> DataFrame:
        """Return the current contents of a published view."""
        return self.folder.spark.table(self._qualified(name))

    def publish(self, run: Run, waived: Collection[str] = ()) -> None:
        """Switch the views to a built run, or raise `ChecksFailedError` and leave them unchanged.

        A previously published run is skipped, so restarting it cannot undo a later switch. In that case, any
        views missing from this session's catalog are recreated for the current run.
        """
        if self._was_published(run.run_id):
            if not all(
                self.folder.spark.catalog.tableExists(self._qualified(name))
                for name in _VIEWS
            ):
                self.attach()
            return
        failed_checks = get_failed_checks(run.read(CHECKS))
        if failed_checks.keys() - waived:
            raise ChecksFailedError(f"violations by check: {failed_checks}")
        self._try_map(run)
        self._switch(run)

    def roll_back(self, run_id: str) -> None:
        """Switch the views to a previously published run. No data is computed or written."""
        if not self._was_published(run_id):
            raise RunNotPublishedError(f"run {run_id} was never published")
        self._switch(self.run(run_id))

    def attach(self) -> None:
        """Register the current run's views in a session whose catalog does not persist them."""
        run = self.current_run()
        if run is None:
            raise RunNotPublishedError(f"nothing is published in {self.folder.path}")
        self._define_views(run)

    @property
    def _journal(self) -> Journal:
        return Journal(self.folder / "_published")

    def _was_published(self, run_id: str) -> bool:
        return any(record["run_id"] == run_id for record in self._journal.records())

    def _shows_kept_run(self) -> bool:
        catalog = self.folder.spark.catalog
        view_name = self._qualified(MAP_VIEW)
        return (
            catalog.tableExists(view_name)
            and catalog.getTable(view_name).description != _TRIAL
        )

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.namespace)}.{name}"

    def _try_map(self, run: Run) -> None:
        """Run the map view's query and reconcile its total with the suggestion row count."""
        validation_query = f"SELECT coalesce(sum(suggested_customers), 0) FROM ({_build_view_query(run, MAP_VIEW)})"
        actual_count = self.folder.spark.sql(validation_query).first()[0]
        expected_count = run.read(SUGGESTIONS).count()
        if actual_count != expected_count:
            raise ChecksFailedError(
                f"the map shows {actual_count} suggestions of {expected_count}"
            )

    def _switch(self, run: Run) -> None:
        self._define_views(run)
        self._journal.add({"run_id": run.run_id})
        log.info("the views in %s now show run %s", self.namespace, run.run_id)

    def _define_views(self, run: Run) -> None:
        # Resolve both outputs first so that a missing one cannot leave the views pointing to different runs.
        queries = {name: _build_view_query(run, name) for name in _VIEWS}
        spark = self.folder.spark
        is_trial = is_scratch(self.folder)
        if is_trial and self._shows_kept_run():
            raise ViewsInUseError(
                f"{self.namespace} is in use; name an output folder or another namespace"
            )
        comment = _TRIAL if is_trial else f"run {run.run_id}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.namespace)}")
        for name, query in queries.items():
            spark.sql(
                f"CREATE OR REPLACE VIEW {self._qualified(name)} COMMENT '{comment}' AS {query}"
            )


def _build_view_query(run: Run, name: str) -> str:
    (folder,) = run.table(name).live_folders()
    return f"SELECT * FROM parquet.{_quote_identifier(folder.uri())}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
