"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing its replacement. Here, every write goes to a new `version=N`
folder and is committed only once a journal record lists it. A failed write therefore leaves the previous version
readable, partial files are never read, and nothing is overwritten or deleted. Concurrent writers are not supported.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from nextshelf.errors import MissingTableError
from nextshelf.session import tuned
from nextshelf.sources.folders import Folder, Journal
from nextshelf.sources.sizing import sized_for

log = logging.getLogger(__name__)

# Appends and upserts are compacted once a read would have to merge MAX_VERSIONS versions. The base version
# is also rewritten only if the deltas reach REWRITE_SHARE of its row count.
MAX_VERSIONS = 24
REWRITE_SHARE = 0.25

_VERSION = "version"
_REMOVED = "_removed"


@dataclass(frozen=True)
class Table:
    """A versioned table stored in `folder`. `keys` are the non-null columns that `upsert` matches rows on.

    Each write takes an optional, increasing `batch` number and is skipped if that batch has already been
    committed, which makes replays idempotent.
    """

    folder: Folder
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    max_rows_per_file: int | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._journal.latest() is not None

    def holds(self, batch: int | None) -> bool:
        """Return whether `batch` has already been committed."""
        if batch is None:
            return False
        last_batch = (self._journal.latest() or {}).get("batch")
        return last_batch is not None and batch <= last_batch

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read(self._current())

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the current snapshot or, before the first write, return an empty copy of `template_df`."""
        state = self._journal.latest()
        return template_df.limit(0) if state is None else self._read(state)

    def live_folders(self) -> list[Folder]:
        """Return the version folders in the current snapshot. All others are superseded or uncommitted."""
        return [
            self._version_folder(version) for version in self._current()["versions"]
        ]

    def stored_rows(self) -> int:
        """Count the rows that a read has to scan, including superseded ones."""
        state = self._journal.latest()
        return 0 if state is None else self._scan(state, state["versions"]).count()

    def replace(
        self, df: DataFrame, batch: int | None = None, clustered: bool = False
    ) -> "Table":
        """Overwrite the table with `df`, skipping the shuffle if it is already `clustered` by the partition columns."""
        if not self.holds(batch):
            self._journal.add(self._rewritten(df, clustered) | {"batch": batch})
        return self

    def append(self, df: DataFrame, batch: int | None = None) -> "Table":
        """Append `df` to the table."""
        return self._extend(df, df, batch, superseding=False)

    def upsert(
        self, df: DataFrame, removed: DataFrame | None = None, batch: int | None = None
    ) -> "Table":
        """Delete every existing row whose key is in `df` or `removed`, then insert `df`.

        Only the delta is written, regardless of table size.
        """
        delta = df if removed is None else _with_tombstones(df, removed, self.keys)
        return self._extend(df, delta, batch, superseding=True)

    @property
    def _journal(self) -> Journal:
        """The commit log, recording the `schema`, live `versions`, `superseding` versions and last `batch`."""
        return Journal(self.folder / "_journal")

    def _current(self) -> dict:
        state = self._journal.latest()
        if state is None:
            raise MissingTableError(f"no finished table in {self.folder.path}")
        return state

    def _version_folder(self, version: int) -> Folder:
        return self.folder / f"{_VERSION}={version}"

    def _extend(
        self, df: DataFrame, delta: DataFrame, batch: int | None, superseding: bool
    ) -> "Table":
        state = self._journal.latest()
        if state is None:
            return self.replace(df, batch)
        if self.holds(batch):
            return self
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(state["schema"])
        }
        if dict(df.dtypes) != expected_types:
            raise ValueError(
                f"{self.folder.path} has the columns {expected_types}, not {dict(df.dtypes)}"
            )
        version = self._write(delta)
        if not self._scan(state, [version]).isEmpty():
            state["versions"].append(version)
            if superseding:
                state["superseding"].append(version)
                state["keys"] = list(self.keys)
        if len(state["versions"]) >= MAX_VERSIONS:
            state |= self._folded(state)
        self._journal.add(state if batch is None else state | {"batch": batch})
        return self

    def _folded(self, state: dict) -> dict:
        """Compact the live versions, at a cost proportional to the size of the deltas rather than the table."""
        base_version, *delta_versions = state["versions"]
        if (
            self._scan(state, delta_versions).count()
            >= REWRITE_SHARE * self._scan(state, [base_version]).count()
        ):
            return self._rewritten(self._read(state))
        delta = self._read(state | {"versions": delta_versions})
        superseding = []
        if state["superseding"]:
            upserts = self._scan(state, state["superseding"])
            superseding = [
                self._write(
                    _with_tombstones(delta.limit(0), upserts, state["keys"]).distinct()
                )
            ]
        return {
            "versions": [base_version, *superseding, self._write(delta)],
            "superseding": superseding,
        }

    def _rewritten(self, df: DataFrame, clustered: bool = False) -> dict:
        schema = df.schema.toNullable().jsonValue()
        return {
            "schema": schema,
            "versions": [self._write(df, clustered)],
            "superseding": [],
        }

    def _write(self, df: DataFrame, clustered: bool = False) -> int:
        version = _next_version(self.folder)
        if self.partition_by and not clustered:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.partitionBy(*self.partition_by)
        if self.max_rows_per_file:
            writer = writer.option("maxRecordsPerFile", self.max_rows_per_file)
        path = self._version_folder(version).path
        with sized_for(df):
            writer.parquet(path)
        log.info("wrote %s", path)
        return version

    def _scan(self, state: dict, versions: list[int]) -> DataFrame:
        schema = (
            StructType.fromJson(state["schema"])
            .add(_REMOVED, "boolean")
            .add(_VERSION, "integer")
        )
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        with tuned(self.folder.spark):
            return reader.parquet(
                *(self._version_folder(version).path for version in versions)
            )

    def _read(self, state: dict) -> DataFrame:
        df = self._scan(state, state["versions"])
        if state["superseding"]:
            df = _drop_superseded(
                df, self._scan(state, state["superseding"]), state["keys"]
            )
        return df.select(*StructType.fromJson(state["schema"]).fieldNames())


@dataclass(frozen=True)
class VersionedArtifact:
    """A versioned non-table output, such as an export or model. The latest committed version is current."""

    folder: Folder

    def add(self, write_fn: Callable[[Folder], None]) -> None:
        """Call `write_fn` on a new version folder and commit that version only if the call succeeds."""
        name = f"{_VERSION}={_next_version(self.folder)}"
        with tuned(self.folder.spark):
            write_fn(self.folder / name)
        Journal(self.folder / "_journal").add({"folder": name})
        log.info("wrote %s", (self.folder / name).path)

    def current(self) -> Folder:
        """Return the folder of the latest committed version."""
        record = Journal(self.folder / "_journal").latest()
        if record is None:
            raise MissingTableError(f"nothing finished in {self.folder.path}")
        return self.folder / record["folder"]


def _with_tombstones(
    df: DataFrame, removed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return df.unionByName(
        removed.select(*keys, lit(True).alias(_REMOVED)), allowMissingColumns=True
    )


def _drop_superseded(
    df: DataFrame, upserts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop tombstones and any rows whose key was updated or deleted by a later upsert."""
    old = df.filter(col(_REMOVED).isNull()).alias("old")
    new = upserts.select(*keys, _VERSION).distinct().alias("new")
    key_conditions = [col(f"old.{key}") == col(f"new.{key}") for key in keys]
    return old.join(
        new, [*key_conditions, col(f"old.{_VERSION}") < col(f"new.{_VERSION}")], "anti"
    )


def _next_version(folder: Folder) -> int:
    """Return the next version number after all existing `version=N` subfolders, committed or not."""
    prefix = f"{_VERSION}="
    existing_versions = [
        int(name.removeprefix(prefix))
        for name in folder.names()
        if name.startswith(prefix)
    ]
    return max(existing_versions, default=0) + 1
