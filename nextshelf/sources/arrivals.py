"""Exactly-once incremental ingestion of an append-only table by arrival timestamp.

A timestamp alone is not a sufficient offset, because a load may arrive in several parts that share the same
timestamp. Rows at the latest timestamp are therefore snapshotted, and later additions are found by diffing.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, when

from nextshelf.errors import FeedChangedError
from nextshelf.functions.dates import DateLike, to_timestamp_ntz, in_time_range
from nextshelf.sources.folders import Folder
from nextshelf.sources.tables import Table


class FeedOffset(NamedTuple):
    """A feed position covering all `rows_before` rows that arrived before `time`, plus `rows_at` rows at `time`."""

    time: str | None = None
    rows_before: int = 0
    rows_at: int = 0


@dataclass(frozen=True)
class IncrementalFeed:
    """Reads `rows` incrementally by the `arrival` timestamp column, with latest-timestamp snapshots in `folder`."""

    rows: DataFrame
    arrival: str
    folder: Folder

    def require_unchanged(self, offset: FeedOffset) -> None:
        """Raise `FeedChangedError` if row counts show additions or removals in the range already ingested."""
        actual = self._count_up_to(offset.time)
        if actual.rows_before != offset.rows_before or actual.rows_at < offset.rows_at:
            raise FeedChangedError(
                f"rows with a {self.arrival} up to {offset.time} were added or removed after that time "
                "was taken in; start over in a new output folder"
            )

    def advance(self, offset: FeedOffset, cutoff: DateLike | None) -> FeedOffset:
        """Return the next batch's end offset: just before `cutoff`, or at the latest row if that is earlier."""
        latest_ts = F.max(self.arrival)
        cutoff_ts = to_timestamp_ntz(cutoff)
        end = least(latest_ts, cutoff_ts)
        end_time, cutoff_reached, is_after_offset = self.rows.agg(
            when(latest_ts.isNotNull(), end).cast("string"),
            cutoff_ts <= latest_ts,
            end > to_timestamp_ntz(offset.time),
        ).first()
        if cutoff_reached:
            return (
                offset
                if is_after_offset is False
                else self._count_up_to(end_time)._replace(rows_at=0)
            )
        end_offset = self._count_up_to(end_time)
        if end_offset.rows_at and not self._newest(end_offset).exists():
            self._newest(end_offset).replace(
                self.rows.filter(col(self.arrival) == to_timestamp_ntz(end_time))
            )
        return end_offset

    def between(self, start: FeedOffset, end: FeedOffset) -> DataFrame:
        """Return the rows between offsets `start` (exclusive) and `end` (inclusive)."""
        start_ts = to_timestamp_ntz(start.time)
        arrival_ts = col(self.arrival)
        rows_up_to_end = self.rows.filter(
            arrival_ts < to_timestamp_ntz(end.time)
        ).unionByName(self._rows_at(end))
        late_rows = rows_up_to_end.filter(arrival_ts == start_ts).exceptAll(
            self._rows_at(start)
        )
        newer_rows = rows_up_to_end.filter(
            in_time_range(self.arrival, start.time) & ~arrival_ts.eqNullSafe(start_ts)
        )
        return newer_rows.unionByName(late_rows)

    def _count_up_to(self, time: str | None) -> FeedOffset:
        if time is None:
            return FeedOffset()
        arrival_ts = col(self.arrival)
        end_ts = to_timestamp_ntz(time)
        return FeedOffset(
            time,
            *self.rows.agg(
                count_if(arrival_ts < end_ts), count_if(arrival_ts == end_ts)
            ).first(),
        )

    def _newest(self, offset: FeedOffset) -> Table:
        return Table(self.folder / f"up_to_row_{offset.rows_before + offset.rows_at}")

    def _rows_at(self, offset: FeedOffset) -> DataFrame:
        return self._newest(offset).read() if offset.rows_at else self.rows.limit(0)
