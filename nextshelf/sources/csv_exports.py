"""CSV exports that preserve free-text fields exactly."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from nextshelf.session import tuned
from nextshelf.sources.folders import Folder

# RFC 4180 quoting. A fixed line separator keeps Spark from changing the line breaks inside a field.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable (one task reads each file), so file size must be bounded.
MAX_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class CsvExport:
    """A CSV export in a dedicated `folder`, so that any CSV reader can read it directly.

    A new export is written to a draft folder and swapped in when complete. Earlier ones move to `<folder>_archive`.
    """

    folder: Folder
    schema: str
    partition_by: str

    def write(self, df: DataFrame) -> "CsvExport":
        """Write `df` partitioned by `partition_by` and make it the current export."""
        writer = df.hint("rebalance", self.partition_by).write.partitionBy(
            self.partition_by
        )
        writer = writer.options(
            **CSV_OPTIONS, quoteAll="true", maxRecordsPerFile=MAX_ROWS_PER_FILE
        )
        archive = Folder(self.folder.spark, f"{self.folder.path.rstrip('/')}_archive")
        export_id = _unique_name()
        with tuned(df.sparkSession):
            writer.csv((archive / f"draft-{export_id}").path)
        if self.folder.exists():
            self.folder.move_to(archive / f"until-{export_id}")
        (archive / f"draft-{export_id}").move_to(self.folder)
        return self

    def read(self) -> DataFrame:
        """Read the current export, failing on any file that does not match the schema."""
        reader = self.folder.spark.read.schema(self.schema).options(
            **CSV_OPTIONS, multiLine="true"
        )
        return reader.csv(self.folder.path, mode="FAILFAST", enforceSchema=False)


def _unique_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
