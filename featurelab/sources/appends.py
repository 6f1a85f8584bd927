"""An append-only Parquet table with exactly-once writes per batch label.

Each batch is committed atomically as a directory named after its label. Existing labels are
skipped, so micro-batch replays and duplicate deliveries are idempotent, and an interrupted write
leaves the table unchanged.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featurelab.sources import files
from featurelab.sources.tables import scan_parquet, create_small_dataframe


def validate_label(label: str) -> str:
    """Return `label` if it is safe to use in a directory name; otherwise raise ValueError."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
        raise ValueError(
            f"a label consists of letters, digits, '_', '.' and '-', not {label!r}"
        )
    return label


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table stored in a directory that any Parquet reader can read."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, label: str) -> bool:
        """Append a batch. Return False without evaluating `df` if `label` already exists."""
        batch_dir = f"{self.path}/batch={validate_label(label)}"
        return files.publish_once(
            self.spark, batch_dir, df.select(*self.schema.names).write.parquet
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        if not files.list_names(self.spark, self.path):
            return create_small_dataframe(self.spark, [], self.schema)
        return scan_parquet(self.spark, self.path, self.schema)
