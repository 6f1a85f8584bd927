"""A table stored as a small number of Parquet directories (parts) tracked by a manifest.

Each change is written to a new directory and committed atomically by replacing the manifest, which
also records the applied batch labels. Reads and writes never list the table directory and do not
slow down as its history grows. Only one writer at a time is supported.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurelab.sources import files
from featurelab.sources.appends import validate_label
from featurelab.sources.tables import scan_parquet, create_small_dataframe


class PartManifest:
    """Tracks the parts of a stored table, oldest first.

    If `schema` is given, a missing table is created empty; otherwise the table must exist. Parts
    that this instance wrote and then compacted are deleted at the next compaction, which gives
    readers time to finish. Superseded parts from earlier runs are retained and listed by `unused`.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self._spark = spark
        self._path = path
        self._manifest = f"{path}/_manifest.json"
        self._own = files.FolderTracker(spark)
        self._retired = []
        if schema is not None and not files.exists(spark, self._manifest):
            empty_manifest = {
                "schema": schema.toNullable().jsonValue(),
                "parts": {},
                "labels": {},
            }
            files.write_json(spark, self._manifest, empty_manifest)
        self.schema = StructType.fromJson(self._load()["schema"])

    def has(self, label: str) -> bool:
        """Return whether the batch with this label has been committed."""
        prefix, seq_num = _parse_label(label)
        return any(
            low <= seq_num <= high
            for low, high in self._load()["labels"].get(prefix, [])
        )

    def read(self) -> list[DataFrame]:
        """Return one DataFrame per part, or a single empty DataFrame for a new table."""
        part_dfs = [self._scan(name) for name in self._load()["parts"]]
        return part_dfs or [create_small_dataframe(self._spark, [], self.schema)]

    def is_new(self) -> bool:
        """Return whether the table has no parts yet."""
        return not self._load()["parts"]

    def add(self, df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> None:
        """Append a part and record its label."""
        manifest, (prefix, seq_num) = self._load(), _parse_label(label)
        manifest["parts"] |= self._write(df, partition_by)
        committed_ranges = manifest["labels"].setdefault(prefix, [])
        if committed_ranges and committed_ranges[-1][1] == seq_num - 1:
            committed_ranges[-1][1] = seq_num
        else:
            committed_ranges.append([seq_num, seq_num])
        files.write_json(self._spark, self._manifest, manifest)

    def compact(
        self,
        max_parts: int,
        merge_fn: Callable[[list[DataFrame]], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Merge the newest parts into one if the table has more than `max_parts`.

        An older part is included only once the newer parts total at least half its size, so small
        changes do not trigger a rewrite of a large table.
        """
        manifest = self._load()
        names = list(manifest["parts"])
        sizes = list(manifest["parts"].values())
        if len(names) <= max(max_parts, 1):
            return
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
        )
        start = min(next(eligible_indices, len(names)), len(names) - 2)
        merged = self._write(
            merge_fn([self._scan(name) for name in names[start:]]), partition_by
        )
        manifest["parts"] = dict(zip(names[:start], sizes)) | merged
        files.write_json(self._spark, self._manifest, manifest)
        for name in self._retired:
            self._own.remove_if_own(f"{self._path}/{name}")
        self._retired = names[start:]

    def unused(self) -> list[str]:
        """List superseded and orphaned directories, which the table's owner may delete."""
        active_parts = self._load()["parts"]
        names = files.list_names(self._spark, self._path)
        return [f"{self._path}/{name}" for name in names if name not in active_parts]

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> dict[str, int]:
        name = f"rows-{uuid.uuid4().hex}"
        part_dir = self._own.create(f"{self._path}/{name}")
        typed_df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        typed_df.write.parquet(part_dir, mode="append", partitionBy=list(partition_by))
        return {name: files.get_total_bytes(self._spark, part_dir)}

    def _scan(self, name: str) -> DataFrame:
        return scan_parquet(self._spark, f"{self._path}/{name}", self.schema)

    def _load(self) -> dict[str, Any]:
        return files.read_json(self._spark, self._manifest)


def _parse_label(label: str) -> tuple[str, int]:
    """Split a label into prefix and sequence number, so consecutive batches form one range."""
    match = re.fullmatch(r"(.*-)(0|[1-9][0-9]*)", validate_label(label))
    return (match[1], int(match[2])) if match else (label, -1)
