"""Intermediate data stored in the cluster's shared directory, where it survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from featurelab.session import SMALL_ARROW_BATCH_SETTINGS, is_local, using_settings
from featurelab.sources import files

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files are never read again. Without eager cleanup,
# they would fill the executors' disks until garbage collection triggers their removal.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    If none is configured, only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="featurelab-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet and keep it until the application exits.

    Unlike a checkpoint, this supports column pruning, answers counts from the Parquet footers,
    and leaves no files behind.
    """
    spark = rows.sparkSession
    return _materialize(
        rows, files.make_temporary_folder(spark, get_shared_folder(spark)), partition_by
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `stage` whose tables are deleted when the context exits."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as temp_dir:
        yield lambda rows: _materialize(rows, f"{temp_dir}/{uuid.uuid4().hex}")


def _materialize(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = rows.sparkSession
    with using_settings(spark, _SHUFFLE_CLEANUP_SETTINGS | SMALL_ARROW_BATCH_SETTINGS):
        rows.write.parquet(path, mode="append", partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(path)
