"""Readers and writers for plain Parquet and CSV tables."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featurelab import schemas
from featurelab.sources import files

# Without a limit, a backlog of any size would become a single micro-batch.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": str(16 * 2**30)}

# By default Spark ignores files over a week older than the newest, which could drop a backfill.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}

# Parsing a row of these tables is far more expensive than reading or shuffling it.
_TEXT_TABLES = ("click_messages", "flower_csv_lines", "scoring_requests")
_MIN_BYTES_PER_TASK = 128 * 2**10
_SMALL_TABLE_BYTES_PER_CORE = 16 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`. The table may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly the columns in `schema` from a Parquet table, which may be empty."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table defined in `schemas.TABLE_SCHEMAS` from `data_dir`."""
    path = table_path(data_dir, name)
    df = scan_parquet(spark, path, schemas.TABLE_SCHEMAS[name])
    return _repartition_if_small(df, path) if name in _TEXT_TABLES else df


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a job's Parquet input, raising if it is missing, lacks a column or is empty.

    Jobs overwrite their output, so a wrong path must not be mistaken for an empty table.
    """
    files.require_exists(spark, path)
    if not files.list_names(spark, path):
        raise ValueError(f"input is empty: {path}")
    df = spark.read.parquet(path)
    if schema is not None:
        _require_columns(df, schema, path)
        df = scan_parquet(spark, path, schema)
    if df.isEmpty():
        raise ValueError(f"input is empty: {path}")
    return df


def _require_columns(df: DataFrame, schema: StructType, path: str) -> None:
    if missing_columns := [name for name in schema.names if name not in df.columns]:
        raise ValueError(f"input {path} lacks the columns {', '.join(missing_columns)}")


def validate_partition_count(n_partitions: int) -> None:
    """Raise ValueError if the output partition count is less than one."""
    if n_partitions < 1:
        raise ValueError(f"at least one partition is needed, got {n_partitions}")


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `path` with Snappy-compressed Parquet and return the written table."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=list(partition_by), compression="snappy"
    )
    return scan_parquet(df.sparkSession, path, df.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read well-formed CSV files with a header, inferring the schema if none is given.

    String columns in `schema` may contain quoted newlines, so they enable multiline mode, in which
    each file is read by a single task.
    """
    files.require_exists(spark, path)
    has_strings = any(field.dataType == schemas.STRING for field in schema or ())
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "multiLine": has_strings,
    }
    return spark.read.csv(path, schema, inferSchema=schema is None, **options)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] = DEFAULT_BATCH_LIMIT,
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream.

    All files are read regardless of age. Raises ValueError if the source files lack a column.
    """
    files.require_exists(spark, path)
    options = {**_UNLIMITED_FILE_AGE_OPTIONS, **options}
    if files.list_names(spark, path):
        _require_columns(spark.read.options(**options).parquet(path), schema, path)
    if files.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain file name.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(path)
        .select(*schema.names)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in `schemas.TABLE_SCHEMAS` from `data_dir` as a stream."""
    return stream_parquet(
        spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name]
    )


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small table whose few row groups would leave cores idle. Skip large tables."""
    spark = df.sparkSession
    size_bytes = files.get_total_bytes(spark, path)
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = min(size_bytes // _MIN_BYTES_PER_TASK, n_cores)
    is_small = size_bytes < n_cores * _SMALL_TABLE_BYTES_PER_CORE
    return df.repartition(n_tasks) if is_small and n_tasks > 1 else df


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few records, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
