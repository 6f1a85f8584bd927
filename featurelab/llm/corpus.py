"""Document table utilities: loading, batched text processing, and joins that minimize shuffles."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, DoubleType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from featurelab.llm.arrays import slice_by_weight
from featurelab.schemas import BIGINT, INT, STRING, schema_of
from featurelab.sources.tables import scan_parquet, table_path

TABLES = {
    "documents": schema_of(
        doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
    ),
    "labels": schema_of(doc_id=BIGINT, quality=INT, toxic=INT),
    "embeddings": schema_of(vec_id=BIGINT, embedding=ArrayType(DoubleType())),
}

# Intermediate arrays use tens of bytes per byte of text, so tasks process small slices.
SLICE_BYTES = 2**20

# Maximum size of the join pre-filter bitmap, in 64-bit words.
BITMAP_WORDS = 2**20

Columns = Sequence[np.ndarray | pa.Array | pa.ChunkedArray | list]


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in `TABLES` from the data directory."""
    return scan_parquet(spark, table_path(data_dir, name), TABLES[name])


def normalize_text(column: str) -> Column:
    """Cast a column to a string named `text`, replacing null with "" and bad UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the id as `doc_id` and the normalized text as `text`, keeping all rows."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), normalize_text(text_col)
    )


def deduplicate_by_id(rows: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep the first row per id, ordered by the other columns.

    The duplicate check reads only the id column. Full rows are not shuffled if ids are unique.
    """
    rows = rows.filter(F.col(id_col).isNotNull())
    if rows.groupBy(F.col(id_col).alias("id")).count().filter("count > 1").isEmpty():
        return rows
    renamed = rows.toDF(*[f"c{position}" for position in range(len(rows.columns))])
    # Maps are not orderable, so compare complex types as strings.
    sort_keys = [
        F.col(field.name).cast(
            field.dataType if isinstance(field.dataType, AtomicType) else STRING
        )
        for field in renamed.schema
    ]
    id_window = Window.partitionBy(renamed.columns[rows.columns.index(id_col)])
    row_number = F.row_number().over(
        id_window.orderBy(*[key.asc_nulls_last() for key in sort_keys])
    )
    return (
        renamed.withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
        .toDF(*rows.columns)
    )


def deduplicate_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return one row per non-null `doc_id`, keeping the lexicographically smallest `text`."""
    return deduplicate_by_id(select_id_and_text(docs, id_col, text_col))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def build_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from `columns` and cast it to `schema`."""
    return pa.table(list(columns), names=schema.names).cast(schema)


def map_text_batches(
    rows: DataFrame, transform: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply `transform` to slices of about `SLICE_BYTES` of `text`, without splitting rows."""
    schema = ddl_to_arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pc.binary_length(batch["text"]).fill_null(0))
            for row_slice in slice_by_weight(sizes, SLICE_BYTES):
                yield from build_arrow_table(
                    transform(batch[row_slice]), schema
                ).to_batches()
                pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, ddl)


def join_with_bitmap_filter(
    docs: DataFrame, subset: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents on `doc_id` with a materialized table covering a subset of their ids.

    A size-bounded bitmap of hashed ids is broadcast as a pre-filter. Documents it rules out bypass
    the shuffle; false positives only send more rows through the exact join. With more ids than
    bits, the filter is skipped because it would not justify the second scan it requires.
    `how` is "inner", "left" or "left_anti".
    """
    n_bits = 64 * BITMAP_WORDS
    if subset.count() > n_bits:
        return docs.join(subset.hint("merge"), "doc_id", how)
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(n_bits))
    word_index = F.shiftright(slot, 6)
    bit_index = (slot % 64).cast("int")
    bitmap = subset.groupBy(word_index.alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)).alias(
            "bits"
        )
    )
    with_bitmap = docs.join(F.broadcast(bitmap), word_index == bitmap["word"], "left")
    may_match = F.getbit(bitmap["bits"], bit_index).eqNullSafe(1)
    candidates, unmatched = (
        with_bitmap.filter(predicate).drop(bitmap["word"], bitmap["bits"])
        for predicate in (may_match, ~may_match)
    )
    joined = candidates.join(subset.hint("merge"), "doc_id", how)
    return (
        joined
        if how == "inner"
        else unmatched.unionByName(joined, allowMissingColumns=True)
    )
