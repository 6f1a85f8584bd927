"""Incrementally maintained token totals by source, language and tokenizer version.

Each commit stores one batch's signed entries per document (+1 with the new count, -1 with the count
that it replaces or deletes) and, separately, their sums by group. Commits are atomic and idempotent
per label. Only changed texts are tokenized, and totals are read from the pre-aggregated sums alone.
Concurrent writers are not supported.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurelab.llm.corpus import (
    Columns,
    join_with_bitmap_filter,
    map_text_batches,
    deduplicate_by_id,
    normalize_text,
)
from featurelab.llm.tokenizing import BroadcastTokenizer
from featurelab.schemas import BIGINT, BOOLEAN, STRING, schema_of
from featurelab.sources.parts import PartManifest
from featurelab.sources.tables import create_small_dataframe
from featurelab.sources.workspace import scratch_tables

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens")
ENTRY_SCHEMA = schema_of(
    doc_id=BIGINT, **dict.fromkeys(KEYS, STRING), **dict.fromkeys(MEASURES, BIGINT)
)

_IS_SUM_COL = "is_sum"


class TokenLedger:
    """Additive document and token totals, stored at `path`.

    Beyond `max_pending` commits, the most recent ones are compacted into one, so that reads and
    commits do not slow down as the history grows.
    """

    def __init__(self, spark: SparkSession, path: str, max_pending: int = 16) -> None:
        self._spark = spark
        self._max_pending = max_pending
        self._commits = PartManifest(
            spark, path, StructType([*ENTRY_SCHEMA]).add(_IS_SUM_COL, BOOLEAN)
        )

    def commit(
        self,
        label: str,
        tokenizer_path: str | None = None,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply one batch. Return False, without reading it, if `label` was already committed.

        `upserts` (doc_id, text, source, lang) are new or updated documents. Their token counts
        replace any earlier counts for the same id and tokenizer version. `deletes` (doc_id) are
        removed from the totals of all versions before the upserts apply; unknown ids are ignored.
        A null text has no tokens, and a null source or language forms its own group. Rows with a
        null id are skipped, duplicate ids count once using the minimum text, and an empty batch
        only records its label. Texts are never truncated, and other columns are ignored.
        """
        if self._commits.has(label):
            return False
        if upserts is not None and tokenizer_path is None:
            raise ValueError("upserts need a tokenizer")
        self._commits.compact(self._max_pending, _compact_commits, [_IS_SUM_COL])
        empty_df = create_small_dataframe(self._spark, [], ENTRY_SCHEMA)
        with scratch_tables(self._spark) as store:
            changes = (
                empty_df
                if upserts is None
                else store(_count_tokens(upserts, tokenizer_path))
            )
            if not self._commits.is_new():
                deleted_ids = (
                    empty_df if deletes is None else store(deletes.select("doc_id"))
                )
                reversals = _build_reversal_entries(
                    self._stored(sums=False), changes, deleted_ids
                )
                changes = store(_sum_signed_entries(changes.union(reversals), "doc_id"))
            entries = changes.withColumn(_IS_SUM_COL, F.lit(False))
            sums = _sum_signed_entries(changes).withColumn(_IS_SUM_COL, F.lit(True))
            self._commits.add(
                entries.unionByName(sums, allowMissingColumns=True),
                label,
                [_IS_SUM_COL],
            )
        return True

    def totals(self) -> DataFrame:
        """Return `KEYS` and `MEASURES` for every non-empty group. A new ledger returns no rows."""
        return _sum_signed_entries(self._stored(sums=True))

    def _stored(self, sums: bool) -> DataFrame:
        return reduce(DataFrame.union, self._commits.read()).filter(
            F.col(_IS_SUM_COL) == sums
        )


def _compact_commits(commits: list[DataFrame]) -> DataFrame:
    return _sum_signed_entries(reduce(DataFrame.union, commits), _IS_SUM_COL, "doc_id")


def _count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return a positive ledger entry with the token count of each document."""
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    group_cols = [F.col(name).cast("string") for name in ("source", "lang")]
    unique_docs = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), normalize_text("text"), *group_cols)
    )

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        _, offsets = tokenizer.codec().encode(batch["text"])
        return [batch["doc_id"], batch["source"], batch["lang"], np.diff(offsets)]

    counts = map_text_batches(
        unique_docs,
        count_batch_tokens,
        "doc_id long, source string, lang string, n_tokens long",
    )
    constants = {
        "tokenizer_version": F.lit(tokenizer.version),
        "n_docs": F.lit(1).cast("long"),
    }
    return counts.withColumns(constants).select(*ENTRY_SCHEMA.names)


def _build_reversal_entries(
    history: DataFrame, new_entries: DataFrame, deleted_ids: DataFrame
) -> DataFrame:
    """Negate the entries of documents that are deleted or recounted by the same tokenizer version."""
    changed_docs = (
        new_entries.select("doc_id", "tokenizer_version")
        .unionByName(
            deleted_ids.select(F.col("doc_id").cast("long")), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(
            F.max("tokenizer_version").alias("recounted"),
            F.bool_or(F.isnull("tokenizer_version")).alias("deleted"),
        )
    )
    stale_entries = join_with_bitmap_filter(history, changed_docs).filter(
        "deleted OR tokenizer_version = recounted"
    )
    return stale_entries.select(
        "doc_id", *KEYS, *[(-F.col(name)).alias(name) for name in MEASURES]
    )


def _sum_signed_entries(entries: DataFrame, *leading_keys: str) -> DataFrame:
    """Sum signed entries by group and drop the groups that net to zero."""
    sums = [F.sum(name).alias(name) for name in MEASURES]
    return (
        entries.groupBy(*leading_keys, *KEYS)
        .agg(*sums)
        .filter("n_docs != 0 OR n_tokens != 0")
    )
