"""Set similarity search over groups of similar token sets, pruned with a token-group matrix.

A table of sets has `doc_id`, `copies` (the number of documents with that exact set) and `tokens`.
A visit is a (`doc_id`, `group`) pair that assigns a query set to a group to probe. Groups have a
bounded size, and hot groups are replicated so that their queries are spread over several tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.arrays import (
    slice_by_weight,
    find_sorted,
    from_list_array,
    lengths_to_offsets,
    find_run_starts,
)
from featurelab.llm.components import find_component_roots
from featurelab.llm.corpus import Columns, ddl_to_arrow_schema, build_arrow_table
from featurelab.llm.shingles import InvertedIndex, TokenSets
from featurelab.operators.joins import Lookup, join_lookups
from featurelab.session import get_shuffle_partition_count
from featurelab.sources.workspace import Materializer

# A set's grouping key is one of this many of its smallest tokens, which similar sets mostly share.
_KEYS_PER_SET = 4

# One in this many sets is sampled to also probe the first group of each of its keys.
_SCOUT_ONE_IN = 16

# Minimum weight of a set, in tokens, when sizing a group.
_LEAST_WEIGHT = 1024

_VISITORS_PER_TASK = 2048
_VISITOR_WEIGHT_PER_STEP = 2**19

ProbeFactory = Callable[[pa.Table], Callable[[pa.RecordBatch], Columns]]


def min_required_overlap(
    size: Column, min_other_size: Column, threshold: Fraction
) -> Column:
    """Return the minimum overlap needed to match a set of at least `min_other_size` tokens.

    This is the Jaccard threshold times the size of the union, which is at least `size`.
    """
    size, (numerator, denominator) = size.cast("long"), threshold.as_integer_ratio()
    bounds = (
        (size * numerator, denominator),
        ((size + min_other_size) * numerator, numerator + denominator),
    )
    return F.greatest(*[F.call_function("div", n + d - 1, F.lit(d)) for n, d in bounds])


@dataclass(frozen=True)
class TokenGroups:
    """Sets partitioned into groups, with the token-group matrix that bounds their overlaps.

    `members` has each set's `size`, `keys` and `group`. `matrix` has a (`token`, `group`) row for
    every token of a group that also occurs in another group; other tokens cannot link groups.
    """

    sets: DataFrame
    members: DataFrame
    matrix: DataFrame
    threshold: Fraction
    store: Materializer

    @classmethod
    def build(
        cls, sets: DataFrame, threshold: Fraction, group_size: int, store: Materializer
    ) -> Self:
        """Group materialized sets by their most frequent key, in parts of about `group_size`."""
        key = F.explode(F.slice("tokens", 1, _KEYS_PER_SET)).alias("key")
        candidate_keys = store(
            sets.select("doc_id", F.size("tokens").alias("size"), key)
        )
        key_counts = Lookup.measured(
            store(candidate_keys.groupBy("key").count()), ["key"]
        )
        keys_by_doc = join_lookups(candidate_keys, key_counts).groupBy("doc_id", "size")
        most_frequent_key = F.min_by("key", F.struct(-F.col("count"), "key")).alias(
            "key"
        )
        keyed_sets = store(
            keys_by_doc.agg(most_frequent_key, F.collect_list("key").alias("keys"))
        )
        weight = F.greatest("size", F.lit(_LEAST_WEIGHT))
        n_parts = F.ceil(F.sum(weight) / (group_size * _LEAST_WEIGHT)).alias("n_parts")
        hot_keys = store(keyed_sets.groupBy("key").agg(n_parts).filter("n_parts > 1"))
        part = F.pmod(F.xxhash64("doc_id"), F.coalesce("n_parts", F.lit(1)))
        with_part_counts = join_lookups(keyed_sets, Lookup.measured(hot_keys, ["key"]))
        group = _group_id(F.col("key"), part)
        members = store(
            with_part_counts.select("doc_id", "size", "keys", group.alias("group"))
        )

        token_union = F.array_distinct(F.flatten(F.collect_list("tokens"))).alias(
            "tokens"
        )
        group_unions = store(
            sets.join(members, "doc_id").groupBy("group").agg(token_union)
        )
        group_tokens = group_unions.select("group", F.explode("tokens").alias("token"))
        shared_tokens = store(group_tokens.groupBy("token").count().filter("count > 1"))
        matrix = store(
            group_tokens.join(shared_tokens.hint("merge"), "token", "left_semi")
        )
        return cls(sets, members, matrix, threshold, store)

    def likely_visits(self) -> DataFrame:
        """Pair each set with its own group, adding sampled visits that connect split clusters."""
        sampled = self.members.filter(
            F.pmod(F.hash("doc_id"), F.lit(_SCOUT_ONE_IN)) == 0
        )
        first_parts = F.transform("keys", lambda key: _group_id(key, F.lit(0)))
        sampled_visits = sampled.select(
            "doc_id", "group", F.explode(first_parts).alias("other")
        )
        return self.own_visits().union(
            sampled_visits.filter("other != group").drop("group")
        )

    def own_visits(self) -> DataFrame:
        """Pair each set with its own group."""
        return self.members.select("doc_id", "group")

    def qualifying_visits(self, ranks: DataFrame) -> DataFrame:
        """Pair each set with every other group that could contain a match of higher `rank`.

        Uses prefix filtering: a group's union must share `min_required_overlap` tokens with the
        query, so it must contain one of the query's rarest few tokens. Candidate groups are then
        pruned by the query's overlap with their full union.
        """
        ranked = self.store(self.members.drop("keys").join(ranks, "doc_id"))
        group_aggs = (F.max("rank").alias("top"), F.min("size").alias("least"))
        group_stats = Lookup.measured(
            self.store(ranked.groupBy("group").agg(*group_aggs)), ["group"]
        )
        group_tokens = join_lookups(self.matrix, group_stats)
        token_aggs = (F.max("top").alias("top"), F.min("least").alias("least"))
        token_stats = group_tokens.groupBy("token").agg(
            F.count("*").alias("n_groups"), *token_aggs
        )

        token = F.explode("tokens").alias("token")
        tokens = self.sets.join(ranked, "doc_id").select(*ranked.columns, token)
        with_stats = join_lookups(
            tokens,
            Lookup(token_stats, ["token"], False),
            key_source=self.sets.select(token),
        )
        rarest_first = F.sort_array(
            F.collect_list(F.struct("n_groups", "token"))
        ).alias("found")
        by_query = with_stats.filter("top > rank").groupBy(*ranked.columns)
        queries = by_query.agg(rarest_first, F.min("least").alias("least"))

        min_overlap = min_required_overlap(
            F.col("size"), F.col("least"), self.threshold
        )
        prefix_length = F.greatest(F.size("found") - min_overlap + 1, F.lit(0)).cast(
            "int"
        )
        prefix_token = F.explode(F.slice("found.token", 1, prefix_length)).alias(
            "token"
        )
        prefixes = queries.select(
            "doc_id", "size", "rank", F.col("group").alias("own"), prefix_token
        )
        prefix_matches = prefixes.join(group_tokens.hint("merge"), "token").filter(
            "top > rank AND group != own"
        )
        candidates = prefix_matches.select(
            "doc_id", "group", min_overlap.alias("needed")
        ).distinct()
        return self._bound(self.store(candidates))

    def open(self, visits: DataFrame) -> DataFrame:
        """Compare each query with all members of its target group; return `node`, `root`, `n_links`.

        The rows form star graphs with the same connected components as the matching pairs, so the
        output does not grow with the number of pairs. `n_links` counts matching documents. It can
        be summed per node if every set probes its own group and no other pair is compared twice.
        """
        threshold = self.threshold

        def build_probe(members: pa.Table) -> Callable[[pa.RecordBatch], Columns]:
            index = InvertedIndex(TokenSets(*from_list_array(members["tokens"])))
            member_ids = np.asarray(members["doc_id"])
            member_copies = np.asarray(members["copies"])

            def compare(batch: pa.RecordBatch) -> Columns:
                queries = TokenSets(*from_list_array(batch["tokens"]))
                query_ids = np.asarray(batch["doc_id"])
                overlaps = index.overlaps(queries)
                union_sizes = queries.sizes[:, None] + index.sizes - overlaps
                is_match = (
                    overlaps * threshold.denominator
                    >= union_sizes * threshold.numerator
                )
                is_match &= query_ids[:, None] != member_ids
                query_indices, member_indices = np.nonzero(is_match)
                nodes, roots = find_component_roots(
                    query_ids[query_indices], member_ids[member_indices]
                )
                # Matches within the group are counted on the query side, so avoid double counting.
                external_copies = np.asarray(batch["copies"]) * ~np.isin(
                    query_ids, member_ids
                )
                node_indices = np.searchsorted(
                    nodes, np.concatenate([query_ids, member_ids])
                )
                match_counts = np.concatenate(
                    [is_match @ member_copies, external_copies @ is_match]
                )
                n_links = np.bincount(node_indices, match_counts, len(nodes) + 1)[
                    :-1
                ].astype(np.int64)
                return [nodes, roots, n_links]

            return compare

        visits = self.store(visits)
        probed_members = self.own_visits().join(
            visits.select("group").distinct(), "group", "left_semi"
        )
        build_side = self.sets.join(probed_members, "doc_id")
        return self._visit(
            build_side, visits, build_probe, "node long, root long, n_links long"
        )

    def _bound(self, visits: DataFrame) -> DataFrame:
        """Keep the visits whose query shares at least `needed` tokens with the group's union."""

        def build_probe(group_union: pa.Table) -> Callable[[pa.RecordBatch], Columns]:
            union_tokens = np.sort(from_list_array(group_union["tokens"])[0])

            def filter_by_overlap(batch: pa.RecordBatch) -> Columns:
                tokens, offsets = from_list_array(batch["tokens"])
                overlap = np.diff(
                    lengths_to_offsets(find_sorted(union_tokens, tokens) >= 0)[offsets]
                )
                has_min_overlap = overlap >= np.asarray(batch["needed"])
                return [
                    np.asarray(batch[name])[has_min_overlap]
                    for name in ("doc_id", "group")
                ]

            return filter_by_overlap

        group_tokens = self.matrix.join(
            visits.select("group").distinct(), "group", "left_semi"
        )
        group_unions = group_tokens.groupBy("group").agg(
            F.collect_list("token").alias("tokens")
        )
        return self._visit(group_unions, visits, build_probe, "doc_id long, group long")

    def _visit(
        self,
        build_side: DataFrame,
        visits: DataFrame,
        build_probe: ProbeFactory,
        ddl: str,
    ) -> DataFrame:
        """Build a probe function from each group's `build_side` rows and stream its queries to it."""
        n_salts = F.ceil(F.count("*") / _VISITORS_PER_TASK).alias("n_lanes")
        hot_groups = self.store(
            visits.groupBy("group").agg(n_salts).filter("n_lanes > 1")
        )
        salt_counts = Lookup.measured(hot_groups, ["group"])
        n_salts = F.coalesce("n_lanes", F.lit(1))
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        build_side = join_lookups(build_side, salt_counts).withColumns(
            {"lane": all_salts, "visits": F.lit(False)}
        )
        query_salt = F.pmod(F.xxhash64("group", "doc_id"), n_salts)
        visits = join_lookups(visits, salt_counts).withColumns(
            {"lane": query_salt, "visits": F.lit(True)}
        )
        rows = self.sets.join(visits, "doc_id").unionByName(
            build_side, allowMissingColumns=True
        )
        partitioned = rows.drop("n_lanes").repartition(
            get_shuffle_partition_count(rows.sparkSession), "group", "lane"
        )
        schema = ddl_to_arrow_schema(ddl)
        # Also sort by id so that a retried task gets the same batches and produces the same rows.
        sorted_rows = partitioned.sortWithinPartitions(
            "group", "lane", "visits", "doc_id"
        )
        return sorted_rows.mapInArrow(
            lambda batches: _build_and_probe(batches, build_probe, schema), ddl
        )


def _group_id(key: Column, part: Column) -> Column:
    """Hash a key and part into a group id. A collision just merges the two parts into one group."""
    return F.xxhash64(key, part.cast("long"))


def _build_and_probe(
    batches: Iterator[pa.RecordBatch], build_probe: ProbeFactory, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer the build rows of each (`group`, `lane`) and stream its probe rows against them.

    Build rows must precede probe rows. Only the build side is kept in memory across batches.
    """
    current_key, build_batches, probe = None, [], None
    for batch in batches:
        groups, salts, is_probe = (
            np.asarray(batch[name]) for name in ("group", "lane", "visits")
        )
        weights = np.maximum(np.asarray(batch["tokens"].value_lengths()), _LEAST_WEIGHT)
        starts = find_run_starts(groups, salts, is_probe).tolist()
        results = []
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            if (groups[start], salts[start]) != current_key:
                current_key, build_batches, probe = (
                    (groups[start], salts[start]),
                    [],
                    None,
                )
            if not is_probe[start]:
                build_batches.append(batch[start:end])
            elif build_batches:
                probe = probe or build_probe(pa.Table.from_batches(build_batches))
                chunks = slice_by_weight(weights[start:end], _VISITOR_WEIGHT_PER_STEP)
                results += [probe(batch[start:end][chunk]) for chunk in chunks]
        if results:
            yield from build_arrow_table(
                map(np.concatenate, zip(*results)), schema
            ).to_batches()
