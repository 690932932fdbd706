"""Approximate cosine nearest-neighbour search with a permutation index (Amato and Savino, "Metric Inverted Files").

Similar vectors rank a set of pivots in a similar order. Each vector is added to the posting lists of its nearest
pivots, along with each pivot's rank. A query scans the posting lists of its own nearest pivots, ranks the candidates by
Spearman's footrule distance between the two rankings, and computes exact cosine similarity for the top candidates only.

The index is sharded by vector rather than by pivot, so hot pivots and heavily duplicated vectors do not cause skew.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from heartwood.functions.columns import column
from heartwood.llm.arrays import lengths_to_offsets, concat_ranges
from heartwood.operators.tables import require_columns, top_per_group
from heartwood.storage import materialize

SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192
_BATCH_SIZE = 512
_SHARD_SCHEMA = (
    "shard bigint, ids array<bigint>, vectors array<double>, "
    "file_starts array<bigint>, postings array<int>, positions array<smallint>"
)


def _filter_valid_embeddings(
    embeddings: DataFrame, key: str, vector_col: str
) -> DataFrame:
    df = require_columns(embeddings, [key, vector_col]).select(
        column(key).cast("bigint").alias("id"),
        column(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )


def _deduplicate_and_scale(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted unique ids and one vector per id, scaled by a power of two to avoid overflow when squaring."""
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    order = np.lexsort(vectors.T[::-1])
    ids, first_indices = np.unique(rows["id"].to_numpy()[order], return_index=True)
    vectors = vectors[order[first_indices]]
    return ids, np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each vector's ``count`` nearest pivots, nearest first."""
    rankings = []
    for start in range(0, len(vectors), _BATCH_SIZE):
        dists = -(vectors[start : start + _BATCH_SIZE] @ pivots.T)
        nearest = np.argpartition(dists, count - 1, axis=1)[:, :count]
        rankings.append(
            np.take_along_axis(
                nearest,
                np.take_along_axis(dists, nearest, axis=1).argsort(axis=1),
                axis=1,
            )
        )
    return np.concatenate(rankings)


def _hash_partition_id(count: int) -> Column:
    return pmod(xxhash64("id"), lit(count))


def _explode_partition_ids(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1).cast("bigint")))


@dataclass(frozen=True)
class PermutationIndex:
    """An index of unit-norm ``pivots`` and a ``shards`` table with one row of vectors and posting lists per shard."""

    pivots: np.ndarray
    prefix: int
    shards: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        key: str = "vec_id",
        vector_col: str = "embedding",
        pivots: int = 2048,
        prefix: int = 64,
    ) -> "PermutationIndex":
        """Index each valid row under its ``prefix`` nearest pivots, taken from a random sample of ``pivots`` rows.

        Rows are dropped if the integer key is null, or the vector is null, is all zeros, has a null or non-finite
        component, or differs from the most common dimension. Duplicate keys keep their lexicographically smallest
        vector. Other columns are ignored, and empty input produces an index that returns no results.
        """
        valid_df = _filter_valid_embeddings(embeddings, key, vector_col)
        most_common = (
            valid_df.groupBy(size("vector").alias("size"))
            .count()
            .orderBy(desc("count"), "size")
            .first()
        )
        dimension, n_rows = most_common or (0, 0)
        valid_df = valid_df.filter(size("vector") == dimension)
        sample = (
            valid_df.orderBy(xxhash64("id", lit("pivot")), "id").limit(pivots).toArrow()
        )
        pivot_vectors = (
            np.unique(_deduplicate_and_scale(sample)[1], axis=0)
            if n_rows
            else np.zeros((0, 0))
        )
        pivot_vectors, prefix = pivot_vectors / _norms(pivot_vectors)[:, None], min(
            prefix, len(pivot_vectors)
        )

        def index_shard(shard_rows: pa.Table) -> pa.Table:
            ids, vectors = _deduplicate_and_scale(shard_rows)
            pivot_ids = _nearest_pivots(vectors, pivot_vectors, prefix).ravel()
            postings, positions = np.divmod(
                np.argsort(pivot_ids, kind="stable"), prefix
            )
            arrays = {
                "ids": ids,
                "vectors": vectors.ravel(),
                "file_starts": lengths_to_offsets(
                    np.bincount(pivot_ids, minlength=len(pivot_vectors))
                ),
                "postings": postings.astype(np.int32),
                "positions": positions.astype(np.int16),
            }
            list_columns = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in arrays.items()
            }
            return pa.table({"shard": shard_rows["shard"][:1], **list_columns})

        n_shards = max(math.ceil(n_rows / SHARD_VECTORS), 1)
        by_shard = (
            valid_df.withColumn("shard", _hash_partition_id(n_shards))
            .repartition(n_shards, "shard")
            .groupBy("shard")
        )
        return cls(
            pivot_vectors,
            prefix,
            materialize(by_shard.applyInArrow(index_shard, _SHARD_SCHEMA)),
            n_shards,
        )

    def search(
        self,
        queries: DataFrame,
        count: int,
        key: str = "vec_id",
        vector_col: str = "embedding",
        rerank_fraction: float = 0.1,
        min_rerank: int = 256,
        exclude_self: bool = True,
    ) -> DataFrame:
        """Return each query's top ``count`` matches: ``query_id``, 1-based ``rank``, key and exact cosine ``score``.

        Each shard reranks the ``rerank_fraction`` of its vectors with the smallest footrule distance (at least
        ``min_rerank``), including ties at the cutoff. A fraction of 1 makes the search exact. Score ties are broken by
        key. Queries that fail the index's validation return no rows. Queries are cogrouped with the shards in blocks
        and are never broadcast.
        """
        pivots, prefix = self.pivots, self.prefix

        def search_shard(shard_row: pa.Table, query_block: pa.Table) -> pa.Table:
            matches = [
                (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))
            ]
            if len(shard_row) and len(query_block):
                shard, (query_ids, vectors) = _Shard.of(
                    shard_row
                ), _deduplicate_and_scale(query_block)
                n_candidates = max(
                    math.ceil(rerank_fraction * len(shard.ids)), min_rerank, count + 1
                )
                for query_id, query, order in zip(
                    query_ids, vectors, _nearest_pivots(vectors, pivots, prefix)
                ):
                    candidates = shard.shortlist(order, n_candidates)
                    if exclude_self:
                        candidates = candidates[shard.ids[candidates] != query_id]
                    ids, scores = shard.rerank(query, candidates, count)
                    matches.append((np.full(len(ids), query_id), ids, scores))
            return pa.table(
                [np.concatenate(part) for part in zip(*matches)],
                names=["query_id", "id", "score"],
            )

        valid_df = materialize(
            _filter_valid_embeddings(queries, key, vector_col).filter(
                size("vector") == pivots.shape[1]
            )
        )
        n_blocks = max(math.ceil(valid_df.count() / BLOCK_QUERIES), 1)
        blocks = valid_df.select(
            "*",
            _hash_partition_id(n_blocks).alias("block"),
            _explode_partition_ids(self.n_shards).alias("shard"),
        )
        shards, blocks = (
            df.repartition(self.n_shards + n_blocks, "shard", "block").groupBy(
                "shard", "block"
            )
            for df in (
                self.shards.withColumn("block", _explode_partition_ids(n_blocks)),
                blocks,
            )
        )
        matches_df = shards.cogroup(blocks).applyInArrow(
            search_shard, "query_id bigint, id bigint, score double"
        )
        top_k_df = top_per_group(
            matches_df, ["query_id"], [desc("score"), asc("id")], count, "rank"
        )
        return top_k_df.select("query_id", "rank", col("id").alias(key), "score")


@dataclass(frozen=True)
class _Shard:
    """One row of the index. A pivot's posting list holds vector indices and the pivot's rank for each vector."""

    ids: np.ndarray
    vectors: np.ndarray
    file_starts: np.ndarray
    postings: np.ndarray
    positions: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, row: pa.Table) -> "_Shard":
        names = ("ids", "vectors", "file_starts", "postings", "positions")
        ids, vectors, *posting_arrays = (
            row[name][0].values.to_numpy() for name in names
        )
        vectors = vectors.reshape(len(ids), -1)
        return cls(ids, vectors, *posting_arrays, _norms(vectors))

    def shortlist(self, order: np.ndarray, n_candidates: int) -> np.ndarray:
        """Return the indices of the closest vectors by footrule distance. Missing pivots rank just after the prefix."""
        prefix = len(order)
        sizes = self.file_starts[order + 1] - self.file_starts[order]
        indices = concat_ranges(self.file_starts[order], sizes)
        max_ranks = np.maximum(
            self.positions[indices], np.repeat(np.arange(prefix, dtype=np.int16), sizes)
        )
        footrule = prefix * (prefix + 1) - 2 * np.bincount(
            self.postings[indices], prefix - max_ranks, len(self.ids)
        )
        kth = min(n_candidates, len(footrule)) - 1
        return np.flatnonzero(footrule <= np.partition(footrule, kth)[kth])

    def rerank(
        self, query: np.ndarray, candidates: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ids and cosine similarities. Rows are summed separately so identical vectors tie exactly."""
        scores = (self.vectors[candidates] * query).sum(axis=1) / (
            self.norms[candidates] * _norms(query)
        )
        top_k = np.argsort(-scores, kind="stable")[:count]
        return self.ids[candidates[top_k]], scores[top_k]
