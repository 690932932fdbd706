"""SimHash near-duplicate detection, with exact Hamming distance search using vantage-point trees.

Fingerprints are deduplicated first. A tree built on a bounded sample of the distinct fingerprints partitions the space
into shards. Each fingerprint is assigned to one home shard and replicated to any higher-numbered shards within its
search radius. Within a shard, a second tree prunes the comparisons. The sample affects only shard balance.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from heartwood.functions.columns import column, make_unique_name
from heartwood.llm.batches import with_chunk_results
from heartwood.llm.components import (
    EDGE_SCHEMA,
    Edges,
    connected_components,
    salted_join,
    thin_links,
)
from heartwood.llm.vantage import VantagePointTree, hamming_distances
from heartwood.llm.words import text_or_empty
from heartwood.operators.tables import require_columns
from heartwood.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHARD_POINTS = 2**18
MIN_SHARDS = 16
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 2**21
LEAF_POINTS = 256
_BATCH_SIZE = 4096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed integer. A bit is set if it is set in over half of the shingle hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle forms one shingle, and one without words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        dtype=np.uint64,
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _iter_close_pairs(
    local_points: np.ndarray, replicas: np.ndarray, max_distance: int
) -> Iterator[Edges]:
    """Yield each local-local and replica-local pair within ``max_distance`` exactly once, in batches."""
    tree = VantagePointTree(local_points, LEAF_POINTS, max_distance)
    queries = np.concatenate([local_points, replicas])
    for leaf, indices in tree.visits(queries, max_distance):
        points = tree.leaves[leaf]
        for batch in np.split(indices, range(_BATCH_SIZE, len(indices), _BATCH_SIZE)):
            matches = np.flatnonzero(
                hamming_distances(queries[batch, None], points) <= max_distance
            )
            if len(matches):
                query_indices = batch[matches // len(points)]
                neighbours = points[matches % len(points)]
                dedup_mask = (query_indices >= len(local_points)) | (
                    queries[query_indices] > neighbours
                )
                yield queries[query_indices[dedup_mask]].view(np.int64), neighbours[
                    dedup_mask
                ].view(np.int64)


def _search_shards(
    points: DataFrame, max_distance: int, reduce_edges: Callable[..., Iterable[Edges]]
) -> DataFrame:
    n_points = points.count()
    sample_size = min(
        SAMPLE_PER_SHARD * max(math.ceil(n_points / SHARD_POINTS), MIN_SHARDS),
        MAX_SAMPLE,
    )
    sample = points.filter(
        pmod(xxhash64("fingerprint"), lit(max(n_points, 1))) < sample_size
    ).toArrow()
    tree = VantagePointTree(
        sample["fingerprint"].to_numpy().view(np.uint64), SAMPLE_PER_SHARD, max_distance
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hashes = batch["fingerprint"].to_numpy()
            home_shards = np.zeros(len(hashes), dtype=np.int64)
            for shard, indices in tree.visits(hashes.view(np.uint64), 0):
                home_shards[indices] = shard
            shards, indices = zip(*tree.visits(hashes.view(np.uint64), max_distance))
            shards = np.repeat(shards, list(map(len, indices)))
            indices = np.concatenate(indices)
            assignments = {
                "shard": shards,
                "fingerprint": hashes[indices],
                "resident": shards == home_shards[indices],
            }
            yield pa.record_batch(assignments).filter(shards >= home_shards[indices])

    def search_shard(shard: pa.Table) -> pa.Table:
        hashes = shard["fingerprint"].to_numpy().view(np.uint64)
        is_local = shard["resident"].to_numpy()
        edges = reduce_edges(
            _iter_close_pairs(
                np.sort(hashes[is_local]), np.sort(hashes[~is_local]), max_distance
            )
        )
        endpoints = np.concatenate(
            [np.zeros((2, 0), dtype=np.int64), *map(np.stack, edges)], axis=1
        )
        return pa.table({"left": endpoints.max(axis=0), "right": endpoints.min(axis=0)})

    sharded_df = points.mapInArrow(
        assign_shards, "shard bigint, fingerprint bigint, resident boolean"
    )
    return (
        sharded_df.repartition(len(tree.leaves), "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, EDGE_SCHEMA)
    )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return all pairs of distinct ``fingerprint`` values within ``max_distance`` bits, with ``left`` > ``right``."""
    return _search_shards(
        materialize(fingerprints.select("fingerprint").dropna().distinct()),
        max_distance,
        iter,
    )


def _assign_duplicate_groups(
    members: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Map rows of ``member`` and ``text`` to ``member``, ``fingerprint`` and ``first``, the group's smallest member."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "A shingle needs at least one word, and a distance can't be negative."
        )

    def compute_fingerprints(texts: pa.Array) -> list:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    hashed_df = with_chunk_results(
        members, compute_fingerprints, "fingerprint bigint", col("text").cast("binary")
    )
    hashed_df = materialize(hashed_df.drop("text"))
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    roots_df = connected_components(
        _search_shards(distinct_df.select("fingerprint"), max_distance, thin_links)
    )
    components_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components_df = materialize(
        components_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    canonical_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
    labels_df = salted_join(
        components_df.drop("first"), canonical_df, "root", col("fingerprint")
    ).drop("root")
    return salted_join(hashed_df, labels_df, "fingerprint", col("member"))


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's key, the ``fingerprint`` of its full text, and ``component_id``, its group's smallest key.

    Groups are the connected components of fingerprints within ``max_distance`` bits. Null and blank texts have
    fingerprint 0 and are grouped as usual. Rows with null or duplicate keys are also retained and grouped; a group
    with only null keys has a null id. Empty input gives empty output. Other columns are ignored.
    """
    members = require_columns(docs, [key, text]).select(
        column(key).alias("member"), text_or_empty(text).alias("text")
    )
    groups_df = _assign_duplicate_groups(members, shingle_words, max_distance)
    return groups_df.select(
        col("member").alias(key), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest key in each of the ``near_duplicate_groups``, preserving all columns.

    Null keys sort last, and ties on the key are broken by a hash of the text.
    """
    member_col = make_unique_name("_member", docs.columns)
    content = text_or_empty(text)
    sort_fields = {
        "keyless": column(key).isNull(),
        "key": column(key),
        "text": xxhash64(content),
    }
    sort_key = struct(*(value.alias(name) for name, value in sort_fields.items()))
    members = require_columns(docs, [key, text]).select(
        sort_key.alias("member"), content.alias("text")
    )
    canonical_df = (
        _assign_duplicate_groups(members, shingle_words, max_distance)
        .filter("member = first")
        .select("first")
        .toDF(member_col)
    )
    return (
        docs.withColumn(member_col, sort_key)
        .join(canonical_df, member_col, "left_semi")
        .dropDuplicates([member_col])
        .drop(member_col)
    )
