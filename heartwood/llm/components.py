"""Distributed connected components, and a salted join that handles key skew without broadcasting."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from heartwood.functions.columns import make_unique_name
from heartwood.storage import materialize

EDGE_SCHEMA = "left bigint, right bigint"
# Number of edges a task buffers before contracting them to star graphs.
LINKS_IN_MEMORY = 1_000_000
SALT_BUCKETS = 4096

Edges = tuple[np.ndarray, np.ndarray]


def _contract_to_stars(links: list[Edges]) -> Edges:
    """Return one edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([np.stack(batch) for batch in links], axis=1),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[roots] != nodes
    return nodes[is_non_root], nodes[roots[is_non_root]]


def thin_links(links: Iterable[Edges]) -> Iterator[Edges]:
    """Contract edges in bounded memory, preserving connectivity. Output edges point from larger to smaller nodes."""
    buffer, n_buffered = [], 0
    for batch in links:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= LINKS_IN_MEMORY:
            yield _contract_to_stars(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _contract_to_stars(buffer)


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for star_edges in thin_links(
        (batch["left"].to_numpy(), batch["right"].to_numpy()) for batch in batches
    ):
        yield pa.record_batch(list(star_edges), names=["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of an ``EDGE_SCHEMA`` edge list to its ``root``, the smallest node in its component.

    Each task first contracts its local edges to stars. Then, until only stars remain, each node's edge to its smallest
    neighbour is redirected to that neighbour's smallest neighbour (pointer jumping), and its other edges are rewired to
    the smallest neighbours of their endpoints. The edge count never grows, and no step requires a whole component or
    all edges of a node to fit in one task.
    """
    edges = materialize(
        links.hint("rebalance", "right").mapInArrow(
            _contract_edge_batches, "node bigint, root bigint"
        )
    )
    while True:
        min_neighbours = materialize(
            edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        joined = edges.join(min_neighbours, "node").join(
            min_neighbours.toDF("root", "beyond"), "root", "left"
        )
        src = when(col("root") == col("lowest"), col("node")).otherwise(col("lowest"))
        dst = coalesce("beyond", "root")
        changed = (col("root") != col("lowest")) | isnotnull("beyond")
        rewired = joined.select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("root"),
            changed.alias("new"),
        )
        deduplicated = materialize(
            rewired.groupBy("node", "root").agg(bool_or("new").alias("new"))
        )
        edges = deduplicated.filter("node != root").drop("new")
        if not deduplicated.agg(bool_or("new")).first()[0]:
            return edges


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Inner join ``rows`` to a lookup table with unique keys, salting by ``salt_by`` to spread hot keys over tasks."""
    salt = make_unique_name("_salt", rows.columns + lookup_df.columns)
    salted = rows.withColumn(salt, pmod(xxhash64(salt_by), lit(SALT_BUCKETS)))
    replicated = (
        salted.groupBy(key)
        .agg(collect_set(salt).alias(salt))
        .join(lookup_df, key)
        .withColumn(salt, explode(salt))
    )
    return salted.join(replicated, [key, salt]).drop(salt)
