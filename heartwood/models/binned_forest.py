"""Random forest training for large tables, without storing per-row state for each tree.

The algorithm follows Spark ML: Poisson bootstrap, ``sqrt(p)`` features per node, Gini impurity over 32 quantile bins,
and pruning of splits that change no prediction. Here, rows are stored as one byte per feature, and bootstrap weights
are derived from a hash of the row key. At each level, every task builds histograms for all trees, which are then
aggregated by tree to choose the splits. Counts are integers, so results are independent of row order and partitioning.
"""

import json
import math
import pickle
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64

from heartwood.errors import UntrainableError
from heartwood.models.binned_tree import (
    BINS,
    BinnedRows,
    BinnedTree,
    TreeParams,
    gini,
    gini_gain,
)
from heartwood.models.bundled_rows import BundledRows
from heartwood.operators.tables import literal_table
from heartwood.storage import join_path, new_staging_path, write_bytes, write_table

# Bin edges are quantiles of about SAMPLE_ROWS sampled rows. Wide tables use fewer, down to LEAST_SAMPLE_ROWS.
SAMPLE_ROWS = 50_000
LEAST_SAMPLE_ROWS = 10_000
SAMPLE_VALUES = 2**21
# A task processes about LOAD_BYTES of rows at a time, in chunks of up to PART_ROWS rows that fit in the CPU cache.
LOAD_BYTES, PART_ROWS = 2**25, 2**15
_HASH_AND_LABEL_BYTES = 12
# Class name of the saved model. Also used as its uid, to distinguish it from a model trained by Spark ML.
SPARK_MODEL_CLASS = "RandomForestClassificationModel"


def _serialize(values: np.ndarray | tuple | dict) -> pa.Array:
    """Pickle and compress plain arrays into one binary value that tasks can read without this package installed."""
    payload = pickle.dumps(values)
    return pa.array(
        [len(payload).to_bytes(8) + pa.compress(payload, "zstd", asbytes=True)]
    )


def _deserialize(serialized: pa.Scalar) -> np.ndarray | tuple | dict:
    payload = serialized.as_buffer()
    return pickle.loads(
        pa.decompress(payload[8:], int.from_bytes(payload[:8].to_pybytes()), "zstd")
    )


def dense_matrix(vectors: pa.StructArray, width: int) -> np.ndarray:
    """Stack the first ``width`` entries of dense or sparse vectors into a dense matrix.

    Nulls become the lowest finite value and NaNs the highest.
    """
    values = vectors.field("values")
    indices = vectors.field("indices")
    flat_values = values.flatten().fill_null(-np.inf).to_numpy()
    flat_values = np.nan_to_num(flat_values, nan=np.finfo(flat_values.dtype).max)
    lengths, n_indices = (
        pc.list_value_length(field).fill_null(0).to_numpy()
        for field in (values, indices)
    )
    is_sparse = n_indices == lengths
    if len(vectors) and not is_sparse.any():
        return flat_values.reshape(len(vectors), -1)[:, :width].astype(float)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    cols = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
    cols[is_sparse[rows]] = indices.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width))
    in_bounds = cols < width
    matrix[rows[in_bounds], cols[in_bounds]] = flat_values[in_bounds]
    return matrix


def _compute_thresholds(sample: np.ndarray) -> np.ndarray:
    """Return the midpoints between adjacent distinct values, reduced by quantile to at most ``BINS - 1``."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= BINS:
        return midpoints
    upper_indices = np.searchsorted(
        counts.cumsum() - counts / 2, np.arange(1, BINS) * len(sample) / BINS
    )
    return midpoints[np.unique(upper_indices.clip(1, len(midpoints))) - 1]


def _find_bin_edges(
    examples: DataFrame, n_rows: int, n_features: int, n_flags: int
) -> np.ndarray:
    """Return each feature's upper bin edges. Binary features get two bins even if the sample has only one value."""
    n_numeric = n_features - n_flags
    edges = np.full((n_features, BINS), np.inf)
    edges[n_numeric:, 0] = 0.5
    if n_numeric:
        sample_size = max(
            LEAST_SAMPLE_ROWS, min(SAMPLE_ROWS, SAMPLE_VALUES // n_numeric)
        )
        sample = (
            examples.filter(pmod("hash", lit(n_rows)) < sample_size)
            .select("inputs")
            .toArrow()
        )
        for row, splits in zip(
            edges,
            map(
                _compute_thresholds,
                dense_matrix(sample["inputs"].combine_chunks(), n_numeric).T,
            ),
        ):
            row[: len(splits)] = splits
    return edges


def _bin_batches(
    edges: np.ndarray, n_classes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    step = max(1, LOAD_BYTES // (8 * len(edges)))
    for chunk in (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    ):
        labels = chunk["label"].fill_null(-1).to_numpy()
        values = dense_matrix(chunk["inputs"], len(edges))
        if not 0 <= labels.min() <= labels.max() < n_classes:
            raise UntrainableError(f"Labels must be codes from 0 to {n_classes - 1}.")
        bins = (values > edges[:, 0]).astype(np.uint8)
        for feature in np.flatnonzero(edges[:, 1] < np.inf):
            bins[:, feature] = np.searchsorted(edges[feature], values[:, feature])
        yield pa.record_batch(
            {
                "rows": _serialize(
                    (chunk["hash"].to_numpy().view(np.uint64), labels, bins)
                )
            }
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[BinnedRows]]:
    def rechunk(blocks: list[tuple]) -> list[BinnedRows]:
        n_chunks = math.ceil(sum(len(hashes) for hashes, _, _ in blocks) / PART_ROWS)
        return list(
            map(
                BinnedRows,
                *(
                    np.array_split(np.concatenate(field), n_chunks)
                    for field in zip(*blocks)
                ),
            )
        )

    buffer, buffered_bytes = [], 0
    for block in (
        _deserialize(serialized) for batch in batches for serialized in batch["rows"]
    ):
        buffer.append(block)
        buffered_bytes += sum(field.nbytes for field in block)
        if buffered_bytes >= LOAD_BYTES:
            yield rechunk(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield rechunk(buffer)


def _grow_level(
    blocks: DataFrame, params: TreeParams, trees: Sequence[BinnedTree], tasks: int
) -> list[BinnedTree]:
    """Split the next batch of nodes in every tree with a single pass over the rows.

    Histograms are aggregated by as many ``tasks`` as built them, capped at one task per tree, so that the aggregation
    tasks aren't overloaded as the row count grows.
    """
    sc = blocks.sparkSession.sparkContext
    states = sc.broadcast({tree.number: tree.state() for tree in trees})

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _coalesce_batches(batches):
            rows = BundledRows(chunks, params.n_classes)
            for tree_id, state in states.value.items():
                yield pa.record_batch(
                    {
                        "tree": [tree_id],
                        "counts": _serialize(rows.count(BinnedTree(params, **state))),
                    }
                )

    def split_nodes(histograms: pa.Table) -> pa.Table:
        tree = BinnedTree(params, **states.value[histograms["tree"][0].as_py()])
        total = sum(
            _deserialize(counts).astype(np.int64) for counts in histograms["counts"]
        )
        return pa.table({"grown": _serialize(tree.split(total).state())})

    try:
        counts = blocks.mapInArrow(build_histograms, "tree bigint, counts binary")
        by_tree = counts.repartition(min(len(trees), tasks), "tree").groupBy("tree")
        updated_states = by_tree.applyInArrow(split_nodes, "grown binary").toArrow()[
            "grown"
        ]
    finally:
        states.destroy()
    return [BinnedTree(params, **_deserialize(state)) for state in updated_states]


def _node_table(tree: BinnedTree, edges: np.ndarray) -> pa.Table:
    """Return the renumbered nodes of the pruned tree. Leaves have -1 as their gain, children and feature index."""
    keep_split = tree.deciding_nodes()
    node_ids = np.sort(
        np.concatenate([[0], tree.left[keep_split], tree.left[keep_split] + 1])
    )
    is_internal = keep_split[node_ids]
    left = tree.left[node_ids]
    counts = tree.counts[node_ids].astype(float)
    nodes = {
        "treeID": np.full(len(node_ids), tree.number, np.int32),
        "id": np.arange(len(node_ids), dtype=np.int32),
        "prediction": counts.argmax(axis=1).astype(float),
        "impurity": gini(counts),
        "impurityStats": pa.ListArray.from_arrays(
            np.arange(len(node_ids) + 1) * counts.shape[1], counts.ravel()
        ),
        "rawCount": tree.counts[node_ids].sum(axis=1),
        "gain": np.where(
            is_internal,
            gini_gain(tree.counts[left], tree.counts[left + is_internal], axis=1),
            -1,
        ),
        "leftChild": np.where(is_internal, np.searchsorted(node_ids, left), -1).astype(
            np.int32
        ),
        "rightChild": np.where(
            is_internal, np.searchsorted(node_ids, left) + 1, -1
        ).astype(np.int32),
        "featureIndex": np.where(is_internal, tree.feature[node_ids], -1).astype(
            np.int32
        ),
        "threshold": edges[
            tree.feature[node_ids], tree.last_bin[node_ids] * is_internal
        ],
    }
    return pa.table(nodes)


def _write_model(
    spark: SparkSession, trees: Sequence[BinnedTree], edges: np.ndarray
) -> str:
    """Write the trees to a new directory in Spark ML format, since the model can only be constructed by loading it."""
    params = trees[0].rules
    model_dir = new_staging_path(spark, "forest")

    def build_metadata(name: str, **param_map: int | str) -> str:
        param_map.update(
            impurity="gini",
            maxDepth=params.depth,
            minInstancesPerNode=params.leaf_rows,
            seed=params.seed,
        )
        header = {
            "class": f"org.apache.spark.ml.classification.{name}",
            "uid": name,
            "sparkVersion": spark.version,
        }
        sizes = {
            "numFeatures": params.n_features,
            "numClasses": params.n_classes,
            "numTrees": len(trees),
        }
        return json.dumps(
            header
            | sizes
            | {"timestamp": 0, "paramMap": param_map, "defaultParamMap": {}}
        )

    nodes = spark.createDataFrame(
        pa.concat_tables(_node_table(tree, edges) for tree in trees).combine_chunks()
    )
    threshold = expr(
        "if(featureIndex < 0, array(), array(threshold)) AS leftCategoriesOrThreshold"
    )
    split = struct("featureIndex", threshold, lit(-1).alias("numCategories")).alias(
        "split"
    )
    node = struct(*nodes.drop("treeID", "featureIndex", "threshold").columns, split)
    write_table(
        nodes.select("treeID", node.alias("nodeData")), join_path(model_dir, "data")
    )
    metadata_rows = [
        (tree.number, build_metadata("DecisionTreeClassificationModel"), 1.0)
        for tree in trees
    ]
    trees_metadata = literal_table(
        spark, metadata_rows, "treeID int, metadata string, weights double"
    )
    write_table(trees_metadata.coalesce(1), join_path(model_dir, "treesMetadata"))
    forest_metadata = build_metadata(SPARK_MODEL_CLASS, numTrees=len(trees))
    write_bytes(
        spark, join_path(model_dir, "metadata", "part-00000"), forest_metadata.encode()
    )
    return model_dir


def grow_forest(
    examples: DataFrame, params: TreeParams, n_trees: int, n_rows: int, n_flags: int = 0
) -> str:
    """Train a forest on all ``(key, inputs, label)`` rows and return the path of the saved Spark ML model.

    ``n_rows`` is the approximate row count, and the last ``n_flags`` features are binary (0 or 1).
    ``inputs`` is a struct of ``values`` and their ``indices``; the indices are empty for dense rows.
    """
    spark = examples.sparkSession
    row_hash = xxhash64(lit("bootstrap"), lit(params.seed), "key").alias("hash")
    hashed = examples.select(row_hash, "inputs", col("label").cast("int"))
    edges = _find_bin_edges(hashed, n_rows, params.n_features, n_flags)
    cores = spark.sparkContext.defaultParallelism
    tasks = cores * math.ceil(
        n_rows * (params.n_features + _HASH_AND_LABEL_BYTES) / LOAD_BYTES / cores
    )
    blocks = (
        hashed.mapInArrow(partial(_bin_batches, edges, params.n_classes), "rows binary")
        .repartition(tasks)
        .persist()
    )
    trees = {tree_id: BinnedTree.root(params, tree_id) for tree_id in range(n_trees)}
    try:
        if not blocks.count():
            raise UntrainableError("There are no usable training rows.")
        while active_trees := [tree for tree in trees.values() if len(tree.waiting)]:
            trees |= {
                tree.number: tree
                for tree in _grow_level(blocks, params, active_trees, tasks)
            }
    finally:
        blocks.unpersist()
    return _write_model(spark, list(trees.values()), edges)
