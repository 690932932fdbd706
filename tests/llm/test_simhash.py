"""Tests for SimHash fingerprints, near-duplicate pairs and groups against an all-pairs comparison."""

import random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from heartwood.llm import components, simhash
from heartwood.llm.components import EDGE_SCHEMA, connected_components, salted_join
from heartwood.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from heartwood.llm.vantage import VantagePointTree
from heartwood.operators.tables import literal_table
from tests.llm import brute_force
from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_groups_are_connected_components_of_similar_fingerprints(spark):
    words = generate_text(1, 400).split()
    near_duplicates = [
        " ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in range(0, 400, 10)
    ]
    unrelated = [
        generate_text(2, 30_000),
        *(generate_text(seed, 30) for seed in range(99)),
    ]
    texts = dict(enumerate([*near_duplicates, *ODD_TEXTS, "two words", *unrelated]))
    actual = near_duplicate_groups(
        with_conflicting_columns(
            documents(spark, texts), "fingerprint", "member", "first"
        )
    ).collect()
    assert sorted(
        (doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in actual
    ) == brute_force.simhash_groups(texts)
    assert len({row.fingerprint for row in actual}) > len(
        {row.component_id for row in actual}
    )


def test_finds_pairs_across_shard_and_leaf_boundaries(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_POINTS", 8)
    rng, points = random.Random(1), {0, 2**64 - 1}
    for centre in [rng.getrandbits(64) for _ in range(500)] + [7] * 200:
        points |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(48, 64), n_flips))
            for n_flips in range(4)
        }
    values = np.array(sorted(points), dtype=np.uint64)
    left, right = (
        values[indices].view(np.int64)
        for indices in np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 2)
    )
    df = literal_table(
        spark, zip([None, *values.view(np.int64).tolist()] * 2), "fingerprint bigint"
    )
    assert sorted(find_close_pairs(df).collect()) == sorted(
        (a, b) for a, b in zip(left, right) if a > b
    )


def test_vantage_point_tree_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(0, 2**64, 20_000, dtype=np.uint64)
    tree = VantagePointTree(points, 32, 2)
    assert (
        sum(
            len(tree.leaves[leaf]) * len(queries)
            for leaf, queries in tree.visits(points, 2)
        )
        < 0.05 * len(points) ** 2
    )


def test_finds_connected_components_with_one_edge_per_batch(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 1)
    session = spark.newSession()
    nodes = random.Random(2).sample(range(-50, 50), 40)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    edges = [
        *zip(nodes[:12], nodes[1:13]),
        *((99, node) for node in nodes[20:]),
        (nodes[0], nodes[5]),
    ]
    roots = brute_force.smallest_reachable([*nodes, 99], edges)
    actual = connected_components(literal_table(session, edges, EDGE_SCHEMA)).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(4000).selectExpr("id", "0L AS key")
    lookup_df = session.range(3).toDF("key")
    partition_counts_df = (
        salted_join(skewed_df, lookup_df, "key", col("id"))
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.sum("count"), F.max("count") < 800).first() == (
        4000,
        True,
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_keys(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
        (7, text_d),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (2, None), (1, " ")]), "_member", "first"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(5, text_a), (5, text_b), (None, text_c), (7, text_d), (1, " ")]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
