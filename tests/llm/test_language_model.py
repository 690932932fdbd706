"""Tests for the Pitman-Yor language model against exact distributions and a sequential Gibbs sampler."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from heartwood.llm.arrays import splitmix64
from heartwood.llm.bigrams import Pairs
from heartwood.llm.language_model import _Model, score_documents
from heartwood.llm.seating import TableSampler, sample_log_gamma, log_stirling_numbers
from tests.llm.brute_force import pitman_yor_scores, unigram_scores
from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SEEDS = splitmix64(np.arange(20_000))


def test_weighted_stirling_numbers_sum_to_rising_factorial():
    discount, strength = 0.7, 2.0
    table_weights = np.cumprod([1, *(strength + discount * np.arange(12))])
    assert np.exp(
        log_stirling_numbers(12, discount)[12]
    ) @ table_weights == pytest.approx(math.prod(strength + np.arange(12)))


@pytest.mark.parametrize("shape", [0.2, 1.0, 40.0])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = np.exp(sample_log_gamma(np.full(len(SEEDS), shape), SEEDS))
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.08)


@pytest.mark.parametrize(
    ("customers", "rate"),
    [(2, 0.3), (9, 1.0), (256, 5.0), (900, 3.0), (900, 150.0), (900, 5e3)],
)
def test_sampled_table_counts_match_exact_distribution(customers, rate):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling_numbers(customers, 0.8)[
        customers
    ] + table_counts * math.log(rate)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    samples = TableSampler(0.8).draw(
        np.full(len(SEEDS), customers), np.full(len(SEEDS), math.log(rate)), SEEDS
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (table_counts - mean) ** 2), rel=0.1
    )


def test_probabilities_sum_to_one_for_each_context():
    counts = np.random.default_rng(0).choice([0, 0, 1, 2, 30], (9, 9))
    counts = np.pad(counts + counts.T, (0, 1))
    context, word = np.indices(counts.shape).reshape(2, -1)
    bigrams, _ = Pairs.of({"context": context, "word": word, "count": counts.ravel()})
    table_counts = (bigrams.count + 1) // 2
    totals = {
        "count": counts.sum(axis=1),
        "tables_0": bigrams.by_context(table_counts),
        "customers_0": bigrams.by_word(table_counts),
    }
    probs = _Model(3.0, TableSampler(0.6), 0.4, counts.sum(), 9, 0).predict(
        bigrams, table_counts, totals, 0, table_counts.sum()
    )
    assert probs.reshape(counts.shape).sum(axis=1) == pytest.approx(1)


def generate_markov_text(seed: int) -> str:
    """Generate text from a first-order Markov chain, so each word is often predictable from the previous one."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(60):
        word_ids.append(
            (3 * word_ids[-1] + 1) % 50
            if rng.random() < 0.5
            else int(rng.paretovariate(0.4)) % 5000
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_sharded_sampler_matches_sequential_sampler(spark, as_if_huge_corpus):
    texts = [generate_markov_text(seed) for seed in range(70)]
    scored_df = score_documents(
        documents(spark, enumerate(texts)), col("doc_id") >= 10, burn_in=2, samples=2
    )
    actual = scored_df.orderBy("doc_id").collect()
    expected = pitman_yor_scores(texts[10:], texts, 10.0)
    assert [row[1:5] for row in actual] == [
        pytest.approx(scores, rel=1e-9) for scores in unigram_scores(texts[10:], texts)
    ]
    assert [row.score for row in actual] == pytest.approx(expected, rel=0.02)
    assert sum(row.score for row in actual) == pytest.approx(sum(expected), rel=0.003)
    assert all(row.score > row.base_score for row in actual[:10])


def test_scoring_handles_edge_case_texts_keys_and_columns(spark):
    texts = [*ODD_TEXTS, generate_text(1, 100_000), "never seen"]
    rows = [*enumerate(texts), (-1, "one"), (-1, "one"), (None, "again unknown")]
    docs_df = with_conflicting_columns(documents(spark, rows), "doc", "score")
    scored_df = score_documents(
        docs_df, col("doc_id").between(0, len(texts) - 2), burn_in=0, samples=1
    )
    null_key_row, duplicate_key_row, *actual = scored_df.orderBy("doc_id").collect()
    assert [row[1:5] for row in actual] == [
        pytest.approx(scores, rel=1e-9) for scores in unigram_scores(texts[:-1], texts)
    ]
    assert null_key_row[:3] == (None, 3, 2)
    assert (duplicate_key_row.n_tokens, duplicate_key_row.score) == (
        4,
        2 * actual[3].score,
    )
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        and row.score < 0
        for row in actual
    )


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_all_tokens_are_unknown_without_training_data(spark, rows):
    scored_df = score_documents(
        documents(spark, rows), lit(None).cast("boolean"), burn_in=0, samples=1
    )
    assert scored_df.collect() == [(1, 3, 0, 0, 0.0, 0.0, 1.0)] * len(rows)
