"""Tests for the toxicity classifier, evaluated on held-out data. All insults are synthetic."""

import numpy as np
import pytest

from heartwood.llm.toxicity import ToxicityLearner
from heartwood.operators.tables import literal_table
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def example(number: int) -> tuple[str, int]:
    """Return a (text, label) pair. Toxic texts contain an insult or "go ... away"; the reverse order is non-toxic."""
    phrases = [
        "you Grobnik!",
        f"go x{number} away",
        f"away x{number} go",
        "",
        "",
        "",
        "",
        "",
    ]
    return (
        f"{generate_text(number, 30)} {phrases[number % 8]} {generate_text(10**6 + number, 20)}",
        int(number % 8 < 2),
    )


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*map(example, range(1200)))
    edge_case_labels = [(None, 1), (3, None), (4, 9), (5, 1), (8, 1), (10**9, 1)]
    docs_df = documents(
        spark, [*enumerate(texts), (8, texts[8]), (None, "keyless"), (7, None)]
    )
    return with_conflicting_columns(docs_df, "key", "label"), literal_table(
        spark, [*enumerate(labels), *edge_case_labels], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return ToxicityLearner().fit(*training)


def test_learns_unigrams_and_skip_grams_with_sparse_weights(spark, model):
    texts, labels = zip(*map(example, range(5000, 5200)))
    assert (
        tuple(
            int(row.score >= 0.5)
            for row in model.score(documents(spark, enumerate(texts))).collect()
        )
        == labels
    )
    assert len(model.weights) < 500


def test_model_is_independent_of_partitioning(training, model):
    refitted = ToxicityLearner().fit(*(df.repartition(3, "doc_id") for df in training))
    assert np.array_equal(refitted.coordinates, model.coordinates) and np.array_equal(
        refitted.weights, model.weights
    )


def test_scores_long_and_edge_case_texts_without_shuffle(spark, model):
    texts = [
        *ODD_TEXTS,
        "go",
        "then away",
        generate_text(1, 100_000),
        *[f"{generate_text(1, 100_000)} You «GROBNIK»"] * 2,
    ]
    scored_df = model.score(
        with_conflicting_columns(
            documents(spark, ((None, text) for text in texts)), "score"
        )
    )
    scores = [row.score for row in scored_df.collect()]
    assert 0 < min(scores) and max(scores[:-2]) < 0.5 < scores[-2] == scores[-1] <= 1
    assert "Exchange" not in get_physical_plan(scored_df)


def test_predicts_non_toxic_without_training_data(spark):
    untrained = ToxicityLearner().fit(
        documents(spark, []), literal_table(spark, [], LABEL_SCHEMA)
    )
    assert untrained.score(documents(spark, {1: "you grobnik"})).first().score < 0.5
    assert untrained.score(documents(spark, [])).collect() == []
