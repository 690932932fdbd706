"""Tests for quality counts (checked against brute force) and per-group quality thresholds."""

import random

import numpy as np
import pytest

from heartwood.llm.quality import (
    SKETCH_ERROR,
    fit_limits,
    evaluate_quality,
    sketch_signals,
    with_counts,
)
from heartwood.operators.tables import literal_table
from tests.helpers import get_physical_plan
from tests.llm.brute_force import quality_counts
from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "kind string, text string, lang string, source string"


def test_counts_match_brute_force_on_full_texts(spark):
    rng = random.Random(0)
    repetitive_texts = [
        " ".join(rng.choices("ab\n", k=rng.randrange(60))) for _ in range(200)
    ]
    boundary_texts = [
        f"a b c d e {generate_text(1, filler_length)} a b c d e"
        for filler_length in (39, 40)
    ]
    texts = [
        *ODD_TEXTS,
        *repetitive_texts,
        *boundary_texts,
        f"{generate_text(2, 60_000)} {generate_text(2, 7)}",
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = (
        with_counts(
            with_conflicting_columns(documents(spark, enumerate(texts)), "n_words")
        )
        .select(*columns)
        .collect()
    )
    assert actual == list(map(quality_counts, texts))
    assert [row.base_failed for row in actual[-3:-1]] == [True, False]


def test_merged_sketches_approximate_overall_quartiles(spark):
    counts_df = with_counts(
        documents(spark, {doc_id: generate_text(doc_id, 20) for doc_id in range(301)})
    )
    sketches = [
        sketch_signals(counts_df.filter(f"doc_id % 2 = {parity}"), groups=())
        for parity in (0, 1)
    ]
    expected = np.quantile(
        [row.word_chars / row.n_words for row in counts_df.collect()], [0.25, 0.75]
    )
    assert fit_limits(
        sketches[0].union(sketches[1])
    ).first().word_length == pytest.approx(expected, rel=SKETCH_ERROR)


def test_thresholds_are_fitted_per_source(spark):
    def generate_tabular_text(seed: int) -> str:
        return generate_text(seed, 150).replace(" ", " | ")

    rows = [
        ("clean", generate_text(n, 12 + n), "xx", source)
        for n in range(150)
        for source in ("blog", None)
    ]
    rows += [
        ("table among tables", generate_tabular_text(n), "xx", "sheets")
        for n in range(60)
    ]
    rows += [("table in a blog", generate_tabular_text(1), "xx", "blog")] * 2
    rows += [
        ("table in a small source", generate_tabular_text(2), "xx", "tiny"),
        ("clean", generate_text(3, 99), None, None),
    ]
    rows += [
        ("shouting", generate_text(4, 150).upper(), "xx", None),
        ("blank", None, "xx", "blog"),
    ]
    verdicts_df = evaluate_quality(
        with_conflicting_columns(
            literal_table(spark, rows, SCHEMA), "kept", "group", "_group", "_limits"
        )
    )
    assert "Python" not in get_physical_plan(
        verdicts_df
    ) and "Arrow" not in get_physical_plan(verdicts_df)
    actual = verdicts_df.collect()
    assert len(actual) == len(rows) and {
        (row.group, row["_limits"]) for row in actual
    } == {("extra", "extra")}
    assert {row.kind for row in actual if row.kept} == {"clean", "table among tables"}
    assert {
        row.kind: set(row.failed_signals) - {"word_length"}
        for row in actual
        if not row.kept
    } == {
        "table in a blog": {"symbols"},
        "table in a small source": {"symbols"},
        "shouting": {"capitals"},
        "blank": set(),
    }


def test_small_corpus_uses_only_base_rules(spark):
    small_df = literal_table(
        spark,
        [("", generate_text(1, 50).upper(), "xx", "a"), ("", "too short", "xx", "a")],
        SCHEMA,
    )
    assert [
        row.kept for row in evaluate_quality(small_df).orderBy("n_words").collect()
    ] == [False, True]
    assert evaluate_quality(small_df.filter("false")).collect() == []
