"""Tests for duplicate span removal against a brute-force sliding-window search."""

import numpy as np
import pytest

from heartwood.llm import substrings
from heartwood.llm.substrings import remove_duplicate_spans
from tests.llm.brute_force import kept_words, split_words
from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def make_corpus_with_duplicates() -> dict[int, str | None]:
    passage = generate_text(1, 60)
    line = generate_text(2, 17)
    texts = [
        f"{generate_text(n, 25)} {line} {generate_text(100 + n, 12)}"
        for n in range(10, 60)
    ]
    texts += [
        f"{generate_text(3, 30)} {passage}",
        f"{passage}\n\n{generate_text(4, 9)}",
        passage.replace(" ", "\t "),
        passage.upper(),
    ]
    texts += (
        [" ".join(split_words(passage)[:length]) for length in (19, 20)]
        + [generate_text(5, 40)] * 20
        + ODD_TEXTS
    )
    return {(n - 7) * 10**15: text for n, text in enumerate(texts)}


def assert_matches_brute_force(spark, texts: dict, window_size: int) -> None:
    expected = kept_words(texts, window_size)
    actual = remove_duplicate_spans(
        documents(spark, reversed(texts.items())), width=window_size
    ).collect()
    assert {row.doc_id: split_words(row.text) for row in actual} == expected
    for row in actual:
        assert (
            row.n_words
            == len(split_words(texts[row.doc_id]))
            == row.n_removed + len(expected[row.doc_id])
        )
        assert row.n_removed or row.text == texts[row.doc_id]


def test_removes_later_occurrences_including_at_end_of_long_text(spark):
    assert_matches_brute_force(
        spark,
        make_corpus_with_duplicates()
        | {2**62: f"{generate_text(6, 150_000)} {generate_text(1, 60)}"},
        20,
    )


@pytest.mark.parametrize("width", [20, 1])
def test_matches_brute_force_with_multiple_hops_rare_words_and_skewed_minimisers(
    spark, as_if_huge_corpus, width
):
    assert_matches_brute_force(spark, make_corpus_with_duplicates(), width)


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    monkeypatch.setattr(
        substrings,
        "_phrase_hashes",
        lambda keys, length: np.zeros(len(keys), dtype=np.uint64),
    )
    windows = substrings._Windows.of(np.array([4, 3]), np.array([9, 1]), 0, 2)
    assert windows.repeated(np.array([1, 2, 3, 4, 2, 3, 5])).tolist() == [
        False,
        True,
        False,
        False,
        False,
    ]


def test_handles_whitespace_null_keys_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        *[(2, " x\ny a  b c\tz\n")] * 2,
        (3, "w\n a b c "),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "doc", "_doc", "_spans", "_remainder", "n_words"
    )
    actual = remove_duplicate_spans(docs_df, width=3).orderBy("doc_id").collect()
    assert [row.text for row in actual] == ["a b c"] * 3 + [" x\ny z\n"] * 2 + ["w"]
    assert [(row.n_words, row.n_removed) for row in actual] == [(3, 0)] * 3 + [
        (6, 3)
    ] * 2 + [(4, 3)]
    assert {(row.doc, row["_spans"], row["a.b"]) for row in actual} == {("extra",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []
