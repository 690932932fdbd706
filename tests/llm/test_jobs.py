"""End-to-end tests for the LLM jobs and the corpus pipeline."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from heartwood.llm import jobs
from heartwood.llm.jobs_sql import REPEATED_PASSAGES
from tests.helpers import (
    assert_tables_equal,
    to_indexed_pandas,
    read_input_table,
    run_sql,
    collect_sorted_tuples,
)
from tests.llm import brute_force
from tests.llm.corpus import ODD_TEXTS, generate_text


@pytest.fixture(scope="module")
def texts(tiny_dir) -> dict[int, str]:
    return (
        read_input_table(tiny_dir, "documents")
        .set_index("doc_id")
        .sort_index()
        .text.to_dict()
    )


def test_toxicity_predictions_are_accurate_on_held_out_documents(spark, small_dir):
    scored = to_indexed_pandas(jobs.toxicity_scores(spark, small_dir), "doc_id")
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.index
    ]
    held_out = scored[scored.held_out].join(
        read_input_table(small_dir, "labels").set_index("doc_id"), how="inner"
    )
    assert (held_out.predicted == held_out.toxic).mean() > max(
        0.95, 1 - held_out.toxic.mean()
    )


def test_quality_verdicts_match_labels(spark, small_dir):
    verdicts = to_indexed_pandas(jobs.quality_verdicts(spark, small_dir), "doc_id")
    labelled = verdicts[~verdicts.base_failed].join(
        read_input_table(small_dir, "labels").set_index("doc_id"), how="inner"
    )
    assert (labelled.kept == labelled.quality).groupby(
        labelled.quality
    ).mean().min() > 0.98


def test_repeated_passages_match_reference_sql(spark, tiny_dir):
    assert_tables_equal(
        jobs.repeated_passages(spark, tiny_dir), run_sql(REPEATED_PASSAGES, tiny_dir)
    )


def test_token_round_trip_digests_match_brute_force(spark, tiny_dir, texts):
    def compute_digests(ids: list[int]) -> tuple:
        decoded = brute_force.tokenizer().decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            brute_force.sha256(brute_force.pack_token_ids(ids)),
            brute_force.sha256(decoded),
        )

    expected = [
        (doc_id, *compute_digests(brute_force.token_ids(text)))
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_tuples(jobs.token_round_trip(spark, tiny_dir)) == expected


def test_near_duplicates_returns_hex_fingerprints(spark, tiny_dir, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, fingerprint, root in brute_force.simhash_groups(texts)
    ]
    assert collect_sorted_tuples(jobs.near_duplicates(spark, tiny_dir)) == expected


def write_corpus(data_dir, rows: list[tuple], toxicity_labels: dict[int, int]) -> str:
    doc_ids, texts = (
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate([pa.int64(), pa.string()])
    )
    nulls = pa.nulls(len(rows), pa.string())
    extra = pa.array(["extra"] * len(rows), pa.string())
    char_counts = pa.array([text and len(text) or None for _, text in rows], pa.int64())
    columns = {
        "doc_id": doc_ids,
        "text": texts,
        "lang": nulls,
        "source": nulls,
        "n_chars": char_counts,
    }
    conflicting_columns = dict.fromkeys(
        ("score", "kept", "n_words", "whole", "ids", "a.b"), extra
    )
    pq.write_table(
        pa.table(columns | conflicting_columns), data_dir / "documents.parquet"
    )
    labels = {
        "doc_id": pa.array(toxicity_labels.keys(), pa.int64()),
        "toxic": pa.array(toxicity_labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = {doc_id: generate_text(doc_id, 80) for doc_id in range(200)}
    passage = generate_text(1000, 60)
    # "grobnik" is a synthetic insult used as the toxicity signal.
    toxic_docs = {
        doc_id: f"{generate_text(doc_id, 80)} you grobnik" for doc_id in range(200, 240)
    }
    overlapping_docs = {
        300: f"{generate_text(300, 70)} {passage}",
        301: f"{generate_text(301, 9000)} end {passage}",
    }
    rows_to_drop = [
        (400, clean_docs[1].replace(" k", "\tK")),
        (2, clean_docs[2]),
        (401, generate_text(401, 99).replace(" ", " ### ")),
    ]
    rows = [
        *(clean_docs | toxic_docs | overlapping_docs).items(),
        (None, generate_text(999, 50)),
        *rows_to_drop,
        *enumerate(ODD_TEXTS[:-1], 500),
    ]
    data_dir = write_corpus(
        tmp_path, rows, {doc_id: int(doc_id in toxic_docs) for doc_id in range(230)}
    )
    segments = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()

    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [len(table) for table in stage_outputs] == [245, 205, 203, 203]
    assert {tuple(table.column_names) for table in stage_outputs} == {
        tuple(read_input_table(data_dir, "documents").columns)
    }
    final_rows = stage_outputs[-1].to_pylist()
    expected = (
        clean_docs
        | overlapping_docs
        | {None: generate_text(999, 50), 301: f"{generate_text(301, 9000)} end"}
    )
    assert {row["doc_id"]: row["text"] for row in final_rows} == expected
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == row["n_words"] == "extra"
        for row in final_rows
    )
    for doc_id, text in expected.items():
        doc_segments = sorted(
            (segment.start, segment.ids)
            for segment in segments
            if segment.doc_id == doc_id
        )
        assert b"".join(ids for _, ids in doc_segments) == brute_force.pack_token_ids(
            [*brute_force.token_ids(text), 1]
        )
    assert all(segment.ids_crc32 == zlib.crc32(segment.ids) for segment in segments)


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).collect() == []
