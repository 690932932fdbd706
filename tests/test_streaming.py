"""Tests that streaming results reflect all input, regardless of micro-batch boundaries and restarts."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from heartwood.catalog import JOBS
from heartwood.operators.tables import literal_table
from heartwood.plans.scoring import risk_calculator
from heartwood.streaming import tables
from heartwood.streaming.jobs import (
    stream_daily_pressure_counts,
    stream_scaler_statistics,
)
from heartwood.streaming.runner import first_arrivals, updated_arrivals
from heartwood.streaming.tables import AppendTable, KeyedTable
from tests.awkward import generate_edge_case_tables, write_rows
from tests.helpers import (
    assert_tables_equal,
    run_sql,
    load_job_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def run_in_pieces(spark, tiny_dir, tmp_path: Path, monkeypatch):
    """Stream an edge-case table as two files, crashing between the second batch's write and commit, then restarting."""

    def simulate_crash(*_):
        raise InterruptedError

    def run_job(job: str, table: str, **options):
        rows = generate_edge_case_tables()[table]
        source_dir = tmp_path / "in" / f"{table}.parquet"
        random.Random(0).shuffle(rows)
        source_dir.mkdir(parents=True)
        job_args = (spark, str(source_dir.parent), str(tmp_path / "out"))

        write_rows(source_dir / "first.parquet", rows[::2], table, tiny_dir)
        first_run_df = JOBS[job](*job_args, **options)
        write_rows(source_dir / "second.parquet", rows[1::2], table, tiny_dir)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(tables, "write_json", simulate_crash)
            JOBS[job](*job_args, **options)
        assert not first_run_df.isEmpty()
        return JOBS[job](*job_args, **options)

    return run_job


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("stream_request_intake", "scoring_requests"),
        ("stream_daily_pressure_counts", "risk_forms"),
        ("stream_latest_risk", "archived_forms"),
        ("stream_run_accuracy", "holdout_scores"),
        ("stream_scaler_statistics", "patients"),
    ],
)
def test_batches_and_restarts_do_not_change_the_result(
    run_in_pieces, awkward_dir, job, table
):
    assert_tables_equal(
        run_in_pieces(job, table), run_sql(load_job_sql()[job], awkward_dir)
    )


def test_streaming_risk_calculator_matches_batch(
    spark, run_in_pieces, awkward_dir, trained, tmp_path
):
    streamed_df = run_in_pieces(
        "risk_calculator_stream", "risk_forms", model_dir=trained.model_dir
    )
    assert_tables_equal(
        streamed_df,
        risk_calculator(spark, awkward_dir, str(tmp_path / "batch"), trained.model_dir),
    )
    quarantined_ids, expected_ids = (
        sorted(pd.read_parquet(tmp_path / run_dir / "quarantine").form_id)
        for run_dir in ("out", "batch")
    )
    assert quarantined_ids == expected_ids


def test_running_stream_processes_new_files_in_initially_empty_dir(
    spark, tiny_dir, tmp_path
):
    source_dir = tmp_path / "patients.parquet"
    out_dir = tmp_path / "out"
    source_dir.mkdir()
    assert stream_scaler_statistics(spark, str(tmp_path), str(out_dir)).isEmpty()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_scaler_statistics,
            spark,
            str(tmp_path),
            str(out_dir),
            every="1 second",
        )
        write_rows(
            tmp_path / "arriving",
            [{"row_id": 1, "age": 40}, {"row_id": 2, "age": 50}],
            "patients",
            tiny_dir,
        )
        (tmp_path / "arriving").rename(source_dir / "first.parquet")
        deadline = time.monotonic() + 120
        while (
            not list(out_dir.glob("statistics/*/_complete"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
    assert collect_sorted_tuples(future.result())[0] == ("age", 2, 0, 45.0, 5.0)


@pytest.mark.parametrize(
    ("deduplicate", "mode"),
    [(partial(first_arrivals, key="id"), "append"), (updated_arrivals, "update")],
)
def test_skewed_key_is_partially_deduplicated_in_jvm_before_final_shuffle(
    spark, tmp_path, deduplicate, mode
):
    spark.range(9000, numPartitions=3).selectExpr("least(id, 2) AS id").write.parquet(
        str(tmp_path / "in")
    )
    stream_df = deduplicate(
        spark.readStream.schema("id bigint").parquet(str(tmp_path / "in"))
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "state")
    ).trigger(availableNow=True)
    query = writer.start(format="memory", queryName=f"flood_{mode}", outputMode=mode)
    query.awaitTermination()
    assert collect_sorted_tuples(spark.table(f"flood_{mode}")) == [(0,), (1,), (2,)]
    plan_before_final_shuffle = query._jsq.explainInternal(False).split("Exchange", 1)[
        1
    ]
    assert re.search(
        r"partial_min|StreamingDeduplicate \[id#\w+, _reader", plan_before_final_shuffle
    )
    assert not re.search("Arrow|Python", plan_before_final_shuffle)


def test_daily_counts_use_utc_regardless_of_session_time_zone(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    expected = run_sql(load_job_sql()["stream_daily_pressure_counts"], awkward_dir)
    assert_tables_equal(stream_daily_pressure_counts(session, awkward_dir), expected)


def test_keyed_table_compacts_parts_and_replays_idempotently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_BUCKET", 3)
    schema = "key string, newest int, total bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], merge={"total": F.sum})
    assert collect_sorted_tuples(table.read()) == []
    changes = [
        {"a": 0, None: 0, "b": 0},
        {"a": 1},
        {None: 2, "a": 2, "c": 2},
        {"c": None},
        {},
    ]
    for batch_no in (0, 1, 2, 2, 3, 3, 4):
        table.upsert(
            literal_table(
                spark, ((*pair, 1) for pair in changes[batch_no].items()), schema
            ),
            batch_no,
        )
    assert collect_sorted_tuples(table.read()) == [
        (None, 2, 2),
        ("a", 2, 3),
        ("b", 0, 1),
        ("c", None, 2),
    ]


def test_upsert_writes_only_affected_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_BUCKET", 2)
    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    assert len(table.upsert(spark.range(100).withColumn("value", lit(0)), 0)) == 8
    (bucket,) = table.upsert(spark.range(1).withColumn("value", lit(1)), 1)
    assert {file.parent.name for file in tmp_path.glob("batch_no=1/*/*/part-*")} == {
        f"bucket={bucket}"
    }
    assert all("merged" in file for file in table.read([bucket]).inputFiles())
    assert collect_sorted_tuples(table.read()) == [
        (key, int(key == 0)) for key in range(100)
    ]


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), 0)
    spark.range(5).write.parquet(str(tmp_path / "batch_no=1"))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
