"""Tests for CSV I/O, shared storage and the synthetic cohort. All file contents are synthetic test data."""

import itertools
import math
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from heartwood import storage
from heartwood.errors import HeartwoodError, InvalidRecordsError, MissingArtifactError
from heartwood.functions.formula import formula_terms
from heartwood.models.logistic import fit_logistic
from heartwood.operators.tables import literal_table
from heartwood.plans.cohort import generate_cohort
from heartwood.screening.synthetic import (
    CATEGORY_PROBABILITIES,
    generate_synthetic_patients,
)
from heartwood.sources.csv_files import (
    check_csv,
    read_csv_header,
    read_csv,
    read_lines,
    with_row_ids,
    write_csv,
)
from heartwood.sources.tables import read_table
from heartwood.storage import write_table
from tests.helpers import (
    read_csv_records,
    to_indexed_pandas,
    get_physical_plan,
    read_summary,
    collect_sorted_tuples,
)


class TestCsv:
    def test_special_characters_round_trip_and_parse_in_other_readers(
        self, spark, tmp_path
    ):
        strings = [
            "".join(chars)
            for length in (1, 2, 3)
            for chars in itertools.product('a ,"\\\r\n#\t﻿', repeat=length)
        ]
        df = literal_table(
            spark,
            zip(strings, range(len(strings)), strings),
            "a string, id bigint, `b, c` string",
        )
        write_csv(df, str(tmp_path / "out"))
        assert sorted(
            read_csv(spark, str(tmp_path / "out"), df.schema).collect()
        ) == sorted(df.collect())
        assert sorted(
            record["b, c"] for record in read_csv_records(tmp_path / "out")
        ) == sorted(strings)

    def test_schema_inference_and_null_handling_match_pandas(self, spark, tmp_path):
        path = tmp_path / "table.csv"
        path.write_text(
            '﻿id,x.y,flag,word,blank\n1,2,true,"a,b",\n2, 2.5,FALSE,NA,n/a\n3,null,True,7,\n'
        )
        df = read_csv(spark, str(path))
        assert (
            read_csv_header(spark, str(path))
            == df.columns
            == list(pd.read_csv(path).columns)
        )
        assert [dtype for _, dtype in df.dtypes] == [
            "bigint",
            "double",
            "boolean",
            "string",
            "double",
        ]
        assert collect_sorted_tuples(df) == [
            (1, 2.0, True, "a,b", None),
            (2, 2.5, False, None, None),
            (3, None, True, "7", None),
        ]

    @pytest.mark.parametrize(
        "content", ["b,a\n1,2\n", "a,b\n1,2,3\n", "a,b\n1\n", "a,b\n1,x\n"]
    )
    def test_schema_mismatch_in_header_or_record_raises(self, spark, tmp_path, content):
        (tmp_path / "table.csv").write_text(content)
        with pytest.raises(
            (InvalidRecordsError, PySparkException, Py4JJavaError),
            match="header|fields|no bigint",
        ):
            read_csv(
                spark,
                str(tmp_path / "table.csv"),
                StructType.fromDDL("a bigint, b bigint"),
            ).collect()

    @pytest.mark.parametrize(
        "content",
        [
            "a,b,c\n1,2\n\n3\n4,5,x\n",
            "a,a,a.1\n1,2,3\n",
            ",a,\n0,1,2\n",
            'a,b\r\n"x\ny,z,w",1\r\nv\r\n',
        ],
    )
    def test_short_rows_and_blank_or_duplicate_column_names_match_pandas(
        self, spark, tmp_path, content
    ):
        (tmp_path / "table.csv").write_bytes(content.encode())
        actual = read_csv(spark, str(tmp_path / "table.csv")).toArrow().to_pandas()
        pd.testing.assert_frame_equal(
            actual.fillna(-1), pd.read_csv(tmp_path / "table.csv").fillna(-1)
        )

    def test_column_names_differing_only_in_case_are_disambiguated(
        self, spark, tmp_path
    ):
        (tmp_path / "table.csv").write_text("a,A,a.1\n1,2,3\n")
        assert read_csv(spark, str(tmp_path / "table.csv")).first().asDict() == {
            "a": 1,
            "A.2": 2,
            "a.1": 3,
        }

    @pytest.mark.parametrize(
        ("content", "problem"),
        [
            ("a,b\n1,2,\n", "3 fields instead of 2: 1,2,"),
            ('a,b\n"1\n",2,3\n', "3 fields instead of 2"),
            ('a,b\n1,x"y"z\n', "misplaced quote"),
            ('a,b\n1,"2\n3,4\n', "never closed"),
            ("b,a\n1,2\n", "header"),
        ],
    )
    def test_malformed_file_is_rejected_with_reason(
        self, spark, tmp_path, content, problem
    ):
        (tmp_path / "bad.csv").write_text(content)
        (tmp_path / "good.csv").write_text("a,b\n1,2\n")
        with pytest.raises(InvalidRecordsError, match=problem):
            read_csv(spark, str(tmp_path))

    def test_error_includes_record_from_first_malformed_file(self, spark, tmp_path):
        contents = {
            "a.csv": "a,b\n,\n",
            "b 1.csv": "a,b\n9,9,9\n\n5,5,5\n5,5,5\n",
            "c.csv": 'a,b\n1,1,1\n1,x"y"z\n',
        }
        for name, content in contents.items():
            (tmp_path / name).write_text(content)
        with pytest.raises(
            InvalidRecordsError,
            match="/b%201.csv has a record with 3 fields instead of 2: 5,5,5$",
        ):
            read_csv(spark, str(tmp_path))

    @pytest.mark.parametrize(
        ("contents", "expected"),
        [
            (["a,b\n"], 0),
            (["a,b\n1,2\n1,2\n,\nNA\na,b", "", "\n\na,b\r\n3,4\r5,6\r\n", "a,b"], 7),
            (['a\n""\n\n \n\t\n\x00\x1f\n\xa0\n#\n'], 3),
            (['a,b\n"x\n\ny",1\n\n,\n2\n'], 3),
            (["a\n" + "1\n" * 200], 200),
        ],
    )
    def test_check_csv_record_count_matches_read_csv(
        self, spark, tmp_path, contents, expected
    ):
        for index, content in enumerate(contents):
            (tmp_path / f"{index}.csv").write_bytes(content.encode())
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", "100")
        record_numbers = sorted(
            row.record_no
            for row in read_csv(session, str(tmp_path), numbered=True).collect()
        )
        assert check_csv(
            session, str(tmp_path)
        ).count() == expected and record_numbers == list(range(1, expected + 1))

    def test_large_file_is_read_in_multiple_partitions(self, spark, tmp_path):
        (tmp_path / "table.csv").write_text("a,b\n" + '1,"x,y"\n' * 500)
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        df = read_csv(session, str(tmp_path / "table.csv"))
        assert df.count() == 500 and df.rdd.getNumPartitions() > 3

    def test_rows_and_lines_are_numbered_in_file_order(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text("n\n" + "".join(f"{n}\n" for n in range(30)))
        (tmp_path / "b.csv").write_text(
            "n\n" + "".join(f"{n}\n" for n in range(30, 900))
        )
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", "500")
        numbered_df = with_row_ids(read_csv(session, str(tmp_path)), "row_id")
        assert collect_sorted_tuples(numbered_df) == [(n, n) for n in range(900)]
        lines = to_indexed_pandas(
            read_lines(session, str(tmp_path)), ["file_id", "line_no"]
        ).line_text
        assert (lines[1, 1], lines[1, 31], lines[2, 2], lines[2, 871]) == (
            "n",
            "29",
            "30",
            "899",
        )

    def test_row_ids_are_assigned_without_shuffle_or_sort(self, spark, tmp_path):
        (tmp_path / "table.csv").write_text("n\n1\n2\n")
        plan = get_physical_plan(with_row_ids(read_csv(spark, str(tmp_path)), "row_id"))
        assert "Sort" not in plan and plan.count("Exchange") == plan.count(
            "BroadcastExchange"
        )

    def test_row_ids_cover_duplicate_and_null_records_but_skip_blank_lines(
        self, spark, tmp_path
    ):
        contents = {
            "a": "id,shift\n7,x\n7,x\n\n,\n",
            "b": "id,shift\n",
            "c": '\nid,shift\n""\n \n7,x',
        }
        for name, content in contents.items():
            (tmp_path / name).write_text(content)
        numbered_df = with_row_ids(read_csv(spark, str(tmp_path)), "id", start=1)
        assert numbered_df.dtypes == [
            ("id", "bigint"),
            ("id.1", "bigint"),
            ("shift", "string"),
        ]
        assert collect_sorted_tuples(numbered_df) == [
            (1, 7, "x"),
            (2, 7, "x"),
            (3, None, None),
            (4, None, None),
            (5, 7, "x"),
        ]
        assert with_row_ids(read_csv(spark, str(tmp_path / "b")), "id").count() == 0

    def test_row_ids_are_consecutive_across_many_file_blocks(
        self, spark, tmp_path, as_if_large
    ):
        (tmp_path / "table.csv").write_text(
            "n\n" + "".join(f"{n}\n" for n in range(900))
        )
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", "200")
        filtered_df = read_csv(session, str(tmp_path)).where("n % 3 = 0")
        assert collect_sorted_tuples(with_row_ids(filtered_df, "row_id")) == [
            (n, 3 * n) for n in range(300)
        ]

    def test_row_ids_are_unique_when_file_is_scanned_twice(self, spark, tmp_path):
        (tmp_path / "table.csv").write_text("n\n5\n6\n")
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", "100")
        duplicated_df = session.read.csv(
            [str(tmp_path / "table.csv")] * 2, "n int", header=True
        )
        assert collect_sorted_tuples(with_row_ids(duplicated_df, "row_id")) == [
            (0, 5),
            (1, 6),
            (2, 5),
            (3, 6),
        ]


class TestStorage:
    def test_staging_paths_are_unique_and_under_shared_dir(self, spark, tmp_path):
        assert storage.new_staging_path(spark, "job").startswith(
            storage.get_shared_dir(spark)
        )
        assert storage.new_staging_path(spark, "job") != storage.new_staging_path(
            spark, "job"
        )
        assert storage.is_same_path(spark, str(tmp_path), f"file:{tmp_path}/inner/..")

    def test_cluster_without_shared_dir_raises(self):
        cluster_session = SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )
        with pytest.raises(HeartwoodError, match="spark.checkpoint.dir"):
            storage.get_shared_dir(cluster_session)

    def test_overwrites_only_table_directories(self, spark, tmp_path):
        write_csv(spark.range(3), str(tmp_path / "table"))
        assert collect_sorted_tuples(
            write_table(spark.range(1), str(tmp_path / "table"))
        ) == [(0,)]
        with pytest.raises(HeartwoodError, match="left alone"):
            write_table(spark.range(1), str(tmp_path))
        assert (tmp_path / "table").exists()

    def test_unrelated_file_among_part_files_prevents_overwrite(self, spark, tmp_path):
        for name in [*(f"part-{index:05d}" for index in range(200)), "thesis.txt"]:
            (tmp_path / name).touch()
        with pytest.raises(HeartwoodError, match="thesis.txt"):
            write_table(spark.range(1), str(tmp_path))

    def test_missing_and_truncated_files_raise_descriptive_errors(
        self, spark, tmp_path
    ):
        (tmp_path / "cut.json").write_text('{"a": ')
        with pytest.raises(MissingArtifactError, match="incomplete"):
            storage.read_json(spark, str(tmp_path / "cut.json"), "the state")
        with pytest.raises(MissingArtifactError, match="the table patients"):
            read_table(spark, str(tmp_path), "patients")


class TestSyntheticPatients:
    def test_features_are_sampled_independently_from_expected_distributions(
        self, spark
    ):
        num_rows = 100_000
        cohort = to_indexed_pandas(
            generate_synthetic_patients(spark.range(num_rows), "id"), "row_id"
        )
        five_std_errors = 5 / math.sqrt(num_rows)
        assert (
            cohort.age.min(),
            cohort.age.max(),
            cohort.height.min(),
            cohort.weight.min(),
        ) == (25, 80, 145, 40)
        assert cohort.age.mean() == pytest.approx(52.5, abs=16.2 * five_std_errors)
        assert cohort.height.quantile([0.1587, 0.5, 0.8413]).tolist() == pytest.approx(
            [158, 168, 178], abs=0.25
        )
        assert cohort.weight.quantile([0.1587, 0.5, 0.8413]).tolist() == pytest.approx(
            [58, 72, 86], abs=0.35
        )
        for name, probabilities in CATEGORY_PROBABILITIES.items():
            assert cohort[name].value_counts(normalize=True).to_dict() == pytest.approx(
                probabilities, abs=five_std_errors / 2
            )
        correlations = cohort.drop(columns="heart_disease").rank().corr().to_numpy()
        assert np.abs(correlations - np.eye(len(correlations))).max() < five_std_errors

    def test_logistic_fit_recovers_formula_weights_attenuated_by_noise(self, spark):
        fit = fit_logistic(
            generate_synthetic_patients(spark.range(100_000), "id"),
            formula_terms(),
            "heart_disease",
        )
        weights = {"intercept": -1.2, "cholesterol_High": 0.7, "gym_Yes": -0.2}
        attenuated_weights = {term: weight * 0.93 for term, weight in weights.items()}
        assert {
            term: fit.coefficients[term] for term in attenuated_weights
        } == pytest.approx(attenuated_weights, abs=0.08)

    def test_row_depends_only_on_id_and_seed(self, spark):
        subset_df, full_df = (
            generate_synthetic_patients(ids_df, "id")
            for ids_df in (spark.range(40, 50), spark.range(99).repartition(7))
        )
        assert (
            collect_sorted_tuples(subset_df)
            == collect_sorted_tuples(full_df)[40:50]
            != collect_sorted_tuples(
                generate_synthetic_patients(spark.range(40, 50), "id", seed=1)
            )
        )
        assert "Exchange" not in get_physical_plan(subset_df)

    def test_generate_cohort_overwrites_csv_and_reports_class_counts(
        self, spark, tiny_dir, awkward_dir, tmp_path: Path
    ):
        generate_cohort(spark, tiny_dir, str(tmp_path))
        cohort_df = generate_cohort(spark, awkward_dir, str(tmp_path))
        assert sorted(
            tuple(record.values())
            for record in read_csv_records(tmp_path / "cohort.csv")
        ) == sorted(tuple(map(str, row)) for row in cohort_df.collect())
        summary = read_summary(tmp_path)
        assert (
            summary["rows"],
            summary["columns"],
            sum(summary["classes"].values()),
        ) == (4, 14, 4)
