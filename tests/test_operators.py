"""Test the generic operators against pandas, NumPy and brute-force reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    lit,
    negative,
    rand,
    spark_partition_id,
)

from heartwood.errors import MissingArtifactError, MissingColumnsError, UntrainableError
from heartwood.operators import metrics, ordered, roc, tables
from heartwood.operators.correlation import correlations
from heartwood.operators.distributions import density_curve, compute_extents, histogram
from heartwood.operators.encoding import LabelEncoder, with_class_codes
from heartwood.operators.flags import FlagEncoder, deduplicate_names
from heartwood.operators.frequencies import value_counts
from heartwood.operators.imputation import Imputer
from heartwood.operators.joins import join_on_key, lookup_join
from heartwood.operators.profiling import table_shape
from heartwood.operators.scaling import Scaler
from heartwood.operators.splitting import (
    StratifiedSplit,
    allocate_class_quotas,
    class_sizes,
)
from heartwood.operators.tables import literal_table
from tests.helpers import (
    assert_tables_equal,
    to_indexed_pandas,
    pairwise_roc_auc,
    get_physical_plan,
    collect_sorted_tuples,
)


def make_indexed_df(spark, values, value_type: str):
    return literal_table(spark, enumerate(values), f"id bigint, value {value_type}")


class TestTables:
    def test_selects_columns_by_type_and_aligns_order(self, spark):
        df = literal_table(
            spark,
            [(1, "a", 2.0, True)],
            "id bigint, `a.b` string, x double, flag boolean",
        )
        assert tables.numeric_columns(df, without=["id"]) == ["x"]
        assert collect_sorted_tuples(tables.align_columns(df, ["x", "a.b"])) == [
            (2.0, "a")
        ]
        features_df, target_df = tables.split_features_and_target(df, "id", "x")
        assert (features_df.columns, target_df.columns) == (
            ["id", "a.b", "flag"],
            ["id", "x"],
        )
        assert collect_sorted_tuples(table_shape(df)) == [(1, 4)]
        with pytest.raises(MissingColumnsError, match="y, z"):
            tables.align_columns(df, ["y", "x", "z"])

    def test_detect_target_uses_known_name_or_first_column(self):
        assert tables.detect_target(["age", " LABEL\xa0", "target"]) == " LABEL\xa0"
        assert tables.detect_target(["age", "targets"]) == "age"

    def test_preview_and_top_per_group_limit_before_shuffle(self, spark):
        df = spark.range(99, -1, -1, 4).withColumn("group", col("id") % 2)
        top_df = tables.top_per_group(df, ["group"], [desc("id")], 2, "place")
        assert [row.id for row in tables.preview(df, "id").collect()] == [0, 1, 2, 3, 4]
        assert collect_sorted_tuples(top_df) == [
            (96, 0, 2),
            (97, 1, 2),
            (98, 0, 1),
            (99, 1, 1),
        ]
        assert "Partial" in get_physical_plan(top_df)


class TestJoins:
    def test_join_on_key_performs_full_outer_join(self, spark):
        left_df = make_indexed_df(spark, "ab", "string")
        right_df = literal_table(spark, [(1, 5), (2, 6)], "id bigint, n int")
        assert collect_sorted_tuples(join_on_key(left_df, right_df, "id")) == [
            (0, "a", None),
            (1, "b", 5),
            (2, None, 6),
        ]

    def test_large_lookup_distributes_skewed_key_and_matches_left_join(
        self, spark, as_if_large
    ):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.enabled", "false")
        df = session.range(3000).selectExpr(
            "id", "CASE WHEN id % 3 > 0 THEN 7 WHEN id % 50 > 0 THEN id END AS key"
        )
        lookup_df = session.range(1, 2000, 2).selectExpr(
            "int(id) AS key", "if(id = 9, NULL, -id) AS entry"
        )
        joined_df = lookup_join(df, lookup_df, ["key"])
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 500
        )
        assert_tables_equal(joined_df, df.join(lookup_df, "key", "left"))


class TestRunningTotals:
    def test_sliced_totals_match_single_window(self, spark, as_if_large):
        rng = random.Random(1)
        words = [
            None,
            *dict.fromkeys(
                "".join(rng.choices('aB é🌿"\\\n', k=4)) for _ in range(900)
            ),
        ]
        rows = [
            (rng.choice([None, 1, 1, 2, 100 + i]), word, rng.randrange(5))
            for i, word in enumerate(words)
        ]
        df = literal_table(spark, rows, "group bigint, word string, n bigint")
        sliced_df = ordered.running_totals(df, ["group"], ["word"], ["n"])
        single_window_df = ordered.running_totals(
            df, ["group"], ["word"], ["n"], at_most=0
        )
        assert "_slice" in get_physical_plan(sliced_df)
        assert "_slice" not in get_physical_plan(single_window_df)
        assert_tables_equal(sliced_df, single_window_df)

    def test_finds_median_rows_across_slice_boundaries(self, spark, as_if_large):
        df = spark.range(1, 31).selectExpr(
            "id AS size", "explode(sequence(1, id)) AS place", "1L AS n"
        )
        expected = {
            (size, rank, 1)
            for size in range(1, 31)
            for rank in ((size + 1) // 2, size // 2 + 1)
        }
        assert sorted(
            collect_sorted_tuples(ordered.median_rows(df, ["size"], ["place"], "n"))
        ) == sorted(expected)

    def test_ranks_long_strings_with_only_prefixes_in_plan(self, spark, as_if_large):
        df = spark.range(50).selectExpr(
            "id", "concat(id + 100, repeat(chr(120 + id % 1), 1000)) AS text"
        )
        ranked_df = ordered.with_rank(df, [], ["text"], "place")
        assert "x" * 100 in get_physical_plan(
            ranked_df
        ) and "x" * 300 not in get_physical_plan(ranked_df)
        assert ranked_df.where("place != id").isEmpty()

    def test_large_group_avoids_single_partition_with_default_thresholds(self, spark):
        ranked_df = ordered.with_rank(
            spark.range(300_000), [], [negative("id")], "place"
        )
        assert (
            "SinglePartition"
            not in get_physical_plan(ranked_df).split("BroadcastExchange")[0]
        )
        assert ranked_df.where("place + id != 299999").isEmpty()


class TestImputer:
    def test_saved_fill_values_apply_to_new_data(self, spark, tmp_path):
        schema = "x double, word string, no_number double, no_word string"
        values = zip([1.0, 2.0, 3.0, 4.0, math.inf], ["b", "b", "a", "a", None])
        train_df = literal_table(
            spark, [(*pair, None, None) for pair in values], schema
        )
        Imputer.fit(train_df, ["x", "no_number"], ["word", "no_word"]).save(
            spark, str(tmp_path / "fills.json")
        )
        new_df = literal_table(spark, [(math.nan, None, None, None)], schema)
        assert collect_sorted_tuples(
            Imputer.load(spark, str(tmp_path / "fills.json")).transform(new_df)
        ) == [(2.5, "a", None, None)]


class TestScaler:
    def test_uses_population_stddev_and_handles_constant_and_missing_values(
        self, spark
    ):
        rows = [(x, 0.1, None) for x in (1.0, 2.0, 3.0, 4.0, math.nan)]
        df = literal_table(spark, rows, "x double, c double, e double")
        scaler = Scaler.fit(df, df.columns)
        assert scaler.means == {"x": 2.5, "c": 0.1, "e": None}
        assert scaler.scales == {
            "x": pytest.approx(np.std([1, 2, 3, 4])),
            "c": 1.0,
            "e": None,
        }
        assert collect_sorted_tuples(scaler.transform(df))[0] == (None, 0.0, None)


class TestLabelEncoder:
    @pytest.mark.parametrize("n_words", [3, 200])
    def test_codes_follow_sort_order_and_round_trip(self, spark, tmp_path, n_words):
        labels = ["", "Ｙ", "🌿", *(f"word {i}" for i in range(n_words))]
        df = make_indexed_df(spark, labels, "string")
        LabelEncoder.fit(df, ["value"]).save(str(tmp_path))
        encoder = LabelEncoder.load(spark, str(tmp_path))
        assert collect_sorted_tuples(encoder.encode(df)) == [
            (i, sorted(labels).index(label)) for i, label in enumerate(labels)
        ]
        assert collect_sorted_tuples(
            encoder.decode(encoder.encode(df))
        ) == collect_sorted_tuples(df)

    def test_unseen_label_is_null_or_raises_in_strict_mode(self, spark):
        encoder = LabelEncoder.of_words(spark, {"value": ["Yes", "No"]})
        df = make_indexed_df(spark, ["Yes", "?"], "string")
        assert collect_sorted_tuples(encoder.encode(df)) == [(0, 1), (1, None)]
        with pytest.raises(PySparkException, match="unseen"):
            encoder.encode(df, strict=True).collect()
        with pytest.raises(MissingArtifactError, match="other"):
            encoder.codes_of({"other": ["Yes"]})

    def test_null_target_is_encoded_as_minus_one(self, spark):
        df = make_indexed_df(spark, ["b", None, "a"], "string")
        encoded_df = with_class_codes(df, "value", class_sizes(df, "value"), "code")
        assert [code for *_, code in collect_sorted_tuples(encoded_df)] == [1, -1, 0]


class TestFlags:
    TABLE = pd.DataFrame(
        {
            "id": range(4),
            "c.d": ["Low", "High", None, "`Medium"],
            "x": [1.5, 2, 3, 4],
            "one": "a",
            "e": list("yxxy"),
        }
    )

    def test_wide_output_matches_pandas_get_dummies(self, spark):
        df = spark.createDataFrame(self.TABLE)
        encoded_df = FlagEncoder.fit(df, tables.string_columns(df)).transform(df, "id")
        pd.testing.assert_frame_equal(
            to_indexed_pandas(encoded_df, "id"),
            pd.get_dummies(self.TABLE, drop_first=True).set_index("id"),
        )

    def test_high_cardinality_input_produces_one_column_per_flag(self, spark):
        df = spark.range(1002, numPartitions=1).selectExpr(
            "id", "format_string('%04d', id) AS ward"
        )
        encoded = to_indexed_pandas(
            FlagEncoder.fit(df, ["ward"]).transform(df, "id"), "id"
        )
        assert list(encoded.columns) == [f"ward_{i:04d}" for i in range(1, 1002)]
        assert np.array_equal(encoded, np.eye(1002, 1001, -1))

    def test_as_array_returns_active_flag_indices(self, spark):
        df = spark.createDataFrame(self.TABLE)
        encoded_df = FlagEncoder.fit(df, tables.string_columns(df)).transform(
            df, "id", as_array=True
        )
        assert collect_sorted_tuples(encoded_df) == [
            (0, 1.5, [1, 3]),
            (1, 2.0, []),
            (2, 3.0, []),
            (3, 4.0, [2, 3]),
        ]

    def test_deduplicate_names_resolves_case_insensitive_collisions(self):
        assert deduplicate_names(["a", "A", "a", "a#2", "", ""]) == [
            "a",
            "A#2",
            "a#3",
            "a#2#2",
            "",
            "#2",
        ]


class TestSplit:
    @staticmethod
    def sides(df, **options) -> list[tuple]:
        return collect_sorted_tuples(
            StratifiedSplit.fit(df, "id", "value", **options).transform(df)
        )

    def test_split_is_exact_and_independent_of_partitioning(self, spark):
        df = make_indexed_df(spark, [0] * 537 + [1] * 463 + [None], "int")
        assignments = self.sides(df)
        expected = {
            (0, "train"): 430,
            (1, "train"): 370,
            (0, "test"): 107,
            (1, "test"): 93,
            (None, None): 1,
        }
        assert Counter(row[1:] for row in assignments) == expected
        assert self.sides(df.orderBy(desc("id")).repartition(5)) == assignments
        assert self.sides(df, seed=7) != assignments

    def test_large_class_split_is_exact_and_unbiased_by_id_order(self, spark):
        df = spark.range(100_003).selectExpr("id", "string(least(id % 10, 2)) AS value")
        test_df = (
            StratifiedSplit.fit(df, "id", "value", test_size=0.35)
            .transform(df)
            .where("split = 'test'")
        )
        count, mean_id = test_df.agg(F.count("*"), avg("id")).first()
        assert count == math.ceil(0.35 * 100_003)
        assert mean_id == pytest.approx(50_000, abs=600)

    @pytest.mark.parametrize("labels", [[0] * 20 + [1], [0, 0, 1, 1, 2, 2]])
    def test_rejects_classes_that_cannot_appear_in_both_splits(self, spark, labels):
        with pytest.raises(UntrainableError):
            self.sides(make_indexed_df(spark, labels, "int"))

    def test_quotas_do_not_overflow_for_trillions_of_rows(self, spark):
        sizes_df = literal_table(
            spark, enumerate([10**12 + 1] * 3), "code int, n bigint"
        )
        quotas_df = allocate_class_quotas(
            sizes_df, [], "code", lit(3 * 10**12 + 3), lit(24 * 10**11 + 2)
        )
        assert [
            quota - 8 * 10**11 for *_, quota in collect_sorted_tuples(quotas_df)
        ] == [1, 1, 0]


class TestDistributions:
    @pytest.mark.parametrize(
        "values",
        [[step / 10 for step in range(3, 204)], [7.0] * 3, [0.1, 0.7, 0.4, 0.13]],
    )
    def test_histogram_matches_numpy(self, spark, values):
        counts_df = value_counts(
            make_indexed_df(spark, [*values, None, math.nan], "double"), ["value"]
        )
        bins = to_indexed_pandas(
            histogram(counts_df, compute_extents(counts_df)), "bin_no"
        )
        expected, edges = np.histogram(values, 20)
        assert bins.n.tolist() == expected.tolist()
        assert [*bins.lower_edge, bins.upper_edge.iloc[-1]] == edges.tolist()

    @pytest.mark.parametrize(("pooled", "tolerance"), [(False, 1e-9), (True, 0.002)])
    def test_density_matches_exact_kde_with_outliers(self, spark, pooled, tolerance):
        values = np.append(
            np.random.default_rng(0).normal(25, 0.5, 5000), [1.6, 1200.0]
        )
        counts_df = value_counts(
            make_indexed_df(spark, values.tolist(), "double"), ["value"]
        )
        curve = to_indexed_pandas(
            density_curve(counts_df, compute_extents(counts_df), pooled=pooled),
            "point_no",
        )
        grid = np.linspace(1.6, 1200.0, 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        expected = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * math.sqrt(math.tau))
        np.testing.assert_allclose(curve.x, grid)
        np.testing.assert_allclose(
            curve.density, expected, rtol=0, atol=tolerance * expected.max()
        )


class TestCorrelation:
    def test_is_robust_to_partitioning_missing_values_and_large_offsets(self, spark):
        rng = np.random.default_rng(3)
        pdf = pd.DataFrame(
            rng.normal(size=(25_000, 4)) @ rng.normal(size=(4, 4)), columns=list("abcd")
        )
        pdf = pdf.mask(rng.random(pdf.shape) < 0.2).round(3)
        pdf["constant_beside_a"] = np.where(
            pdf.a.isna(), 1e12 * rng.random(len(pdf)), 0.1
        )
        pdf["far_off"] = np.where(pdf.b.isna(), 1e15, pdf.c * 8)
        df = spark.createDataFrame(pdf)
        expected = pdf.corr()
        expected.loc["a", "constant_beside_a"] = expected.loc[
            "constant_beside_a", "a"
        ] = math.nan
        for repartitioned_df in (df.repartition(1), df.repartition(7)):
            actual = to_indexed_pandas(
                correlations(repartitioned_df, df.columns), ["column_a", "column_b"]
            ).r.unstack()
            np.testing.assert_allclose(
                actual.loc[expected.index, expected.columns], expected, atol=1e-9
            )


class TestMetrics:
    def test_report_text(self, spark):
        confusion_counts = [(0, 0, 73), (0, 1, 34), (1, 0, 54), (1, 1, 39)]
        metrics_df = metrics.per_class_metrics(
            literal_table(
                spark, confusion_counts, "actual bigint, predicted bigint, n bigint"
            )
        )
        assert [
            text
            for _, text, _ in collect_sorted_tuples(metrics.report_lines(metrics_df))
        ] == [
            "              precision    recall  f1-score   support",
            "",
            "           0     0.5748    0.6822    0.6239       107",
            "           1     0.5342    0.4194    0.4699        93",
            "",
            "    accuracy                         0.5600       200",
            "   macro avg     0.5545    0.5508    0.5469       200",
            "weighted avg     0.5559    0.5600    0.5523       200",
        ]


class TestRoc:
    def test_auc_matches_trapezoidal_rule_with_and_without_intermediate_points(
        self, spark
    ):
        rng = random.Random(5)
        rows = [
            (label, round(rng.random() + label / 4, 2))
            for label in rng.choices([0, 1], k=300)
        ]
        counts_df = roc.score_counts(
            literal_table(spark, rows, "actual int, score double")
        )
        full, reduced = (
            to_indexed_pandas(
                roc.roc_curve(counts_df, drop_intermediate=drop), "point_no"
            )
            for drop in (False, True)
        )
        assert len(reduced) < len(full) == len({score for _, score in rows}) + 1
        trapezoidal_aucs = [
            np.trapezoid(curve.tpr, curve.fpr) for curve in (full, reduced)
        ]
        aucs = [roc.area_under_curve(counts_df).first().auc, *trapezoidal_aucs]
        assert aucs == pytest.approx([pairwise_roc_auc(*zip(*rows))] * 3)

    def test_approx_auc_is_within_error_bound_across_score_distributions(self, spark):
        clustered = "0.5 + (u + actual / 9) * 1e-13"
        inverted = "rint(u * 3 - actual)"
        score_exprs = [
            "u + actual / 3",
            clustered,
            "0.25",
            inverted,
            "pow(u, 99 - 90 * actual)",
        ]
        scores_df = (
            spark.range(400_000, numPartitions=16)
            .selectExpr(
                "if(id < 300, 5 + id div 7, id % 5) AS run",
                "int(xxhash64(id) % 3 = 0) AS actual",
            )
            .withColumn("u", rand(1))
            .selectExpr(
                "run", "actual", f"array({', '.join(score_exprs)})[run % 5] AS score"
            )
        )
        exact = to_indexed_pandas(
            roc.area_under_curve(roc.score_counts(scores_df, ["run"]), ["run"]), "run"
        ).dropna()
        estimated = to_indexed_pandas(roc.approx_auc(scores_df, ["run"]), "run")
        pd.testing.assert_frame_equal(
            estimated.drop(columns="auc_estimate"), exact.drop(columns="auc")
        )
        assert (estimated.auc_estimate - exact.auc).abs().max() <= 0.003
