"""Exploratory analysis of the patient table: missing values, class balance, levels, correlations and distributions."""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    try_divide,
    when,
)

from heartwood.concurrency import run_concurrently
from heartwood.errors import MissingArtifactError
from heartwood.functions.columns import map_lookup
from heartwood.functions.numeric import finite
from heartwood.models.folder import ENCODINGS
from heartwood.operators.correlation import correlations
from heartwood.operators.distributions import (
    Extent,
    density_curve,
    compute_extents,
    histogram,
)
from heartwood.operators.encoding import LabelEncoder
from heartwood.operators.frequencies import medians, value_counts
from heartwood.operators.imputation import Imputer
from heartwood.operators.profiling import (
    class_proportions,
    missing_value_counts,
    level_counts,
)
from heartwood.operators.tables import numeric_columns, require_columns
from heartwood.plans.preparation import read_patients
from heartwood.screening.columns import (
    CATEGORIES,
    LABEL,
    MARKER_LEVELS,
    MEASUREMENTS,
    RAW_FEATURES,
    ROW_ID,
)
from heartwood.screening.patients import PatientCleaner, filter_labelled, with_bmi
from heartwood.sources.tables import OutputFolder, read_table
from heartwood.storage import materialize

log = logging.getLogger(__name__)

CHARTED_NUMERIC_COLUMNS = ("age", "bmi")
CHARTED_MARKERS = ("cholesterol", "glucose")
BINS = 20
MIN_VISIBLE_VALUE = 1e-9


def impute_measurements(patients: DataFrame) -> DataFrame:
    """Impute age, height and weight, and derive ``bmi``. Categorical columns are not read."""
    return with_bmi(Imputer.fit(patients, MEASUREMENTS).transform(patients))


def charted_value_counts(imputed_df: DataFrame) -> tuple[DataFrame, dict[str, Extent]]:
    """Return the value counts and extents of age and BMI."""
    values = materialize(value_counts(imputed_df, CHARTED_NUMERIC_COLUMNS))
    return values, compute_extents(values)


def _scaled_density_curves(values: DataFrame, extents: dict[str, Extent]) -> DataFrame:
    """Compute density curves scaled to match the histograms (patients per bin)."""
    areas = {
        feature: extent.n * (extent.highest - extent.lowest) / BINS
        for feature, extent in extents.items()
    }
    curve = col("density") * map_lookup(col("feature"), areas, "string", "double")
    thresholded = when(curve < MIN_VISIBLE_VALUE, 0.0).otherwise(curve)
    return density_curve(values, extents).select(
        "feature", "point_no", "x", thresholded.alias("curve")
    )


def _count_marker_levels(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return level_counts(rows, CHARTED_MARKERS, MARKER_LEVELS, weight).toDF(
        "marker", "marker_level", "level_no", "n"
    )


def _all_correlations(processed_df: DataFrame) -> DataFrame:
    return correlations(processed_df, numeric_columns(processed_df, without=[ROW_ID]))


def _columns_from_value_counts(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rebuild the named integer columns from string-typed value counts, keeping ``n`` as the row weight."""
    columns = (
        when(col("feature") == name, col("text")).cast("bigint").alias(name)
        for name in names
    )
    return counts.filter(col("feature").isin(*names)).select(*columns, "n")


def _decode_markers(markers_df: DataFrame, encodings_dir: str) -> DataFrame:
    try:
        return LabelEncoder.load(markers_df.sparkSession, encodings_dir).decode(
            markers_df
        )
    except MissingArtifactError:
        log.warning(
            "No encodings at %s, so the markers are counted as they are.", encodings_dir
        )
        return markers_df


def write_charts(
    processed_df: DataFrame, encodings_dir: str, out: OutputFolder
) -> DataFrame:
    """Write one table per chart of the cleaned data and return their union as ``(chart, series, item, amount)``.

    The input is scanned twice: once for the correlations and once for the value counts used by all other charts.
    """

    def write_chart(
        chart: str,
        build_df: Callable[[], DataFrame],
        series: str,
        item: str,
        amount: str,
    ) -> DataFrame:
        return out.write(chart, build_df()).selectExpr(
            f"'{chart}' AS chart",
            f"{series} AS series",
            f"string({item}) AS item",
            f"double({amount}) AS amount",
        )

    def write_frequency_charts() -> list[DataFrame]:
        values = materialize(
            value_counts(
                processed_df, CHARTED_NUMERIC_COLUMNS, [LABEL, *CHARTED_MARKERS]
            )
        )
        extents, markers_df = run_concurrently(
            out.spark,
            lambda: compute_extents(values),
            lambda: _decode_markers(
                _columns_from_value_counts(values, CHARTED_MARKERS), encodings_dir
            ),
        )
        charts = [
            (
                "classes",
                lambda: class_proportions(
                    _columns_from_value_counts(values, [LABEL]), LABEL, "n"
                ),
                f"'{LABEL}'",
                LABEL,
                "n",
            ),
            (
                "histogram",
                lambda: histogram(values, extents, BINS),
                "feature",
                "bin_no",
                "n",
            ),
            (
                "density",
                lambda: _scaled_density_curves(values, extents),
                "feature",
                "point_no",
                "curve",
            ),
            (
                "levels",
                lambda: _count_marker_levels(markers_df, weight="n"),
                "marker",
                "marker_level",
                "n",
            ),
        ]
        return run_concurrently(
            out.spark, *(partial(write_chart, *chart) for chart in charts)
        )

    write_correlations = partial(
        write_chart,
        "correlation",
        lambda: _all_correlations(processed_df),
        "column_a",
        "column_b",
        "r",
    )
    frequency_dfs, correlation_df = run_concurrently(
        out.spark, write_frequency_charts, write_correlations
    )
    return reduce(DataFrame.union, frequency_dfs, correlation_df)


def explore_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the patient table and write the data for all exploration charts."""
    out = OutputFolder.of(spark, out_dir, "explore_cohort")
    patients = read_patients(spark, data_dir)
    encodings_dir = out.path(ENCODINGS)
    cleaner = PatientCleaner.fit(patients)
    processed_df, _ = run_concurrently(
        spark,
        lambda: cleaner.transform(patients),
        lambda: cleaner.encoder.save(encodings_dir),
    )
    return write_charts(processed_df, encodings_dir, out)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the raw patient table, per column and in total."""
    counts = missing_value_counts(
        read_patients(spark, data_dir), [*RAW_FEATURES, LABEL]
    )
    totals = counts.rollup("column_name").agg(
        *(F.sum(name).alias(name) for name in ("cells", "nulls", "non_finite"))
    )
    missing_rate = expr("try_divide(nulls + non_finite, cells)")
    return totals.fillna({"column_name": "total"}).withColumn("gap_share", missing_rate)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per label to show the class balance and any invalid labels."""
    return class_proportions(read_patients(spark, data_dir), LABEL)


def marker_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Low, Medium and High levels of cholesterol and glucose after imputing missing values."""
    patients = read_patients(spark, data_dir)
    return _count_marker_levels(
        Imputer.fit(patients, texts=CHARTED_MARKERS).transform(patients)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations across all cleaned features and the label."""
    patients = read_patients(spark, data_dir)
    return _all_correlations(PatientCleaner.fit(patients).transform(patients))


def age_bmi_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of age and BMI for the cleaned patient data."""
    return histogram(
        *charted_value_counts(impute_measurements(read_patients(spark, data_dir))), BINS
    )


def age_bmi_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact density curves of age and BMI, scaled to overlay their histograms."""
    return _scaled_density_curves(
        *charted_value_counts(impute_measurements(read_patients(spark, data_dir)))
    )


def clinic_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw patient data by source clinic: row count, incomplete rows, disease rate and exact medians."""
    patients = read_table(spark, data_dir, "patients")
    require_columns(patients, ["clinic_id", *RAW_FEATURES, LABEL], "The patient table")
    missing_flags = [
        isnull(finite(col(name)) if name in MEASUREMENTS else name)
        for name in RAW_FEATURES
    ]
    valid_label = when(col(LABEL).isin(0, 1), col(LABEL))
    metrics = {
        "n": count("*"),
        "n_incomplete": count_if(greatest(*missing_flags)),
        "n_labelled": count(valid_label),
        "disease_rate": avg(valid_label),
    }
    metrics_df = patients.groupBy("clinic_id").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    medians_df = medians(
        materialize(value_counts(patients, MEASUREMENTS, by=["clinic_id"])),
        ["clinic_id"],
    )
    return (
        metrics_df.unionByName(medians_df, allowMissingColumns=True)
        .groupBy("clinic_id")
        .agg(
            *(F.max(name).alias(name) for name in metrics),
            *(
                expr(f"max(median) FILTER (WHERE feature = '{name}') AS median_{name}")
                for name in MEASUREMENTS
            ),
        )
    )


def disease_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disease rate for each raw categorical value and its lift over all labelled patients."""
    patients = filter_labelled(read_patients(spark, data_dir))
    unpivoted_df = patients.unpivot(
        [LABEL], list(CATEGORIES), "feature", "category_value"
    )
    return (
        unpivoted_df.groupBy("feature", "category_value")
        .agg(count("*").alias("n"), F.sum(LABEL).alias("positives"))
        .withColumn("disease_rate", expr("positives / n"))
        .withColumn(
            "lift", try_divide("disease_rate", patients.agg(avg(LABEL)).scalar())
        )
    )


JOBS = (
    explore_cohort,
    missing_counts,
    class_distribution,
    marker_level_counts,
    correlation_matrix,
    age_bmi_histograms,
    age_bmi_density,
    clinic_cohort_summary,
    disease_rate_by_level,
)
