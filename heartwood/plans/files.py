"""Jobs that read CSV files directly rather than a directory of tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from heartwood.concurrency import run_concurrently
from heartwood.errors import LengthMismatchError
from heartwood.functions.columns import column
from heartwood.functions.csv_fields import column_names
from heartwood.models.settings import TrainingSettings
from heartwood.operators.tables import align_columns
from heartwood.plans.auto_training import auto_train
from heartwood.plans.ingestion import load_patient_lines
from heartwood.screening.columns import LABEL, ROW_ID
from heartwood.sources.csv_files import (
    RECORD_NO,
    check_csv,
    read_csv,
    read_lines,
    with_row_ids,
)
from heartwood.sources.tables import OutputFolder


def _read_with_row_id(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV table, reusing its ``row_id`` if it holds unique integers and adding a new id column otherwise."""
    df = read_csv(spark, path)
    if (ROW_ID, "bigint") in df.dtypes and df.agg(
        count_distinct(ROW_ID) == count("*")
    ).first()[0]:
        return df
    return with_row_ids(df, ROW_ID)


def import_csv(
    spark: SparkSession, path: str, out_dir: str | None = None, table: str = "patients"
) -> DataFrame:
    """Convert a CSV table to a Parquet input for the other jobs, with an inferred schema and row ids in file order."""
    out = OutputFolder.of(spark, out_dir, "import_csv")
    return out.write(f"{table}.parquet", _read_with_row_id(spark, path))


def ingest_csv_files(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a directory of patient files with varying headers, quarantining invalid files and lines."""
    out = OutputFolder.of(spark, out_dir, "ingest_csv_files")
    return load_patient_lines(
        out.write("patient_lines.parquet", read_lines(spark, path)), out
    )


def pair_csv_files(
    spark: SparkSession, features: str, labels: str, out_dir: str | None = None
) -> DataFrame:
    """Join a feature file and a label file by row position, for files that have no ids.

    The label is ``heart_disease`` if present, otherwise the label file's first column. Row counts must match.
    """
    paths = (features, labels)
    checked_csvs = run_concurrently(
        spark, *(partial(check_csv, spark, path) for path in paths)
    )
    n_feature_rows, n_label_rows = run_concurrently(
        spark, *(checked_csv.count for checked_csv in checked_csvs)
    )
    if n_feature_rows != n_label_rows:
        raise LengthMismatchError(n_feature_rows, n_label_rows)
    features_df, labels_df = run_concurrently(
        spark,
        *(
            partial(read_csv, spark, path, numbered=True, checked=checked_csv)
            for path, checked_csv in zip(paths, checked_csvs)
        ),
    )
    label_col = LABEL if LABEL in labels_df.columns else labels_df.columns[1]
    output_cols = column_names([*features_df.columns, label_col])
    joined_df = features_df.join(
        labels_df.select(RECORD_NO, column(label_col).alias(output_cols[-1])), RECORD_NO
    )
    return OutputFolder.of(spark, out_dir, "pair_csv_files").write(
        "paired", align_columns(joined_df, output_cols)
    )


def auto_train_csv(
    spark: SparkSession,
    path: str,
    out_dir: str | None = None,
    target: str | None = None,
    test_size: float = TrainingSettings.test_size,
    trees: int = TrainingSettings.trees,
    seed: int = TrainingSettings.random_state,
    depth: int = TrainingSettings.depth,
    leaf_rows: int = TrainingSettings.leaf_rows,
) -> DataFrame:
    """Train, evaluate and save a random forest on any CSV table."""
    settings = TrainingSettings(test_size, trees, seed, depth, leaf_rows)
    return auto_train(
        _read_with_row_id(spark, path), ROW_ID, out_dir, target, settings
    ).outcomes


JOBS = (import_csv, ingest_csv_files, pair_csv_files, auto_train_csv)
