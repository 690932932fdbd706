"""Export the prepared patient tables for tools that only read CSV files and match rows by position."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from heartwood.concurrency import run_concurrently
from heartwood.operators.splitting import SPLIT, TEST, TRAIN
from heartwood.plans.preparation import read_patients, write_processed, write_split
from heartwood.screening.columns import LABEL, MODEL_FEATURES, ROW_ID
from heartwood.screening.patients import plan_split
from heartwood.sources.csv_files import RECORD_NO, read_csv, with_row_ids, write_csv
from heartwood.sources.tables import OutputFolder
from heartwood.storage import materialize

_UNSPLIT_TABLES = ("processed", "X_features", "y_target")


def _build_csv_tables(
    processed_df: DataFrame, scaled_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the tables by name, sorted by id with the id dropped. Tables whose rows must align share one sort."""
    sorted_df, sorted_splits_df = run_concurrently(
        processed_df.sparkSession,
        *(partial(materialize, df.orderBy(ROW_ID)) for df in (processed_df, scaled_df)),
    )
    tables = dict(
        zip(
            _UNSPLIT_TABLES,
            (
                sorted_df.drop(ROW_ID),
                sorted_df.select(*MODEL_FEATURES),
                sorted_df.select(LABEL),
            ),
        )
    )
    for split_name in (TRAIN, TEST):
        df = sorted_splits_df.filter(col(SPLIT) == split_name)
        tables |= {
            f"X_{split_name}": df.select(*MODEL_FEATURES),
            f"y_{split_name}": df.select(LABEL),
        }
    return {name: df.withColumnRenamed("bmi", "BMI") for name, df in tables.items()}


def export_prepared_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Write the processed, feature, label, training and test tables as row-aligned CSV files without ids.

    The fitted encodings and scaler are saved in ``prepared``. Return the union of the first three tables, read from CSV.
    """
    out = OutputFolder.of(spark, out_dir, "export_prepared_csv")
    prepared_out = out.subfolder("prepared")
    processed_df = write_processed(read_patients(spark, data_dir), prepared_out)
    split = plan_split(processed_df, test_size, seed)
    tables = _build_csv_tables(
        processed_df, write_split(processed_df, split, prepared_out)
    )
    run_concurrently(
        spark,
        *(
            partial(write_csv, df, out.path(f"{name}.csv"))
            for name, df in tables.items()
        ),
    )

    split_sizes = {TRAIN: split.n_train, TEST: split.n_test}
    n_rows = processed_df.count()
    out.report(
        **{
            name: [split_sizes.get(name[2:], n_rows), len(df.columns)]
            for name, df in tables.items()
        }
    )

    def read_exported_table(name: str) -> DataFrame:
        df = read_csv(
            spark, out.path(f"{name}.csv"), tables[name].schema
        ).withColumnRenamed("BMI", "bmi")
        return with_row_ids(df, RECORD_NO, start=1).withColumn("table_name", lit(name))

    exported_dfs = run_concurrently(
        spark, *(partial(read_exported_table, name) for name in _UNSPLIT_TABLES)
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), exported_dfs
    )
    return combined_df.select("table_name", RECORD_NO, *MODEL_FEATURES, LABEL)


JOBS = (export_prepared_csv,)
