"""Ingest patient files and audit which lines are loaded or rejected."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    when,
)

from heartwood.concurrency import run_concurrently
from heartwood.operators.joins import lookup_join
from heartwood.operators.ordered import running_totals
from heartwood.screening.columns import ROW_ID
from heartwood.screening.deliveries import (
    LINE_KEY,
    LINE_RANGE,
    REQUIRED_COLUMNS,
    parse_file_headers,
    missing_columns,
    parse_data_lines,
)
from heartwood.sources.tables import OutputFolder, read_table
from heartwood.storage import materialize


def _summarize_file_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return ``n_columns`` and ``missing_columns`` for every file, including files without a header."""
    files = lines.select("file_id").distinct().join(headers, "file_id", "left")
    header_names = col("names")
    summary_cols = {
        "n_columns": array_size(header_names),
        "missing_columns": missing_columns(header_names),
    }
    return files.withColumns(summary_cols).drop("names")


def _with_row_ids(checked: DataFrame) -> DataFrame:
    """Return valid lines with sequential ids: ``place`` within the range, offset by valid lines in earlier ranges."""
    valid_df = checked.filter(isnull("reason"))
    range_counts = materialize(valid_df.groupBy(*LINE_RANGE).agg(count("*").alias("n")))
    offsets = running_totals(range_counts, [], LINE_RANGE, ["n"]).selectExpr(
        *LINE_RANGE, "n_through - n AS before"
    )
    joined_df = lookup_join(valid_df, offsets, LINE_RANGE)
    return joined_df.selectExpr(
        f"before + place - 1 AS {ROW_ID}", *LINE_KEY, *REQUIRED_COLUMNS
    )


def validate_patient_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse data lines and add ``place``, a running count of valid lines per range. Only invalid lines keep raw text."""
    running_window = (
        Window.partitionBy(*LINE_RANGE)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_valid = isnull("reason")
    derived_cols = {
        "place": count_if(is_valid).over(running_window),
        "line_text": when(~is_valid, col("line_text")),
    }
    return parse_data_lines(lines, headers).withColumns(derived_cols)


def load_patient_lines(lines: DataFrame, out: OutputFolder) -> DataFrame:
    """Write the typed ``patients`` table, plus ``refused_files`` and ``rejected_lines`` with rejection reasons."""
    headers = parse_file_headers(lines)

    def write_lines() -> list[DataFrame]:
        checked = materialize(validate_patient_lines(lines, headers))
        rejected_lines = checked.filter(isnotnull("reason")).select(
            *LINE_KEY, "reason", "line_text"
        )
        return run_concurrently(
            out.spark,
            lambda: out.write("patients.parquet", _with_row_ids(checked)),
            lambda: out.write("rejected_lines", rejected_lines),
        )

    rejected_files = _summarize_file_headers(lines, headers).filter(
        "missing_columns != ''"
    )
    (patients, _), _ = run_concurrently(
        out.spark, write_lines, lambda: out.write("refused_files", rejected_files)
    )
    return patients


def ingest_patient_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load source CSV files into one typed table, assigning sequential ids to valid lines in file and line order."""
    lines = read_table(spark, data_dir, "patient_lines")
    return load_patient_lines(
        lines, OutputFolder.of(spark, out_dir, "ingest_patient_files")
    )


def patient_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's missing required columns and its loaded and rejected line counts."""
    lines = read_table(spark, data_dir, "patient_lines")
    headers = parse_file_headers(lines)
    counts = (
        parse_data_lines(lines, headers)
        .groupBy("file_id")
        .agg(
            count("*").alias("data_lines"),
            count_if(isnull("reason")).alias("loaded_lines"),
        )
    )
    return (
        _summarize_file_headers(lines, headers)
        .withColumn("accepted", col("missing_columns") == "")
        .join(counts, "file_id", "left")
        .fillna(0, ["data_lines", "loaded_lines"])
        .withColumn("rejected_lines", expr("data_lines - loaded_lines"))
    )


JOBS = (ingest_patient_files, patient_file_audit)
