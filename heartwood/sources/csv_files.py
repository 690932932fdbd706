"""Read and write CSV files with a header and RFC 4180 quoting, for exchange with other tools."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    input_file_block_start,
    input_file_name,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_count,
    regexp_replace,
    size,
    spark_partition_id,
    struct,
    substring,
    trim,
    when,
)
from pyspark.sql.types import StructType

from heartwood.errors import InvalidRecordsError
from heartwood.functions.columns import array_of, column, literal_array
from heartwood.functions.csv_fields import (
    column_names,
    field_type_mask,
    is_record_fragment,
    narrowest_type,
    parse_as,
    split_fields,
    null_if_missing,
)
from heartwood.functions.numeric import is_finite, sum_or_zero
from heartwood.operators.joins import lookup_join
from heartwood.operators.ordered import with_rank
from heartwood.operators.tables import (
    align_columns,
    floating_columns,
    string_columns,
    with_columns_no_pushdown,
)
from heartwood.storage import materialize, require_overwritable, require_path

RECORD_NO = "record_no"

# By default, Spark escapes quotes with a backslash and trims whitespace on write.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Cap the file size because multiline CSV files are not splittable on read.
RECORDS_PER_FILE = 1_000_000
# Maximum number of characters of a bad record to include in an error message.
_MAX_EXCERPT_CHARS = 200


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files, overwriting previous output. Nulls, NaN and infinities become empty fields.

    Empty values in single-column output are quoted, since readers skip blank lines. Sort order is preserved when the
    files are read in name order.
    """
    cleaned = rows.withColumns(
        {
            name: when(is_finite(column(name)), column(name))
            for name in floating_columns(rows)
        }
    )
    if len(rows.columns) == 1:
        cleaned = cleaned.withColumn(
            rows.columns[0], coalesce(cleaned[0].cast("string"), lit(""))
        )
    writer = cleaned.write.options(**_DIALECT, maxRecordsPerFile=RECORDS_PER_FILE)
    writer.csv(require_overwritable(rows.sparkSession, path), mode="overwrite")


def _read_header_fields(spark: SparkSession, path: str) -> list[str]:
    reader = spark.read.options(**_DIALECT, multiLine=True).option("header", False)
    header_row = reader.csv(require_path(spark, path, "the CSV table")).first()
    if not header_row:
        raise InvalidRecordsError(f"{path} has no header.")
    return [name or "" for name in header_row]


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or directory, made unique. Only the first record is read."""
    return column_names(_read_header_fields(spark, path))


def _field_count_error(fields: Column, n_cols: int, pad: bool) -> Column:
    mismatch = size(fields) > n_cols if pad else size(fields) != n_cols
    return when(
        fields.isNotNull() & mismatch,
        format_string(f"%d fields instead of {n_cols}", size(fields)),
    )


def _bad_record_message(reason: Column, record: Column) -> Column:
    return concat(
        lit("has a record with "),
        reason,
        lit(": "),
        substring(record, 1, _MAX_EXCERPT_CHARS),
    )


def _validate_lines(
    spark: SparkSession, path: str, header: list[str], pad: bool
) -> int | None:
    """Raise on a header mismatch or malformed record. Return the record count, or None if any record is multiline.

    Files are read as plain text so the scan can be split across tasks. Only flags and counts are aggregated, since a
    string aggregate would make Spark sort all lines. The record shown in an error is fetched by a separate query.
    """
    line, fields = col("value"), col("fields")
    lines = (
        spark.read.text(path)
        .filter(trim(line) != "")
        .withColumn("file", input_file_name())
    )
    parsed = with_columns_no_pushdown(
        lines.withColumn("block", input_file_block_start()),
        {"fields": split_fields(line)},
    )
    quote_error = when(fields.isNull() & ~is_record_fragment(line), "a misplaced quote")
    field_count_error = _field_count_error(fields, len(header), pad)
    # Spark's CSV reader skips lines of only spaces and control characters, and expects the header in the first block.
    is_nonblank = line.rlike(r"[^\x00-\x20]")
    n_records = count_if(is_nonblank) - bool_or(is_nonblank & (col("block") == 0)).cast(
        "int"
    )
    file_stats = parsed.groupBy("file").agg(
        n_records.alias("n_records"),
        bool_or(fields.isNull()).alias("has_line_breaks"),
        bool_or(
            fields
            == literal_array((name.replace('"', '""') for name in header), "string")
        ).alias("has_header"),
        F.sum(when(fields.isNull(), regexp_count(line, lit('"')))).alias("quotes"),
        bool_or(quote_error.isNotNull()).alias("has_stray_quote"),
        bool_or(field_count_error.isNotNull()).alias("has_wrong_width"),
    )
    is_single_line_header = not {"\r", "\n"} & set("".join(header))
    error_code = (
        when(col("has_stray_quote"), "stray_quote")
        .when(col("quotes") % 2 == 1, "open_quote")
        .when(~col("has_header") & is_single_line_header, "other_header")
        .when(~col("has_line_breaks") & col("has_wrong_width"), "wrong_width")
    )
    error = when(error_code.isNotNull(), struct("file", error_code.alias("problem")))
    failure, multiline, total = file_stats.agg(
        F.min(error), F.max("has_line_breaks"), sum_or_zero("n_records")
    ).first()
    if failure:
        messages = {
            "stray_quote": _bad_record_message(quote_error, line),
            "open_quote": lit("has a quote that is never closed"),
            "other_header": lit(f"doesn't have the header {header}"),
            "wrong_width": _bad_record_message(field_count_error, line),
        }
        message = (
            parsed.filter(col("file") == failure.file)
            .agg(F.min(messages[failure.problem]))
            .first()[0]
        )
        raise InvalidRecordsError(f"{failure.file} {message}")
    return None if multiline else total


@dataclass(frozen=True)
class ValidatedCsv:
    """The header, records and record count (if known) of CSV files that passed validation."""

    header: list[str]
    records: DataFrame
    n_records: int | None

    def count(self) -> int:
        """Return the record count. Only multiline CSV requires another scan."""
        return self.records.count() if self.n_records is None else self.n_records


def _scan_fields(
    spark: SparkSession, path: str, header: list[str], pad: bool
) -> ValidatedCsv:
    """Validate and read records as positional string columns. Only multiline CSV is limited to one task per file."""
    field_cols = [f"field_{i}" for i in range(len(header))]
    schema = ", ".join(f"{name} string" for name in field_cols)
    reader = spark.read.options(**_DIALECT)
    n_records = _validate_lines(spark, path, header, pad)
    if n_records is not None:
        return ValidatedCsv(header, reader.csv(path, schema), n_records)
    reader = reader.option("multiLine", True)
    record = regexp_replace("_corrupt_record", r"\A[\r\n]+|\r?\n?\z", "")
    raw_df = reader.csv(path, f"{schema}, _corrupt_record string")
    flagged = raw_df.withColumn(
        "complaint",
        _bad_record_message(
            _field_count_error(split_fields(record), len(header), pad), record
        ),
    )
    if failure := flagged.filter(isnotnull("complaint")).first():
        raise InvalidRecordsError(f"{path} {failure.complaint}")
    return ValidatedCsv(header, reader.csv(path, schema), None)


def check_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> ValidatedCsv:
    """Validate the header, quoting and field counts, raising on failure. This is the first step of ``read_csv``."""
    header = _read_header_fields(spark, path)
    if schema is not None and header != schema.names:
        raise InvalidRecordsError(
            f"The header of {path} is {header}, but {schema.names} was expected."
        )
    return _scan_fields(spark, path, header, pad=schema is None)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    numbered: bool = False,
    checked: ValidatedCsv | None = None,
) -> DataFrame:
    """Read a CSV file or directory, converting missing-value markers such as ``NA`` to null.

    Without a schema, blank and duplicate column names are made unique, short records are padded with nulls, and each
    column gets the narrowest type that fits all its values. With a schema, the header, field counts and values must
    conform to it. Malformed records and extra fields always raise an error. In files with CRLF line endings, Spark
    converts CRLF inside a field to LF.

    ``numbered`` prepends a 1-based ``record_no`` column. This materializes the records, so type inference does not
    rescan the files. Pass ``checked`` to reuse a ``check_csv`` result for the same path and schema.
    """
    checked = check_csv(spark, path, schema) if checked is None else checked
    scan_df = checked.records
    df = scan_df.select(*(null_if_missing(col(name)) for name in scan_df.columns)).toDF(
        *column_names(checked.header)
    )
    if numbered:
        df = with_row_ids(df, RECORD_NO, start=1)
    if schema is None:
        return df.withColumns(
            {
                name: parse_as(column(name), data_type)
                for name, data_type in infer_types(df).items()
            }
        )
    data_types = (field.dataType.simpleString() for field in schema)
    return df.withColumns(
        {
            name: _cast_or_fail(name, data_type)
            for name, data_type in zip(df.columns, data_types)
        }
    )


def _cast_or_fail(name: str, data_type: str) -> Column:
    field = column(name)
    message = concat(
        lit(f"Column {name} holds a field that is no {data_type}: "), field
    )
    return when(
        field.isNotNull(), coalesce(field.try_cast(data_type), raise_error(message))
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type of each string column in a single pass over all values."""
    string_cols = string_columns(df)
    exploded = df.select(posexplode(array_of(string_cols, "string")))
    data_types = dict(
        exploded.groupBy("pos")
        .agg(narrowest_type(bit_or(field_type_mask(col("col")))))
        .collect()
    )
    return {
        name: data_types.get(position, "double")
        for position, name in enumerate(string_cols)
    }


def _with_file_order(scan_df: DataFrame) -> tuple[DataFrame, Sequence[str]]:
    """Add file-order columns to a scan and return the result with the new column names.

    The result is materialized because a rescan may produce different input splits.
    """
    order_exprs = {
        "_file": input_file_name(),
        "_block": input_file_block_start(),
        "_task": spark_partition_id(),
        "_step": monotonically_increasing_id(),
    }
    return materialize(scan_df.withColumns(order_exprs)), list(order_exprs)


def with_row_ids(scan_df: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Prepend a sequential ID to a file scan, starting at ``start`` and ordered by file name, then line.

    An existing column with the same name gets a suffix. Each task numbers a file block's rows as it reads them, so
    only the blocks need ranking, which avoids sorting the rows.
    """
    field_cols = [f"field_{i}" for i in range(len(scan_df.columns))]
    rows, (*block_keys, seq_col) = _with_file_order(scan_df.toDF(*field_cols))
    blocks = materialize(
        rows.groupBy(*block_keys).agg(
            F.count("*").alias("n"), F.min(seq_col).alias("first_step")
        )
    )
    ranked_blocks = with_rank(blocks, [], block_keys, "first_id", start, count="n")
    joined = lookup_join(
        rows,
        ranked_blocks.selectExpr(*block_keys, "first_id - first_step AS shift"),
        block_keys,
    )
    indexed = align_columns(
        joined.withColumn("id", col(seq_col) + col("shift")), ["id", *field_cols]
    )
    return indexed.toDF(*column_names([id_col, *scan_df.columns]))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_id, file_name, line_no, line_text)``, numbering files (by name) and lines from 1."""
    lines, order_cols = _with_file_order(
        spark.read.text(require_path(spark, path, "the text files"))
    )
    file_ids = with_rank(
        lines.select("_file").distinct(), [], ["_file"], "file_id", start=1
    )
    indexed = lookup_join(
        with_rank(lines, ["_file"], order_cols[1:], "line_no", start=1),
        file_ids,
        ["_file"],
    )
    return indexed.selectExpr(
        "file_id", "_file AS file_name", "line_no", "value AS line_text"
    )
