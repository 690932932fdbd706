"""Parsing of delivered patient files, stored as ``(file_id, line_no, line_text)`` rows with the header on line 1."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    isnotnull,
    isnull,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from heartwood.functions.columns import literal_array
from heartwood.functions.csv_fields import (
    field_text,
    header_names,
    parse_as,
    split_fields,
)
from heartwood.operators.joins import lookup_join
from heartwood.operators.tables import align_columns, with_columns_no_pushdown
from heartwood.screening.columns import LABEL, RAW_FEATURES

LINE_KEY = ("file_id", "line_no")
# Bucket each file into ranges of 4,096 consecutive lines so that even the largest file is spread across all tasks.
LINE_RANGE = ("file_id", "line_range")
_RANGE_BITS = 12
REQUIRED_COLUMNS = (*RAW_FEATURES, LABEL)
NUMERIC_TYPES = {
    "age": "bigint",
    "height": "double",
    "weight": "double",
    LABEL: "bigint",
}


def _select_line_columns(lines: DataFrame) -> DataFrame:
    return align_columns(lines, [*LINE_KEY, "line_text"], "The table of lines")


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return ``(file_id, names)`` for each file with a first line; ``names`` is null if the header can't be parsed."""
    header_lines = _select_line_columns(lines).filter("line_no = 1").distinct()
    return header_lines.select("file_id", header_names(col("line_text")).alias("names"))


def missing_columns(names: Column) -> Column:
    """Return the required columns missing from a header, comma-separated. A null header is missing all of them."""
    missing = array_except(
        literal_array(REQUIRED_COLUMNS, "string"), coalesce(names, array())
    )
    return array_join(missing, ",")


def parse_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Deduplicate non-empty data lines and parse them into typed fields, with a rejection ``reason`` if invalid.

    The reasons are ``refused_file``, ``malformed``, ``too_many_fields`` and ``bad_<column>``. The lines are
    shuffled once, by ``LINE_RANGE``, and the output keeps that partitioning.
    """
    names = col("names")
    indices = transform(
        literal_array(REQUIRED_COLUMNS, "string"),
        lambda name: array_position(names, name) - 1,
    )
    layouts = headers.filter(missing_columns(names) == "").select(
        "file_id",
        size(names).alias("n_columns"),
        indices.cast("array<int>").alias("places"),
    )
    data_lines = _select_line_columns(lines).filter("line_no != 1 AND line_text != ''")
    # collect_set also deduplicates map-side, before the shuffle, so heavily duplicated lines don't cause skew.
    by_range = data_lines.withColumn(
        "line_range", shiftright("line_no", _RANGE_BITS)
    ).groupBy(*LINE_RANGE)
    line_sets = by_range.agg(collect_set(struct("line_no", "line_text")).alias("lines"))
    deduped_df = (
        lookup_join(line_sets, layouts, ["file_id"])
        .select("*", inline("lines"))
        .drop("lines")
    )
    fields_df = with_columns_no_pushdown(
        deduped_df, {"fields": split_fields(col("line_text"))}
    )
    text_df = fields_df.withColumns(
        {
            name: expr(f"get(fields, places[{i}])")
            for i, name in enumerate(REQUIRED_COLUMNS)
        }
    )
    text_df = text_df.withColumns(
        {name: field_text(col(name)) for name in REQUIRED_COLUMNS}
    )
    typed_df = with_columns_no_pushdown(
        text_df,
        {
            f"typed_{name}": parse_as(col(name), dtype)
            for name, dtype in NUMERIC_TYPES.items()
        },
    )

    reason = (
        when(isnull("places"), "refused_file")
        .when(isnull("fields"), "malformed")
        .when(size("fields") > col("n_columns"), "too_many_fields")
    )
    for name in NUMERIC_TYPES:
        reason = reason.when(isnotnull(name) & isnull(f"typed_{name}"), f"bad_{name}")
    value_cols = [
        col(f"typed_{name}").alias(name) if name in NUMERIC_TYPES else name
        for name in REQUIRED_COLUMNS
    ]
    return typed_df.select(
        *LINE_KEY, *value_cols, reason.alias("reason"), "line_text", "line_range"
    )
