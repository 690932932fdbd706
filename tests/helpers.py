"""Helpers for comparing tables, running SQL over a data directory and reading job output."""

import csv
import importlib
import importlib.util
import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from heartwood.catalog import AREAS


def load_job_sql() -> dict[str, str]:
    """Return each job's SQL, if any, from the constant named after the job in the sibling ``_sql`` module."""
    sql_by_job = {}
    for area in AREAS:
        if importlib.util.find_spec(f"{area.__name__}_sql"):
            constants = vars(importlib.import_module(f"{area.__name__}_sql"))
            job_names = [job.__name__ for job in area.JOBS]
            sql_by_job |= {
                name: constants[name.upper()]
                for name in job_names
                if name.upper() in constants
            }
    return sql_by_job


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB on loaded tables. With views, DuckDB would rely on Parquet statistics that ignore NaN."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.sql(f"CREATE TABLE {table_path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        rounded = [
            f"{value + 0.0:.6e}"
            for value, is_float in zip(row, float_mask)
            if is_float and value is not None
        ]
        return exact, rounded

    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    columns = [
        col.cast(pa.int64()) if pa.types.is_timestamp(col.type) else col
        for col in table.columns
    ]
    return sorted(zip(*(col.to_pylist() for col in columns)), key=sort_key)


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles to nine digits."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    pairs = zip(_sorted_rows(actual), _sorted_rows(expected))
    assert (
        next(
            (
                (left, right)
                for left, right in pairs
                if not all(map(_same_value, left, right))
            ),
            None,
        )
        is None
    )
    assert actual.num_rows == expected.num_rows


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted by the first column."""
    return [tuple(row) for row in df.orderBy(df[0]).collect()]


def to_indexed_pandas(df: DataFrame, index: str | list[str]) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(index).sort_index()


def read_input_table(data_dir: str | Path, table_name: str) -> pd.DataFrame:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pandas()


def pairwise_roc_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive example with every negative one."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1) / 2
    )


def read_summary(folder: str | Path) -> dict:
    return json.loads(Path(folder, "summary.json").read_text())


def read_csv_records(folder: str | Path) -> list[dict[str, str]]:
    records = []
    for part_path in sorted(Path(folder).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file, strict=True)
    return records


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
