"""Read Parquet input tables and manage a job's output directory."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from heartwood.storage import (
    join_path,
    new_staging_path,
    require_path,
    write_json,
    write_table,
)

log = logging.getLogger(__name__)


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input table's ``<name>.parquet`` file or directory, raising if it is missing."""
    return require_path(
        spark, join_path(data_dir, f"{name}.parquet"), f"the table {name}"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its stored schema, so that missing columns can be reported."""
    return spark.read.parquet(table_path(spark, data_dir, name))


@dataclass(frozen=True)
class OutputFolder:
    """A job's output directory. Each write overwrites only the previous output with the same name."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(
        cls, spark: SparkSession, out_dir: str | None, job_name: str
    ) -> "OutputFolder":
        """Use ``out_dir`` if given, otherwise a new staging directory named after the job."""
        return cls(
            spark, str(out_dir) if out_dir else new_staging_path(spark, job_name)
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return join_path(self.folder, name)

    def subfolder(self, name: str) -> "OutputFolder":
        """Return a nested ``OutputFolder`` for one part of the job."""
        return OutputFolder(self.spark, self.path(name))

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        return write_table(rows, self.path(name), partition_by)

    def read(self, name: str) -> DataFrame:
        """Read a previously written Parquet table."""
        return self.spark.read.parquet(
            require_path(self.spark, self.path(name), f"the table {name}")
        )

    def report(self, **metrics: Any) -> None:
        """Log the job's key figures and keep them in ``summary.json``."""
        log.info("%s: %s", self.folder, json.dumps(metrics))
        write_json(self.spark, self.path("summary.json"), metrics)
