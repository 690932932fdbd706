"""Parquet tables with exactly-once streaming writes.

Each micro-batch writes to its own directory and adds a commit marker when it finishes. A batch replayed after a restart
overwrites that directory, and readers skip uncommitted batches, so no rows are lost or duplicated.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import dropwhile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, pmod

from heartwood.errors import MissingArtifactError
from heartwood.operators.tables import literal_table
from heartwood.session import shuffle_partitions
from heartwood.storage import join_path, list_names, read_json, write_json

_BATCH = "batch_no"
_BUCKET = "bucket"
_COMPLETE = "_complete"

# Compact a keyed table's bucket once it has this many parts, to limit how many parts a reader has to merge.
PARTS_PER_BUCKET = 16


def _list_folder_numbers(spark: SparkSession, path: str, kind: str) -> list[int]:
    prefix = f"{kind}="
    return [
        int(name.removeprefix(prefix))
        for name in list_names(spark, path)
        if name.startswith(prefix)
    ]


def _read_commit_marker(spark: SparkSession, path: str, batch_no: int) -> Any:
    """Return a batch's commit marker, or None if the batch was interrupted before or while writing it."""
    try:
        return read_json(
            spark,
            join_path(path, f"{_BATCH}={batch_no}", _COMPLETE),
            "the mark of a batch",
        )
    except MissingArtifactError:
        return None


def _list_committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Return committed batch numbers in ascending order. A batch starts only after the previous one has committed."""
    batches_desc = sorted(_list_folder_numbers(spark, path, _BATCH), reverse=True)
    return sorted(
        dropwhile(
            lambda batch_no: _read_commit_marker(spark, path, batch_no) is None,
            batches_desc,
        )
    )


def _read_folders(
    spark: SparkSession, path: str, schema: str, folders: Iterable[str]
) -> DataFrame:
    paths = [join_path(path, folder) for folder in folders]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else literal_table(spark, [], schema)
    )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, rows: DataFrame, batch_no: int) -> None:
        """Append and commit the rows of one batch."""
        folder = join_path(self.path, f"{_BATCH}={batch_no}")
        rows.write.parquet(folder, mode="overwrite")
        write_json(self.spark, join_path(folder, _COMPLETE), batch_no)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        folders = (
            f"{_BATCH}={batch_no}"
            for batch_no in _list_committed_batches(self.spark, self.path)
        )
        return _read_folders(self.spark, self.path, self.schema, folders)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, hash-bucketed on ``bucket_by`` (some or, by default, all ``keys``).

    Each batch adds a part containing its changes to every affected bucket, and its commit marker lists the current
    parts of all buckets. Reads merge rows by key: each column takes its latest value, unless ``merge`` specifies an
    aggregate such as a sum. Parts not listed in the last two commit markers are no longer read and can be deleted.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    bucket_by: Sequence[str] = ()
    merge: dict[str, Callable[[str], Column]] | None = None

    def upsert(self, changes_df: DataFrame, batch_no: int) -> list[int]:
        """Upsert one batch, which must have at most one row per key, and return the affected buckets."""
        parts = self._parts(before=batch_no)
        folder = f"{_BATCH}={batch_no}"
        new_parts = self._write(
            changes_df.withColumn(_BATCH, lit(batch_no).cast("bigint")),
            f"{folder}/changes",
            len(parts),
        )
        for bucket, part in new_parts.items():
            parts[bucket].append(part)
        if to_compact := [
            parts[bucket]
            for bucket in new_parts
            if len(parts[bucket]) >= PARTS_PER_BUCKET
        ]:
            for bucket, part in self._write(
                self._merged(to_compact), f"{folder}/merged", len(parts)
            ).items():
                parts[bucket] = [part]
        write_json(self.spark, join_path(self.path, folder, _COMPLETE), parts)
        return sorted(new_parts)

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Return the current row for each key, optionally restricted to the given buckets."""
        parts = self._parts()
        return self._merged(
            parts if buckets is None else [parts[bucket] for bucket in buckets]
        ).drop(_BATCH)

    def _parts(self, before: float = float("inf")) -> list[list[str]]:
        """Return each bucket's parts as of the last committed batch. The first batch fixes the number of buckets."""
        batches = [
            batch_no
            for batch_no in _list_committed_batches(self.spark, self.path)
            if batch_no < before
        ]
        if not batches:
            return [[] for _ in range(shuffle_partitions(self.spark))]
        return _read_commit_marker(self.spark, self.path, batches[-1])

    def _write(self, rows: DataFrame, folder: str, n_buckets: int) -> dict[int, str]:
        bucketed_df = rows.withColumn(
            _BUCKET, pmod(F.hash(*(self.bucket_by or self.keys)), lit(n_buckets))
        )
        bucketed_df.write.parquet(
            join_path(self.path, folder), mode="overwrite", partitionBy=_BUCKET
        )
        written_buckets = _list_folder_numbers(
            self.spark, join_path(self.path, folder), _BUCKET
        )
        return {
            bucket: join_path(folder, f"{_BUCKET}={bucket}")
            for bucket in written_buckets
        }

    def _merged(self, parts_by_bucket: list[list[str]]) -> DataFrame:
        folders = (part for parts in parts_by_bucket for part in parts)
        df = _read_folders(
            self.spark, self.path, f"{self.schema}, {_BATCH} bigint", folders
        )
        if all(len(parts) < 2 for parts in parts_by_bucket):
            return df
        default_aggs = {
            name: lambda name: max_by(name, _BATCH)
            for name in df.columns
            if name not in self.keys
        }
        agg_exprs = (
            agg_fn(name).alias(name)
            for name, agg_fn in (default_aggs | (self.merge or {})).items()
        )
        return df.groupBy(*self.keys).agg(*agg_exprs).select(df.columns)
