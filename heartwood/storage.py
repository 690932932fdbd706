"""Shared storage helpers for intermediate results and small sidecar files.

All I/O uses the Hadoop FileSystem API, so paths can be local or on any store accessible to the cluster.
"""

import hashlib
import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from heartwood.errors import HeartwoodError, MissingArtifactError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Expected table directory entries: data files, partitions, checksums, and markers from completed or aborted writes.
_TABLE_ENTRY_PATTERN = re.compile(
    r"part-.*|.+=.*|\..*\.crc|\.spark-staging.*|_(SUCCESS|temporary|started|committed|_magic).*"
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which survives executor loss. Only local mode falls back to a temp directory."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise HeartwoodError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="heartwood-"))
    return spark.sparkContext.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return join_path(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it can be reused without recomputation."""
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def join_path(base_dir: str, *parts: str) -> str:
    """Join path components onto a base directory."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, left_path: str, right_path: str) -> bool:
    """Return whether two paths resolve to the same fully qualified URI."""
    resolved = (_get_fs_and_path(spark, path) for path in (left_path, right_path))
    left_uri, right_uri = (
        fs.makeQualified(hadoop_path).toString().rstrip("/")
        for fs, hadoop_path in resolved
    )
    return left_uri == right_uri


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the path, or raise ``MissingArtifactError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingArtifactError(f"Cannot find {description} at {path}.")
    return path


def list_names(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the names of a directory's immediate children, or nothing if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if fs.exists(hadoop_path):
        yield from (status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_overwritable(
    spark: SparkSession, path: str, allowed_names: Sequence[str] = ()
) -> str:
    """Return the path, or raise if it contains anything other than previous table output or ``allowed_names``."""
    for name in list_names(spark, path):
        if not (_TABLE_ENTRY_PATTERN.fullmatch(name) or name in allowed_names):
            raise HeartwoodError(
                f"{path} holds {name}, which is no part of an earlier output, so it is left alone."
            )
    return path


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata hash that changes when the file or directory is overwritten or appended to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    metadata = [
        status.getPath().toString(),
        status.getModificationTime(),
        summary.getFileCount(),
        summary.getLength(),
    ]
    return hashlib.sha256(json.dumps(metadata).encode()).hexdigest()


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting previous output, and return a DataFrame that reads it back."""
    rows.write.parquet(
        require_overwritable(rows.sparkSession, path),
        mode="overwrite",
        partitionBy=list(partition_by) or None,
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as a Parquet staging table.

    Compared with ``materialize``, this uses far less space for many narrow rows and supports column pruning.
    """
    return write_table(rows, new_staging_path(rows.sparkSession, prefix))


class Scratch:
    """Context manager for a temporary staging directory that is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_staging_path(spark, "scratch")

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage a DataFrame as Parquet in this directory. See ``stage_table``."""
        return write_table(rows, join_path(self._folder, uuid.uuid4().hex))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self._folder)
        if fs.delete(hadoop_path, True):
            # Spark retains these tables' shuffle files until the JVM garbage-collects their plans.
            self._spark._jvm.System.gc()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document."""
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def read_json(spark: SparkSession, path: str, description: str) -> Any:
    """Read a small JSON document, raising ``MissingArtifactError`` if it is missing or truncated."""
    fs, hadoop_path = _get_fs_and_path(spark, require_path(spark, path, description))
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError as error:
        raise MissingArtifactError(
            f"Cannot read {description} at {path}: the file is incomplete."
        ) from error
    finally:
        stream.close()
