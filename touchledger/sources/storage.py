"""Shared storage: working directories, checkpoints and marker files on any Hadoop file system."""

import hashlib
import json
import re
import uuid
from typing import Self

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchledger.errors import InputError
from touchledger.session import settings

CHECKPOINT_DIR = "spark.checkpoint.dir"
PARQUET_CODEC = "zstd"

# Always write a _SUCCESS marker and overwrite the whole dataset, regardless of cluster defaults.
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "STATIC",
}
# Name prefixes of data files, committer files and partition directories.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-\d|_|\w+=")
_SCHEMA_FILE = "_schema.json"
# A materialized step no longer needs its shuffle files, and does not need large Arrow batches.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, where everything runs on one machine. The fallback
    is under the session's temporary directory, which Spark deletes when the session ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir and current_dir.startswith(absolute(spark, configured_dir))
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise InputError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(f"{SparkFiles.getRootDirectory()}/checkpoints")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for the outputs of one run."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, location: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but write Parquet to allow column pruning and predicate pushdown."""
    location = location or new_work_dir(df.sparkSession, "staged")
    df.write.parquet(location, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(location)


class ScratchDirectory:
    """Temporary directory in shared storage for a job's intermediate results, deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._purpose = spark, purpose
        self._folder = new_work_dir(spark, f"{purpose}-steps")

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that is only needed until the context exits."""
        with settings(self._spark, _LOW_FOOTPRINT_CONF):
            return stage_as_parquet(df, f"{self._folder}/{uuid.uuid4().hex[:12]}")

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that remains available after the context exits."""
        with settings(self._spark, _LOW_FOOTPRINT_CONF):
            return stage_as_parquet(df, new_work_dir(self._spark, self._purpose))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        fs, path = _resolve_hadoop_path(self._spark, self._folder)
        fs.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def absolute(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding dotfiles; empty if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(path) if fs.exists(path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith("."))


def hash_file_metadata(spark: SparkSession, location: str) -> str:
    """Hash the paths, sizes and modification times of all files at or under ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    files = fs.listFiles(path, True) if fs.exists(path) else None
    metadata = []
    while files is not None and files.hasNext():
        file = files.next()
        metadata.append(
            (file.getPath().toString(), file.getLen(), file.getModificationTime())
        )
    return hashlib.sha256(json.dumps(sorted(metadata)).encode()).hexdigest()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file with :func:`write_bytes_atomic`."""
    write_bytes_atomic(spark, location, text.encode())


def write_bytes_atomic(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    fs, path = _resolve_hadoop_path(spark, location)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another job")


def append_batch_idempotent(df: DataFrame, location: str, batch_id: int) -> None:
    """Append a batch to a Parquet directory idempotently. A retry only completes the earlier write.

    Files are written to a staging directory that readers ignore. A commit marker then records the
    successful attempt, and only that attempt's files are moved into the target directory.
    """
    spark = df.sparkSession
    staging_dir = f"{location}/_batches"
    commit_marker = f"{staging_dir}/{batch_id:010d}"
    if not exists(spark, commit_marker):
        attempt_id = uuid.uuid4().hex
        df.write.parquet(f"{staging_dir}/{attempt_id}", compression=PARQUET_CODEC)
        write_text_atomic(spark, commit_marker, attempt_id)
    attempt_dir = f"{staging_dir}/{read_text(spark, commit_marker)}"
    for name in list_dir(spark, attempt_dir):
        fs, source = _resolve_hadoop_path(spark, f"{attempt_dir}/{name}")
        _, target = _resolve_hadoop_path(spark, f"{location}/{name}")
        if name.startswith("part-") and not fs.rename(source, target):
            raise OSError(f"{attempt_dir}/{name} could not be moved into {location}")


def write_schema(spark: SparkSession, location: str, schema: StructType) -> None:
    """Save a newly written dataset's schema, which cannot be recovered from CSV or empty datasets."""
    write_text_atomic(spark, f"{location}/{_SCHEMA_FILE}", schema.json())


def read_schema(spark: SparkSession, location: str, default: StructType) -> StructType:
    """Return the schema saved by :func:`write_schema`, or ``default`` if there is none."""
    schema_path = f"{location}/{_SCHEMA_FILE}"
    if not exists(spark, schema_path):
        return default
    return StructType.fromJson(json.loads(read_text(spark, schema_path)))


def is_complete(spark: SparkSession, location: str) -> bool:
    """Return whether the dataset at ``location`` has a ``_SUCCESS`` marker."""
    return exists(spark, f"{location}/_SUCCESS")


def require_complete(spark: SparkSession, location: str) -> None:
    """Raise :class:`InputError` if the dataset at ``location`` is missing or partially written."""
    if not is_complete(spark, location):
        state = "was only partly written" if exists(spark, location) else "is missing"
        raise InputError(f"{location} {state}; run the job that writes it first")


def require_replaceable(spark: SparkSession, location: str) -> None:
    """Raise :class:`InputError` if overwriting ``location`` would delete anything but Spark output."""
    names = list_dir(spark, location)
    non_spark_files = [name for name in names if not _SPARK_OUTPUT_PATTERN.match(name)]
    if non_spark_files:
        raise InputError(
            f"{location} holds other files, such as {non_spark_files[0]}; it is left as it is"
        )
