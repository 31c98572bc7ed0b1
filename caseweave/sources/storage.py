"""Shared cluster storage and file utilities for any Hadoop-compatible file system."""

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from caseweave.session import default_local_dir

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.caseweave.outputDir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory from `spark.checkpoint.dir`. Only local sessions have a default."""
    sc = spark.sparkContext
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
        or default_local_dir(spark, "shared")
    )
    if not shared_dir:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for intermediate results that are not needed after the run."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_output_root(spark: SparkSession) -> str:
    """Return the default output root. It is separate from the checkpoints, which may be cleared at any time."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or default_local_dir(spark, "outputs")
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/caseweave").rstrip(
        "/"
    )


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if given, otherwise a unique path for this run under `get_output_root`."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return f"{get_output_root(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a percent-encoded URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names that match a glob pattern, or an empty list if the directory is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when files under `path` are added or replaced."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}: {summary.getFileCount()} files, {summary.getLength()} bytes, changed {modified_at}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
