"""Versioned outputs that are replaced atomically without deleting files.

An output is a directory of versions: `v000001`, `v000002` and so on. A rerun writes the next version, which becomes
visible to all readers once its `_SUCCESS` marker appears, so an interrupted write leaves the previous output
intact. Superseded versions are never read again and can be removed by the storage retention policy.
"""

from pyspark.sql import SparkSession

from caseweave.sources.storage import exists, list_names, write_text

SUCCESS_MARKER = "_SUCCESS"

# Marks a version that appends to the previous version instead of replacing it.
APPEND_MARKER = "_ADDITION"

# Force Spark to write the success marker, even on clusters that disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def list_versions(spark: SparkSession, base_dir: str) -> list[str]:
    """Return all version paths of an output, including uncommitted ones, oldest first."""
    return [
        f"{base_dir}/{name}" for name in list_names(spark, base_dir, "v" + "[0-9]" * 6)
    ]


def next_version_path(spark: SparkSession, base_dir: str) -> str:
    """Return the path for an output's next version."""
    latest_version = max(
        (int(path[-6:]) for path in list_versions(spark, base_dir)), default=0
    )
    return f"{base_dir}/v{latest_version + 1:06d}"


def is_complete(spark: SparkSession, version_path: str) -> bool:
    """Return whether a version is committed, i.e. has a success marker."""
    return exists(spark, f"{version_path}/{SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, version_path: str) -> None:
    """Commit a version that was not written by a Spark writer by adding its success marker."""
    write_text(spark, f"{version_path}/{SUCCESS_MARKER}", "")


def get_current_version(spark: SparkSession, base_dir: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    return next(
        (
            path
            for path in reversed(list_versions(spark, base_dir))
            if is_complete(spark, path)
        ),
        None,
    )


def get_current_parts(spark: SparkSession, base_dir: str) -> list[str]:
    """Return a table's current data paths: the latest committed overwrite and all committed appends after it."""
    paths = []
    for path in reversed(list_versions(spark, base_dir)):
        if is_complete(spark, path):
            paths.append(path)
            if not exists(spark, f"{path}/{APPEND_MARKER}"):
                break
    return paths
