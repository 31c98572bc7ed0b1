"""Multi-stage jobs that persist each stage and can resume after an interruption."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from caseweave.sources.storage import exists, fingerprint_files, read_text, write_text
from caseweave.sources.tables import read_stage, write_stage
from caseweave.sources.versions import (
    list_versions,
    is_complete,
    mark_complete,
    next_version_path,
)

logger = logging.getLogger(__name__)


class StagedRun:
    """Context manager that tracks completed stages with marker files under `<output_dir>/_runs`.

    An interrupted run is resumed if its inputs and settings are unchanged. If they have changed, or the previous
    run completed, every stage is recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        input_paths: Sequence[str],
        **settings,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self._notes = self._resume_or_start(
            "\n".join(
                [
                    *[fingerprint_files(spark, path) for path in input_paths],
                    repr(settings),
                ]
            )
        )

    def __enter__(self) -> "StagedRun":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is None:
            mark_complete(self.spark, self._notes)

    def stage(self, name: str, stage_fn: Callable[[], object]) -> None:
        """Run `stage_fn` unless the interrupted run already completed this stage."""
        marker_path = f"{self._notes}/{name}.finished"
        if exists(self.spark, marker_path):
            logger.info("Stage %s is kept from the stopped run", name)
        else:
            stage_fn()
            write_text(self.spark, marker_path, "")

    def table(
        self, name: str, source: DataFrame | Callable[[], DataFrame]
    ) -> DataFrame:
        """Write a table as a stage and return it. Pass a callable if building the DataFrame triggers Spark jobs."""
        written = []

        def write() -> None:
            written.append(
                write_stage(
                    source() if callable(source) else source, self.output_dir, name
                )
            )

        self.stage(name, write)
        return written[0] if written else read_stage(self.spark, self.output_dir, name)

    def _resume_or_start(self, fingerprint: str) -> str:
        runs_dir = f"{self.output_dir}/_runs"
        for last_run_dir in list_versions(self.spark, runs_dir)[-1:]:
            is_interrupted = exists(
                self.spark, f"{last_run_dir}/inputs.txt"
            ) and not is_complete(self.spark, last_run_dir)
            if (
                is_interrupted
                and read_text(self.spark, f"{last_run_dir}/inputs.txt") == fingerprint
            ):
                return last_run_dir
        run_dir = next_version_path(self.spark, runs_dir)
        write_text(self.spark, f"{run_dir}/inputs.txt", fingerprint)
        return run_dir
