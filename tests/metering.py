"""Counting the rows that a job reads and shuffles over all of its Spark jobs, from Spark's event log.

The event log can only be turned on before a session starts, so the jobs run in a process of their own.
"""

import json
import multiprocessing
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import ProcessPoolExecutor
from functools import partial
from pathlib import Path

from caseweave.concurrency import run_concurrently
from caseweave.session import build_session


def collect_job_metrics(
    jobs: Sequence[Callable], data_dir: str, folder: Path, settings: dict[str, str]
) -> dict[str, Counter]:
    """The rows that each job has `read` from tables, its own stored ones included, and `shuffled`, by its name.

    `largest_task` is the most rows that one of its tasks took from shuffles.
    """
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        event_log = pool.submit(_run_logged, jobs, data_dir, folder, settings).result()
    job_of_stage, totals = {}, defaultdict(Counter)
    with open(event_log, encoding="utf-8") as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                job_of_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                    "metered.job"
                ]
            elif event["Event"] == "SparkListenerTaskEnd" and (
                metrics := event.get("Task Metrics")
            ):
                job = totals[job_of_stage[event["Stage ID"]]]
                job["largest_task"] = max(
                    job["largest_task"],
                    metrics["Shuffle Read Metrics"]["Total Records Read"],
                )
                job.update(
                    read=metrics["Input Metrics"]["Records Read"],
                    shuffled=metrics["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ],
                )
    return dict(totals)


def _run_logged(
    jobs: Sequence[Callable], data_dir: str, folder: Path, settings: dict[str, str]
) -> Path:
    logged = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": folder.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
    }
    with build_session("local[*]", logged | settings) as spark:
        spark.sparkContext.setLogLevel("ERROR")

        def run(job: Callable) -> None:
            spark.sparkContext.setLocalProperty("metered.job", job.__name__)
            job(spark, data_dir).write.format("noop").mode("overwrite").save()

        run_concurrently({job.__name__: partial(run, job) for job in jobs})
        return folder / spark.sparkContext.applicationId
