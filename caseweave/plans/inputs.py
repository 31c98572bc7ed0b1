"""Readers for the jobs' input event logs and process models."""

from pyspark.sql import SparkSession

from caseweave.mining.nets import PetriNet, collect_nets
from caseweave.operators.event_log import EventLog
from caseweave.operators.stays import as_pathway_log, as_stay_log
from caseweave.sources.tables import read_table, get_table_path
from caseweave.sources.versions import get_current_version

BY_ACUITY = ["acuity_case"]
BY_PATHWAY = ["pathway"]


def read_stay_log(spark: SparkSession, data_dir: str) -> EventLog:
    """Read the `eventlog` table as an event log with one case per stay."""
    return as_stay_log(read_table(spark, data_dir, "eventlog"))


def read_pathway_log(spark: SparkSession, data_dir: str) -> EventLog:
    """Read the `care_steps` table as an event log containing the cases of all ancillary pathways."""
    return as_pathway_log(read_table(spark, data_dir, "care_steps"))


def read_care_nets(spark: SparkSession, data_dir: str) -> dict[str, PetriNet]:
    """Read the manually modelled reference Petri nets of intended care, keyed by name."""
    return collect_nets(read_table(spark, data_dir, "care_nets"))


def resolve_log_path(
    spark: SparkSession,
    data_dir: str | None,
    log_path: str | None,
    table: str = "eventlog",
) -> str:
    """Return a study's input path: `log_path` (its current version, if versioned), or else `table` in `data_dir`."""
    if log_path is not None:
        return get_current_version(spark, log_path) or log_path
    if data_dir is None:
        raise ValueError("A study needs either data_dir or log_path")
    return get_table_path(data_dir, table)
