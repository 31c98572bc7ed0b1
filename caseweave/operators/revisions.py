"""Apply stay revisions to the stays table and incrementally refresh a stored event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, max_by, struct

from caseweave.operators.log_build import (
    STAY_KEY,
    Tables,
    build_event_log,
    align_to_log_schema,
)
from caseweave.operators.skew import SkewedKeys, fits_broadcast
from caseweave.sources.keyed_table import KeyedTable
from caseweave.sources.schemas import SOURCE_COLUMNS, TABLE_SCHEMAS
from caseweave.sources.storage import materialize

REVISION_SCHEMA = TABLE_SCHEMAS["stay_revisions"]

# The latest revision of a stay takes precedence; ties are broken by the higher revision id.
RECENCY_COLUMNS = ("revised_at", "revision_id")


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each stay."""
    latest_revision = max_by(struct(*revisions.columns), struct(*RECENCY_COLUMNS))
    return (
        revisions.groupBy("stay_id")
        .agg(latest_revision.alias("winner"))
        .select("winner.*")
    )


class StayStore:
    """A stored stays table maintained from a change feed of revisions.

    Each revised stay is stored as its latest revision, with deletes kept as tombstones. Late-arriving older
    revisions are therefore ignored, so batches are idempotent and can be applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, REVISION_SCHEMA, STAY_KEY)

    def reset(self, stays: DataFrame) -> None:
        """Overwrite the table with a snapshot of unrevised stays."""
        self._table.write_snapshot(
            align_to_log_schema(stays, REVISION_SCHEMA), self._table.next_batch()
        )

    def apply(self, revisions: DataFrame) -> None:
        """Atomically apply a batch of updates, inserts and deletes."""
        applied_revisions = self._table.read().where("revision_id IS NOT NULL")
        newer_revisions = (
            latest_revisions(revisions)
            .join(
                applied_revisions.select(
                    "stay_id", struct(*RECENCY_COLUMNS).alias("applied")
                ),
                "stay_id",
                "left",
            )
            .where(
                col("applied").isNull() | (struct(*RECENCY_COLUMNS) > col("applied"))
            )
        )
        self._table.replace(newer_revisions, self._table.next_batch())

    def read(self) -> DataFrame:
        """Return the current non-deleted stays with their latest `revision_id`, which is null if never revised."""
        return (
            self._table.read()
            .where("is_deleted IS NOT TRUE")
            .select(*SOURCE_COLUMNS["edstays"], "revision_id")
        )


def refresh_log(
    log_table: KeyedTable,
    tables: Tables,
    revisions: DataFrame,
    skewed_keys: SkewedKeys | None = None,
) -> None:
    """Rebuild the events of revised stays and replace them in a stored clean log in a single commit.

    A revision replaces the entire stay record, so `revisions` must include each revised stay's latest revision.
    """
    latest_df = materialize(latest_revisions(revisions))
    revised_ids = latest_df.select("stay_id")
    source_tables = {
        **tables,
        "edstays": latest_df.where(~col("is_deleted")).select(
            *SOURCE_COLUMNS["edstays"]
        ),
    }
    # The build's joins drop unrevised stays anyway, but a broadcast semi-join filters them out before any shuffle.
    if fits_broadcast(revised_ids):
        source_tables = {
            name: table.join(broadcast(revised_ids), STAY_KEY, "left_semi")
            for name, table in source_tables.items()
        }
    log_table.replace(
        build_event_log(source_tables, clean=True, heavy=skewed_keys),
        log_table.next_batch(),
        revised_ids,
    )
