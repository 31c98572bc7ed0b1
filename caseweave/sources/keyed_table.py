"""Upserts on plain Parquet: numbered change batches, merged on read to get the latest rows for each key."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from caseweave.operators.skew import fits_broadcast, salted_join
from caseweave.sources.storage import list_names
from caseweave.sources.tables import create_small_df, write_stage
from caseweave.sources.versions import get_current_version

SNAPSHOTS_DIR = "snapshots"
CHANGES_DIR = "changes"


class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows for a key.

    Each batch is written as one stage, so writes are atomic and idempotent, and their cost scales with the changed
    rows. After `max_changes` change batches, the next one compacts the table into a snapshot to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_changes: int = 20,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.max_changes = max_changes

    def next_batch(self) -> int:
        """Return the batch ID that follows the last committed batch."""
        snapshot, changes = self._live_batches(None)
        return max([*snapshot, *changes], default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were before batch `before` was written."""
        snapshot, changes = self._live_batches(before)
        if not snapshot:
            return create_small_df(self.spark, [], self.schema)
        snapshot_df = self.spark.read.schema(self.schema).parquet(*snapshot.values())
        if not changes:
            return snapshot_df
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField("_removed", BooleanType())])
        )
        batch_dfs = [
            reader.parquet(path).withColumn("_batch", lit(batch_id))
            for batch_id, path in changes.items()
        ]
        changes_df = reduce(DataFrame.union, batch_dfs)
        join_fn = salted_join
        latest_batch_df = changes_df.groupBy(*self.keys).agg(
            F.max("_batch").alias("_batch")
        )
        if fits_broadcast(latest_batch_df):
            join_fn = DataFrame.join
            latest_batch_df = broadcast(latest_batch_df)
        upserts_df = changes_df.where(~col("_removed"))
        if len(changes) > 1:
            upserts_df = join_fn(
                upserts_df, latest_batch_df, [*self.keys, "_batch"], "left_semi"
            )
        unchanged_df = join_fn(
            snapshot_df, latest_batch_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.select(*self.schema.names).union(
            upserts_df.select(*self.schema.names)
        )

    def write_snapshot(self, df: DataFrame, batch_id: int) -> None:
        """Replace the entire table with `df`."""
        self._commit(df.select(*self.schema.names), SNAPSHOTS_DIR, batch_id)

    def replace(
        self, df: DataFrame, batch_id: int, keys: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key. If given, `keys` holds the distinct keys to replace; any not in `df` are deleted."""
        df = df.select(*self.schema.names)
        snapshot, changes = self._live_batches(batch_id)
        if not snapshot:
            self.write_snapshot(df, batch_id)
            return
        changes_df = df.withColumn("_removed", lit(False))
        if keys is not None:
            changes_df = changes_df.unionByName(
                keys.withColumn("_removed", lit(True)), allowMissingColumns=True
            )
        self._commit(changes_df, CHANGES_DIR, batch_id)
        if len(changes) >= self.max_changes:
            self.write_snapshot(self.read(before=batch_id + 1), batch_id)

    def _commit(self, df: DataFrame, subdir: str, batch_id: int) -> None:
        write_stage(df, f"{self.folder}/{subdir}", str(batch_id))

    def _live_batches(
        self, before: int | None
    ) -> tuple[dict[int, str], dict[int, str]]:
        """Return the paths of the latest snapshot, if any, and of subsequent changes, keyed by batch ID."""
        snapshot = dict(islice(self._stored(SNAPSHOTS_DIR, before), 1))
        snapshot_id = max(snapshot, default=-1)
        return snapshot, dict(
            takewhile(
                lambda change: change[0] > snapshot_id,
                self._stored(CHANGES_DIR, before),
            )
        )

    def _stored(self, subdir: str, before: int | None) -> Iterator[tuple[int, str]]:
        """Yield the ID and path of each committed batch, newest first."""
        batch_ids = [
            int(name)
            for name in list_names(self.spark, f"{self.folder}/{subdir}")
            if name.isdigit()
        ]
        for batch_id in sorted(
            (i for i in batch_ids if before is None or i < before), reverse=True
        ):
            if path := get_current_version(
                self.spark, f"{self.folder}/{subdir}/{batch_id}"
            ):
                yield batch_id, path
