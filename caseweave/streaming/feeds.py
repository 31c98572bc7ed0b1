"""Streaming file sources and exactly-once sinks.

Each job processes all available files and then stops. When restarted with the same output directory, it resumes from
its checkpoint, even after a crash. Rows can arrive days late and none may be dropped, so no watermarks are used.
On a cluster, use the RocksDB state store (`spark.sql.streaming.stateStore.providerClass`).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from caseweave.sources.keyed_table import KeyedTable
from caseweave.sources.schemas import TABLE_SCHEMAS
from caseweave.sources.storage import is_file
from caseweave.sources.tables import get_table_path


def read_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    path = get_table_path(data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path)


def _run_until_complete(writer: DataStreamWriter, output_dir: str, name: str) -> None:
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{output_dir}/_checkpoints/{name}"
    )
    query.awaitTermination()


def for_each_batch(
    stream: DataFrame,
    output_dir: str,
    name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> None:
    """Call `batch_fn` on each new micro-batch. It must be idempotent, since the last batch may be replayed."""
    _run_until_complete(
        stream.writeStream.outputMode("update").foreachBatch(batch_fn), output_dir, name
    )


def append_to_table(
    stream: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to a Parquet table and return the table."""
    path = f"{output_dir}/{name}"
    _run_until_complete(
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by),
        output_dir,
        name,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def upsert_into_table(
    stream: DataFrame, output_dir: str, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert the rows updated by each micro-batch of a streaming aggregation and return the current table."""
    table = KeyedTable(stream.sparkSession, f"{output_dir}/{name}", stream.schema, keys)
    for_each_batch(stream, output_dir, name, table.replace)
    return table.read()
