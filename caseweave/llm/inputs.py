"""Schemas and readers for the input tables of the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from caseweave.operators.skew import repartition_small_scan
from caseweave.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table for CPU-heavy processing, repartitioning small inputs so that all cores are used."""
    return repartition_small_scan(read_input(spark, data_dir, table_name))
