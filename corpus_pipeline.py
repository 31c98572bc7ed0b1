"""Build a training mix from raw documents: toxicity and language filters, deduplication, decontamination, mixing.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. All but the last preserve
the input schema, including any extra columns. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from caseweave.llm.decontamination import decontaminate
from caseweave.llm.inputs import read_input
from caseweave.llm.language import fit_profiles, identify_language
from caseweave.llm.mixing import apply_mix
from caseweave.llm.recipe import (
    train_toxicity_model,
    plan_weighted_mix,
    compute_document_sizes,
)
from caseweave.llm.simhash import drop_near_duplicates
from caseweave.llm.toxicity import score_toxicity
from caseweave.operators.skew import repartition_small_scan
from caseweave.sources.storage import new_scratch_dir
from caseweave.sources.tables import write_stage

MAX_TOXICITY = 0.5
MIN_LANGUAGE_SCORE = 0.4


def _pack_rows_with_text(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct so that a filter's score columns can't overwrite input columns of the same name."""
    return docs.select(struct("*").alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the positive examples in `labels`.

    If there are no positive examples, all rows are kept. Null and empty texts are kept because they have no toxic
    features. Duplicate rows are kept or dropped together.
    """
    model = train_toxicity_model(docs, read_input(spark, data_dir, "labels"))
    scored = score_toxicity(_pack_rows_with_text(docs), model)
    return scored.where(
        (col("toxicity") < MAX_TOXICITY) | (col("n_toxic_signs") == 0)
    ).select("row.*")


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that match none of the languages in `lang`, including null texts and texts without letters.

    A row's `lang` may be null. If it is null in every row, no language profiles can be fitted and any text containing
    a letter is kept. Duplicate rows are kept or dropped together.
    """
    profiles = fit_profiles(docs)
    if not profiles:
        return docs.where(col("text").rlike(r"\p{L}"))
    identified = identify_language(_pack_rows_with_text(docs), profiles)
    return identified.where(col("lang_score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest id. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with at least 5% overlap with `benchmark`, and remove the overlapping passages from the rest.

    `n_chars` is recomputed for modified texts. All other rows, including those with null text, are unchanged.
    """
    decontaminated = decontaminate(
        _pack_rows_with_text(docs), read_input(spark, data_dir, "benchmark")
    )
    cleaned_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("text") != col("row.text"), cleaned_row).otherwise(col("row"))
    return decontaminated.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, by weight. Each copy of a row gets a distinct `epoch`."""
    mixed = apply_mix(
        docs.select(struct("*").alias("row"), "doc_id", "source"),
        plan_weighted_mix(compute_document_sizes(docs)),
    )
    return mixed.select(
        col("row").withField("epoch", col("epoch")).alias("row")
    ).select("row.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training mix.

    Each stage's output is written as Parquet to `output_dir` (by default, a scratch directory on the cluster's shared
    storage) and read back by the next stage.
    """
    staging_dir = output_dir or new_scratch_dir(spark, "corpus")
    docs = repartition_small_scan(read_input(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, sf_dir), staging_dir, name)
    return docs
