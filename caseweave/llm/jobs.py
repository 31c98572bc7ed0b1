"""Corpus jobs. Each applies one operator to an entire table in `data_dir`.

Jobs that train a model exclude a deterministic holdout set and flag it in the output, so accuracy can be measured.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from caseweave.llm.decontamination import find_contamination
from caseweave.llm.html_text import extract_main_text
from caseweave.llm.inputs import read_input, read_texts
from caseweave.llm.language import fit_profiles, identify_language
from caseweave.llm.mixing import with_copy_counts
from caseweave.llm.quality_network import fit_quality_network, score_quality
from caseweave.llm.quality_rules import apply_quality_rules
from caseweave.llm.quotations import build_conversations, render_conversations
from caseweave.llm.recipe import (
    train_toxicity_model,
    plan_weighted_mix,
    compute_document_sizes,
)
from caseweave.llm.simhash import find_near_duplicate_groups
from caseweave.llm.token_counts import count_tokens, load_vocabulary
from caseweave.llm.toxicity import score_toxicity


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _select_predictions(
    scored_df: DataFrame, score_col: str, held_out: Column
) -> DataFrame:
    predicted = (col(score_col) >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), col(score_col).alias("score"), predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using n-gram profiles fitted on three quarters of the corpus."""
    docs_df = read_texts(spark, data_dir)
    held_out = _is_in_fold(2, 4)
    predictions_df = identify_language(docs_df, fit_profiles(docs_df.where(~held_out)))
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread messages by their quoted text and render the conversations as chat markup with the quotes removed."""
    return render_conversations(
        build_conversations(read_texts(spark, data_dir, "conversations"))
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document. `base_failed` flags documents that are too short or repetitive."""
    return apply_quality_rules(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(["n_words", "repeat_word_ratio"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    tokenizer_dir: str | None = None,
    context_length: int = 1024,
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the model's context length."""
    counts_df = count_tokens(
        read_texts(spark, data_dir), load_vocabulary(tokenizer, tokenizer_dir)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > context_length).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted source mix, including repeated copies."""
    sizes_df = compute_document_sizes(read_texts(spark, data_dir))
    mix_df = with_copy_counts(sizes_df, plan_weighted_mix(sizes_df))
    return mix_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the confirmed examples in four fifths of the corpus."""
    docs_df = read_texts(spark, data_dir)
    held_out = _is_in_fold(0, 5)
    model = train_toxicity_model(
        docs_df.where(~held_out), read_input(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(score_toxicity(docs_df, model), "toxicity", held_out)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_texts(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a byte-level network trained on two thirds of the labels."""
    docs_df = read_texts(spark, data_dir)
    held_out = _is_in_fold(1, 3)
    network = fit_quality_network(
        docs_df, read_input(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(
        score_quality(docs_df, network), "quality_score", held_out
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words match benchmark items, with a hash of the matched item ids."""
    return find_contamination(
        read_texts(spark, data_dir), read_input(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
