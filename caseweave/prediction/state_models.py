"""State-based prediction for running cases (based on van der Aalst, Schonenberg and Song, 2011).

A state is a list of non-null columns, ordered from most general to most specific. A model is a table with one
`prediction` for each state prefix, of length `depth`, that has enough training examples. Scoring uses the longest
matching prefix, so unseen states back off to more general ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expm1,
    lit,
    log1p,
    min_by,
    percentile,
    rint,
    struct,
    when,
)

from caseweave.operators.skew import fits_broadcast, salted_join


def _count_outcomes_by_prefix(
    train_df: DataFrame, state_cols: Sequence[str], outcome: Column
) -> DataFrame:
    """Return partial outcome counts for each state prefix. Rows are pre-aggregated before being exploded by depth."""
    counts = train_df.groupBy(*state_cols, outcome.alias("outcome")).count()
    exploded = counts.withColumn(
        "depth", explode(lit(list(range(len(state_cols) + 1))))
    )
    return exploded.withColumns(
        {
            name: when(col("depth") > index, col(name))
            for index, name in enumerate(state_cols)
        }
    )


def fit_most_frequent(
    train_df: DataFrame, state_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Fit a model that predicts each state's most frequent outcome, breaking ties by the lowest value."""
    prefix_counts = _count_outcomes_by_prefix(train_df, state_cols, col(label_col))
    counts = prefix_counts.groupBy("depth", *state_cols, "outcome").agg(
        F.sum("count").alias("n")
    )
    most_frequent = min_by("outcome", struct(-col("n"), "outcome"))
    return counts.groupBy("depth", *state_cols).agg(
        most_frequent.alias("prediction"), F.sum("n").alias("n_examples")
    )


def fit_median(
    train_df: DataFrame, state_cols: Sequence[str], label_col: str, min_examples: int
) -> DataFrame:
    """Fit a model that predicts each state's median outcome, which minimizes absolute error.

    Outcomes must be non-negative. They are first quantized to 1% steps on a log scale, so each state has at most a
    few thousand distinct values.
    """
    quantized_outcome = expm1(rint(log1p(label_col) * 100) / 100)
    medians = (
        _count_outcomes_by_prefix(train_df, state_cols, quantized_outcome)
        .groupBy("depth", *state_cols)
        .agg(
            percentile("outcome", 0.5, col("count")).alias("prediction"),
            F.sum("count").alias("n_examples"),
        )
    )
    return medians.where((col("n_examples") >= min_examples) | (col("depth") == 0))


def predict(
    df: DataFrame, model: DataFrame, state_cols: Sequence[str], default: str | float
) -> DataFrame:
    """Add a `prediction` column from a saved model, falling back to `default` if it had no training examples."""
    can_broadcast = fits_broadcast(model)
    scored = df
    for depth in range(1, len(state_cols) + 1):
        join_keys = list(state_cols[:depth])
        lookup_df = model.where(col("depth") == depth).select(
            *join_keys, col("prediction").alias(f"_at_depth_{depth}")
        )
        scored = (
            scored.join(broadcast(lookup_df), join_keys, "left")
            if can_broadcast
            else salted_join(scored, lookup_df, join_keys, "left")
        )
    global_prediction = model.where("depth = 0").select("prediction").scalar()
    prediction_cols = [f"_at_depth_{depth}" for depth in range(len(state_cols), 0, -1)]
    return scored.select(
        *df.columns,
        coalesce(*prediction_cols, global_prediction, lit(default)).alias("prediction"),
    )
