"""Prediction jobs that train on earlier cases and evaluate on later ones.

Cases that start before `test_from` form the 'train' split, the only data used for fitting. Each job saves its
`model` and scores both splits, so that the 'test' rows can be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from caseweave.activities import (
    DISCHARGE,
    DISPENSATION,
    ENTER,
    RECONCILIATION,
    VITAL_SIGN_CHECK,
)
from caseweave.functions.cohorts import NORMAL_STAY_MINUTES
from caseweave.functions.times import elapsed_time
from caseweave.operators.cases import case_intervals
from caseweave.operators.ordering import following, group_min
from caseweave.operators.visits import add_lookback_features
from caseweave.plans.inputs import BY_PATHWAY, read_pathway_log, read_stay_log
from caseweave.prediction import state_models
from caseweave.prediction.clustering import cluster_by_intensity
from caseweave.prediction.running_cases import (
    HISTORY_STATE_COLUMNS,
    PROGRESS_STATE_COLUMNS,
    with_history,
    with_progress,
)
from caseweave.prediction.triage import (
    fit_triage_model,
    score_stays,
    save_triage_model,
    build_triage_table,
)
from caseweave.sources.storage import materialize, resolve_output_dir
from caseweave.sources.tables import write_stage

TEST_START_DATE = "2024-03-01"
LOAD_WINDOW_HOURS = 4


def _train_test_split_column(start: str, test_from: str) -> Column:
    return (
        when(col(start) < lit(test_from).cast("timestamp_ntz"), "train")
        .otherwise("test")
        .alias("split")
    )


def _fit_and_score(stays: DataFrame, label_col: str, output_dir: str) -> DataFrame:
    stays = materialize(stays)
    model = fit_triage_model(stays.where("split = 'train'"), label_col)
    save_triage_model(stays.sparkSession, model, output_dir)
    return score_stays(stays, model)


def predict_admission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: str = TEST_START_DATE,
) -> DataFrame:
    """Predict at triage the probability that a patient will be admitted."""
    is_admitted = (col("disposition_case") == "ADMITTED").alias("admitted")
    stays = build_triage_table(read_stay_log(spark, data_dir)).select(
        "*", _train_test_split_column("arrival", test_from), is_admitted
    )
    scored = _fit_and_score(
        stays, "admitted", resolve_output_dir(spark, output_dir, "admission")
    )
    return scored.select("stay_id", "split", "admitted", "probability")


def predict_prolonged_stay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: str = TEST_START_DATE,
) -> DataFrame:
    """Predict at triage whether a stay will be prolonged, using patient features and the four-hour arrival count."""
    with_lookback = add_lookback_features(
        materialize(build_triage_table(read_stay_log(spark, data_dir))),
        [],
        LOAD_WINDOW_HOURS,
    )
    is_prolonged = (col("los_min") > NORMAL_STAY_MINUTES).alias("prolonged")
    stays = with_lookback.withColumnRenamed("n_recent", "recent_arrivals").select(
        "*", _train_test_split_column("arrival", test_from), is_prolonged
    )
    scored = _fit_and_score(
        stays, "prolonged", resolve_output_dir(spark, output_dir, "prolonged-stay")
    )
    return scored.select(
        "stay_id", "split", "prolonged", "recent_arrivals", "probability"
    )


def predict_remaining_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: str = TEST_START_DATE,
) -> DataFrame:
    """Predict the remaining time in minutes at each event between arrival and discharge."""
    log = read_stay_log(spark, data_dir)
    in_progress_log = log.join_cases(case_intervals(log, ENTER, DISCHARGE)).where(
        expr("ts >= arrival AND ts < departure")
    )
    remaining_minutes = elapsed_time(col("ts"), col("departure"), "minute").alias(
        "remaining_min"
    )
    events = materialize(
        with_progress(in_progress_log).select(
            "event_id",
            "stay_id",
            _train_test_split_column("arrival", test_from),
            remaining_minutes,
            *PROGRESS_STATE_COLUMNS
        )
    )
    model = state_models.fit_median(
        events.where("split = 'train'"),
        PROGRESS_STATE_COLUMNS,
        "remaining_min",
        min_examples=100,
    )
    saved_model = write_stage(
        model, resolve_output_dir(spark, output_dir, "remaining-time"), "model"
    )
    scored = state_models.predict(
        events, saved_model, PROGRESS_STATE_COLUMNS, default=0.0
    )
    return scored.drop(*PROGRESS_STATE_COLUMNS).withColumnRenamed(
        "prediction", "predicted_min"
    )


def predict_next_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: str = TEST_START_DATE,
) -> DataFrame:
    """Predict the next activity at each workflow step from the last four steps; '' marks the end of the case."""
    log = read_pathway_log(spark, data_dir)
    state_cols = [*BY_PATHWAY, *HISTORY_STATE_COLUMNS]
    labelled_log = log.with_events(
        log.scan(
            next_activity=following(col("activity")), started_at=group_min(col("ts"))
        )
    )
    steps = with_history(labelled_log).fillna("", ["next_activity"])
    steps = materialize(
        steps.select(
            "step_id",
            _train_test_split_column("started_at", test_from),
            "next_activity",
            *state_cols
        )
    )
    model = state_models.fit_most_frequent(
        steps.where("split = 'train'"), state_cols, "next_activity"
    )
    saved_model = write_stage(
        model, resolve_output_dir(spark, output_dir, "next-activity"), "model"
    )
    scored = state_models.predict(steps, saved_model, state_cols, default="")
    return scored.drop(*state_cols).withColumnRenamed("prediction", "predicted")


def cluster_cases(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Group stays into `k` clusters by treatment intensity, so that each cluster can be mined separately."""
    activity_by_column = {
        "n_vitals": VITAL_SIGN_CHECK,
        "n_reconciliations": RECONCILIATION,
        "n_dispensations": DISPENSATION,
    }
    return cluster_by_intensity(
        read_stay_log(spark, data_dir), activity_by_column, k
    ).select("stay_id", *activity_by_column, "cluster")
