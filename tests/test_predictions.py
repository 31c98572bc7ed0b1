"""Tests for model accuracy on held-out data and for leakage from the test period or future events."""

import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from caseweave.activities import DISCHARGE, DISPENSATION, VITAL_SIGN_CHECK
from caseweave.plans import predictions, predictions_sql
from caseweave.plans.inputs import read_pathway_log, read_stay_log
from caseweave.prediction import state_models
from caseweave.prediction.clustering import cluster_by_intensity
from caseweave.prediction.running_cases import HISTORY_STATE_COLUMNS, with_history
from caseweave.prediction.triage import (
    load_triage_model,
    score_stays,
    build_triage_table,
)
from caseweave.sources.tables import read_stage
from tests.helpers import (
    to_tuples,
    assert_matches_sql,
    assert_same_rows,
    make_event_log,
    run_sql,
)
from tests.messy_tables import write_table

DETERMINISTIC_COLUMNS_SQL = {
    predictions.predict_admission: predictions_sql.ADMISSION_LABELS,
    predictions.predict_prolonged_stay: predictions_sql.PROLONGED_STAY_LABELS,
    predictions.predict_remaining_time: predictions_sql.REMAINING_TIMES,
    predictions.predict_next_activity: predictions_sql.NEXT_ACTIVITIES,
}


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("job", DETERMINISTIC_COLUMNS_SQL, ids=lambda job: job.__name__)
def test_every_row_has_expected_label_and_valid_prediction(
    spark, messy_dir, empty_dir, tight_limits, check_job, job
):
    def check(job) -> None:
        for data_dir in (messy_dir, empty_dir):
            scored_df = job(spark, data_dir)
            assert_matches_sql(
                scored_df.select(scored_df.columns[:-1]),
                data_dir,
                DETERMINISTIC_COLUMNS_SQL[job],
            )
            for (prediction,) in to_tuples(scored_df.select(scored_df.columns[-1])):
                assert isinstance(prediction, str) or 0 <= prediction < float("inf")

    check_job(check)


@pytest.mark.parametrize(
    "job, outcome",
    [
        (predictions.predict_admission, "admitted"),
        (predictions.predict_prolonged_stay, "prolonged"),
    ],
)
def test_triage_models_meet_min_auc_on_test_split(spark, medium_dir, job, outcome):
    test_pdf = to_pandas(
        job(spark, medium_dir).where(f"split = 'test' AND {outcome} IS NOT NULL")
    )
    positive, negative = (
        test_pdf.probability[test_pdf[outcome] == label].to_numpy()
        for label in (True, False)
    )
    assert len(test_pdf) >= 500
    assert (positive[:, None] > negative).mean() >= 0.66


def test_remaining_time_model_beats_median_baseline(spark, medium_dir):
    scored_pdf = to_pandas(predictions.predict_remaining_time(spark, medium_dir))
    train = scored_pdf[scored_pdf.split == "train"]
    test = scored_pdf[scored_pdf.split == "test"]
    baseline_mae = (test.remaining_min - train.remaining_min.median()).abs().mean()
    assert (test.remaining_min - test.predicted_min).abs().mean() <= 0.96 * baseline_mae


def test_next_activity_model_beats_most_frequent_successor_baseline(
    spark, medium_dir, tmp_path
):
    steps_pdf = pq.read_table(f"{medium_dir}/care_steps.parquet").to_pandas()
    scored_pdf = to_pandas(
        predictions.predict_next_activity(spark, medium_dir, str(tmp_path))
    ).merge(steps_pdf)
    train = scored_pdf[scored_pdf.split == "train"]
    test = scored_pdf[scored_pdf.split == "test"]
    most_frequent = (
        train.groupby(["pathway", "activity"])
        .next_activity.agg(lambda s: s.mode()[0])
        .rename("baseline")
    )
    test = test.join(most_frequent, on=["pathway", "activity"])
    baseline_accuracy = (test.baseline.fillna("") == test.next_activity).mean()
    assert (test.predicted == test.next_activity).mean() >= baseline_accuracy + 0.03
    assert set(scored_pdf.predicted) <= set(train.next_activity)

    # The saved model must give the same predictions for running cases, which rules out leakage from later steps.
    running_log = read_pathway_log(spark, medium_dir)
    running_log = running_log.where(
        running_log.events.ts.cast("string") < "2024-03-15 12:00"
    )
    model = read_stage(spark, tmp_path, "model")
    rescored_df = state_models.predict(
        with_history(running_log),
        model,
        ["pathway", *HISTORY_STATE_COLUMNS],
        default="",
    )
    assert set(to_tuples(rescored_df.select("step_id", "prediction"))) < set(
        zip(scored_pdf.step_id, scored_pdf.predicted)
    )


def test_saved_triage_model_scores_unlabelled_stays(spark, small_dir, tmp_path):
    expected_df = predictions.predict_admission(spark, small_dir, str(tmp_path)).select(
        "stay_id", "probability"
    )
    unlabelled_df = build_triage_table(read_stay_log(spark, small_dir)).drop(
        "disposition_case", "departure", "los_min"
    )
    scored_df = score_stays(unlabelled_df, load_triage_model(spark, tmp_path))
    assert_same_rows(scored_df.select("stay_id", "probability"), to_tuples(expected_df))


@pytest.mark.parametrize(
    "job", list(DETERMINISTIC_COLUMNS_SQL)[:3], ids=lambda job: job.__name__
)
def test_held_out_labels_do_not_leak_into_predictions(spark, small_dir, tmp_path, job):
    labels = to_tuples(run_sql(small_dir, predictions_sql.ADMISSION_LABELS))
    test_stay_ids = {stay_id for stay_id, split, _ in labels if split == "test"}
    overrides = {
        "disposition": "ADMITTED",
        "timestamps": str(datetime.date(2024, 6, 1)),
        "hadm_id": 1,
    }
    events = pq.read_table(f"{small_dir}/eventlog.parquet").to_pylist()
    modified_events = [
        (
            {**event, **overrides}
            if event["stay_id"] in test_stay_ids and event["activity"] == DISCHARGE
            else event
        )
        for event in events
    ]
    write_table(tmp_path, "eventlog", modified_events)
    before, after = (
        {row[0]: row[-1] for row in to_tuples(job(spark, path))}
        for path in (small_dir, str(tmp_path))
    )
    common_keys = before.keys() & after.keys()
    assert len(common_keys) > 0.99 * len(before)
    assert [after[key] for key in common_keys] == pytest.approx(
        [before[key] for key in common_keys]
    )


def test_clusters_are_compact(spark, medium_dir):
    clustered_df = predictions.cluster_cases(spark, medium_dir)
    assert_matches_sql(
        clustered_df.drop("cluster"), medium_dir, predictions_sql.TREATMENT_COUNTS
    )
    stays_pdf = to_pandas(clustered_df)
    counts = stays_pdf[["n_vitals", "n_reconciliations", "n_dispensations"]]
    points = np.log1p(counts.to_numpy())
    centroids = np.array(
        [points[stays_pdf.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(stays_pdf.cluster) == set(range(5)) and stays_pdf.stay_id.is_unique
    assert stays_pdf.groupby(list(counts)).cluster.nunique().max() == 1
    assert (sq_distances.argmin(axis=1) == stays_pdf.cluster).mean() >= 0.95
    assert (
        sq_distances[stays_pdf.index, stays_pdf.cluster].sum()
        <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("n_profiles", [0, 3, 5, 6])
def test_cluster_count_is_min_of_k_and_distinct_profiles(spark, n_profiles):
    traces = [
        [DISPENSATION] + [VITAL_SIGN_CHECK] * n_checks for n_checks in range(n_profiles)
    ] * 2
    rows = cluster_by_intensity(
        make_event_log(spark, {"p": traces}), {"n_vitals": VITAL_SIGN_CHECK}, k=5
    ).collect()
    assert sorted(row.n_vitals for row in rows) == sorted([*range(n_profiles)] * 2)
    assert {row.cluster for row in rows} == set(range(min(n_profiles, 5)))
