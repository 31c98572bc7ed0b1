"""Tests for the toxicity and quality classifiers. All toxic and low-quality examples are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from caseweave.llm import quality_network
from caseweave.llm.jobs import quality_scores, toxicity_scores
from caseweave.llm.quality_network import (
    QualityNetwork,
    fit_quality_network,
    forward,
    compute_gradients,
    score_quality,
    train,
)
from caseweave.llm.samples import sample_by_hash, fetch_texts
from caseweave.llm.toxicity import fit_toxicity, minimize_risk, score_toxicity
from caseweave.sources.tables import create_small_df
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    generate_text,
    collect_records,
    read_table_records,
)


def get_held_out_predictions(result, data_dir: str, label_col: str) -> np.ndarray:
    rows = {row["doc_id"]: row for row in collect_records(result)}
    assert len(rows) == len(read_table_records(data_dir, "documents"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows.values()
    )
    pairs = [
        (rows[label_row["doc_id"]], label_row[label_col])
        for label_row in read_table_records(data_dir, "labels")
    ]
    return np.array(
        [(row["predicted"], label) for row, label in pairs if row["held_out"]]
    ).T


def test_sampling_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        sorted(
            row.id
            for row in sample_by_hash(
                spark.range(0, 5000, 1, n_partitions), 40
            ).collect()
        )
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
    docs = make_documents(spark, ["b", "a", None, "c"], ids=[1, 1, 2, None])
    fetched = collect_records(
        fetch_texts(docs, spark.range(5), "doc_id", "text"), by="id"
    )
    assert fetched == [{"id": 1, "text": b"a"}, {"id": 2, "text": b""}]


def test_class_prior_controls_classification_of_unlabelled_examples():
    """Example 0 has the feature and accounts for all positives and 20% of the unlabelled texts."""
    data = np.array([0]), np.array([0]), 1, np.array([50, 0]), np.array([200, 800])
    (weight,), bias = minimize_risk(*data, prior=0.2)
    assert bias < 0 < bias + weight
    (weight,), bias = minimize_risk(*data, prior=0.02)
    assert bias + weight < 0


def test_learns_toxicity_with_one_third_of_positives_labelled(spark):
    insults = ["Grubbler", "snorfish!", "grubbling", "SNORFS", "wazzock"]
    texts = [
        generate_text(40, k)
        + (f" {insults[k % 5]} {insults[k % 4]}" if k % 7 == 0 else "")
        for k in range(700)
    ]
    docs = make_documents(spark, [*texts, None, "no id"], ids=[*range(701), None])
    model = fit_toxicity(
        docs.union(docs.where("doc_id < 9")), docs.where("doc_id % 21 = 0"), prior=1 / 7
    )
    unseen_texts = [None, "", LONG_TEXT, f"{LONG_TEXT} grubbled snorfy"]
    predictions = [
        row["toxicity"] >= 0.5
        for row in collect_records(
            score_toxicity(make_documents(spark, texts + unseen_texts), model)
        )
    ]
    assert predictions == [k % 7 == 0 for k in range(700)] + [False, False, False, True]


def test_scores_fall_back_to_defaults_without_labelled_examples(spark):
    docs = make_documents(spark, [None, "some text"])
    empty_df = make_documents(spark, [])
    for train_docs in (docs, empty_df):
        scored = score_toxicity(docs, fit_toxicity(train_docs, empty_df, prior=0.1))
        assert [row["toxicity"] for row in collect_records(scored)] == pytest.approx(
            [0.1, 0.1]
        )
    scored = score_quality(
        docs, fit_quality_network(empty_df, empty_df.withColumn("quality", lit(1)))
    )
    assert [row["quality_score"] for row in collect_records(scored)] == [0.5, 0.5]


def test_held_out_toxicity_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predicted, labels = get_held_out_predictions(
        toxicity_scores(spark, data_dir), data_dir, "toxic"
    )
    assert (
        predicted[labels == 1].mean() >= 0.85 and predicted[labels == 0].mean() <= 0.02
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    texts = [rng.bytes(n) for n in (128, 129, 700)]
    labels = np.array([1.0, 0.0, 1.0])
    network = QualityNetwork(
        *[layer + rng.normal(0, 0.1, layer.shape) for layer in train([], labels)]
    )

    def compute_loss(model: QualityNetwork) -> float:
        scores = forward(model, texts).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in compute_gradients(network, texts, labels)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


@pytest.mark.parametrize("length", [128, 129, 248, 249, 5000])
def test_chunked_convolution_covers_every_window(length):
    network = train([], np.empty(0))
    text = np.random.default_rng(length).bytes(length)
    embedded = network.embedding[list(text)]
    windows = np.array(
        [
            embedded[k : k + quality_network.KERNEL_SIZE].ravel()
            for k in range(length - 3)
        ]
    )
    max_activations = forward(network, [b"before", text, b""]).peaks[1:-1]
    assert max_activations.max(axis=0) == pytest.approx(
        (windows @ network.filters.T).max(axis=0), abs=1e-5
    )


def test_quality_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(
        quality_network, "train", lambda texts, labels, seed: dict(zip(texts, labels))
    )
    docs = make_documents(spark, [f"text {k:05}" for k in range(50)] + [LONG_TEXT])
    rows = [
        *[(k, label) for k in range(1, 51) for label in (0, 1, None)],
        (0, None),
        (None, 1),
    ]
    labels = create_small_df(spark, rows, "doc_id long, quality int")
    assert len(fit_quality_network(docs, labels, max_examples=20)) == 20
    sample = fit_quality_network(docs, labels, max_bytes=305)
    assert len(sample) == 30 and set(sample.values()) == {0.5}


def test_held_out_quality_recall_and_false_positive_rate(spark, medium_dir):
    predicted, labels = get_held_out_predictions(
        quality_scores(spark, medium_dir), medium_dir, "quality"
    )
    assert (
        predicted[labels == 1].mean() >= 0.97 and predicted[labels == 0].mean() <= 0.15
    )
