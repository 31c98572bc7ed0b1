"""Toxicity scoring with positive-unlabelled (PU) learning (Kiryo et al., 2017).

Moderators label toxic documents, but rarely non-toxic ones. Given the class prior, the known fraction of toxic
documents in the unlabelled data, the loss on the negative class can be estimated without any negative labels.

The features are lower-cased word prefixes, so inflected forms share their evidence. They are binary (present or
absent), so a long text doesn't dilute that evidence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, explode, lit, log, try_divide

from caseweave.llm.frames import column, with_struct_fields
from caseweave.llm.optimizer import Adam, sigmoid
from caseweave.llm.samples import sample_by_hash, fetch_texts
from caseweave.llm.texts import map_texts, pieces

MAX_POSITIVES = 4_000
MAX_UNLABELLED = 20_000
MAX_FEATURES = 16_384
# Feature selection thresholds: the minimum log-likelihood ratio for being more frequent in positive than in
# unlabelled texts, and the minimum estimated fraction of texts with the feature that are toxic.
MIN_EVIDENCE = 4.0
MIN_PRECISION = 0.3
TRAINING_STEPS = 300
LEARNING_RATE = 0.15
# The penalty per unit of weight, as a fraction of the loss of one misclassified positive.
L1_PENALTY = 0.125
# Feature dropout forces each feature to be predictive on its own.
DROPOUT_RATE = 0.5

# Prefixes are 3 to 12 bytes long, including the space after the word, and are read as two 64-bit integers.
PREFIX_LENGTHS = np.arange(3, 13)[:, None]
HEAD_MASKS = np.array([[(1 << 8 * min(n, 8)) - 1] for n in range(3, 13)], np.uint64)
TAIL_MASKS = np.array([[(1 << 8 * max(n - 8, 0)) - 1] for n in range(3, 13)], np.uint64)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 18
NORMALIZATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: hashed word prefixes in ascending order, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    id: str = "doc_id",
    text: str = "text",
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a model using the documents in `positive_ids` as toxic examples and all of `docs` as unlabelled data.

    `prior` is the fraction of `docs` that is toxic. Training uses a deterministic sample of at most `max_positives`
    and `max_unlabelled` whole texts. Spark selects the `max_features` most informative prefixes, and only the
    distinct feature sets are collected to the driver. Duplicate ids count once and null ids are ignored. If no
    prefix is informative, for example when there are no positives, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The class prior must lie between 0 and 1, not at {prior}")
    positives = sample_by_hash(
        positive_ids.select(column(id).alias("id")).distinct(), max_positives
    )
    unlabelled = sample_by_hash(docs.select(column(id).alias("id")), max_unlabelled)
    sampled_ids = positives.withColumn("positive", lit(True)).unionByName(
        unlabelled.withColumn("positive", lit(False))
    )
    sample = fetch_texts(docs, sampled_ids, id, text)
    n_positive, n_unlabelled = sample.selectExpr(
        "count_if(positive)", "count_if(NOT positive)"
    ).first()
    features = _select_informative_prefixes(
        sample, n_positive / (n_unlabelled + 1), prior, max_features
    )
    if not len(features):
        return ToxicityModel(
            features, np.empty(0), float(np.log((prior + 1e-9) / (1 - prior + 1e-9)))
        )

    feature_indices = map_texts(
        "text", lambda texts: zip(_find_features(texts, features)), "present array<int>"
    )["present"]
    examples = (
        sample.groupBy("positive", feature_indices.alias("present"))
        .count()
        .orderBy("positive", "present")
        .toArrow()
    )
    feature_indices = examples["present"].combine_chunks()
    is_positive = examples["positive"].to_numpy()
    counts = examples["count"].to_numpy()
    weights, bias = minimize_risk(
        feature_indices.value_parent_indices().to_numpy(),
        feature_indices.flatten().to_numpy(),
        len(features),
        counts * is_positive,
        counts * ~is_positive,
        prior,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add `toxicity`, a score from 0 to 1, and `n_toxic_signs`, the number of model features found in the text.

    A score of 0.5 or more means the text is more likely toxic than not. Null and empty texts match no features
    and get the lowest score.
    """

    def score_batch(texts: Iterator[bytes]) -> Iterator[tuple[float, int]]:
        for feature_indices in _find_features(texts, model.features):
            yield float(
                sigmoid(model.bias + model.weights[feature_indices].sum())
            ), len(feature_indices)

    return with_struct_fields(
        docs, map_texts(text, score_batch, "toxicity double, n_toxic_signs int")
    )


def minimize_risk(
    rows: np.ndarray,
    columns: np.ndarray,
    n_features: int,
    positive_counts: np.ndarray,
    unlabelled_counts: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Return the non-negative weights and the bias that minimize the non-negative PU risk under the sigmoid loss.

    The feature matrix is in COO format: example `rows[k]` has feature `columns[k]`. `positive_counts` and
    `unlabelled_counts` give each example's frequency in the two samples. The risk is
    prior * (loss of positives as toxic) + max(0, negative-class risk), where the negative-class risk is
    (loss of unlabelled as non-toxic) - prior * (loss of positives as non-toxic). That term drops below 0 only
    through overfitting, in which case the step performs gradient ascent on it instead.
    """
    positive_share = prior * positive_counts / positive_counts.sum()
    negative_share = unlabelled_counts / unlabelled_counts.sum() - positive_share
    l1_strength = L1_PENALTY * prior / positive_counts.sum()
    weights, bias = np.zeros(n_features), np.zeros(1)
    optimizer = Adam([weights, bias], LEARNING_RATE, TRAINING_STEPS)
    rng = np.random.default_rng(0)
    for _ in range(TRAINING_STEPS):
        keep_mask = rng.random(len(rows), np.float32) >= DROPOUT_RATE
        scores = sigmoid(
            bias + np.bincount(rows, weights[columns] * keep_mask, len(positive_counts))
        )
        score_grads = (
            negative_share - positive_share
            if negative_share @ scores >= 0
            else -negative_share
        )
        logit_grads = score_grads * scores * (1 - scores)
        optimizer.step(
            [
                np.bincount(columns, logit_grads[rows] * keep_mask, n_features)
                + l1_strength,
                logit_grads.sum(),
            ]
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def _hash_prefixes(piece: bytes) -> np.ndarray:
    """Hash the word prefixes in a chunk of text, keeping duplicates."""
    padded = (
        b" "
        + piece.decode(errors="replace").lower().encode().translate(NORMALIZATION_TABLE)
        + b" " * 16
    )
    in_word = np.frombuffer(padded, np.uint8) != ord(" ")
    boundaries = (in_word[1:] != in_word[:-1]).nonzero()[0] + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    hashes = (
        (uint64_view[starts + 8] & TAIL_MASKS) * HASH_MULTIPLIER
        + (uint64_view[starts] & HEAD_MASKS)
    ) * HASH_MULTIPLIER
    return hashes[PREFIX_LENGTHS <= ends - starts + 1].view(np.int64)


def _iter_distinct_prefixes(texts: Iterator[bytes]) -> Iterator[tuple[np.ndarray]]:
    for data in texts:
        distinct = np.empty(0, np.int64)
        for chunk in pieces(data):
            hashes = np.sort(np.concatenate([distinct, _hash_prefixes(chunk)]))
            distinct = np.concatenate(
                [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]
            )
        yield (distinct,)


def _find_features(texts: Iterator[bytes], features: np.ndarray) -> Iterator[list[int]]:
    """Yield the indices of the features in each text. A prefilter on the leading hash bits rejects nearly all prefixes."""
    feature_to_index = {
        feature: index for index, feature in enumerate(features.tolist())
    }
    prefilter = np.zeros(1 << FILTER_BITS, bool)
    prefilter[features >> 64 - FILTER_BITS] = True
    for data in texts:
        candidates = set()
        for hashes in map(_hash_prefixes, pieces(data)):
            candidates.update(hashes[prefilter[hashes >> 64 - FILTER_BITS]].tolist())
        yield sorted(
            feature_to_index[candidate]
            for candidate in candidates
            if candidate in feature_to_index
        )


def _select_informative_prefixes(
    sample: DataFrame, positives_per_unlabelled: float, prior: float, limit: int
) -> np.ndarray:
    """Select the prefixes that occur in more positives than expected from their frequency in unlabelled texts."""
    prefixes = map_texts("text", _iter_distinct_prefixes, "prefixes array<long>")[
        "prefixes"
    ]
    counts = (
        sample.select("positive", explode(prefixes).alias("prefix"))
        .groupBy("prefix")
        .agg(
            count_if("positive").alias("seen"),
            count_if(~col("positive")).alias("unlabelled"),
        )
    )
    observed = col("seen")
    expected = (col("unlabelled") + 1) * positives_per_unlabelled
    overrepresented = counts.where(
        (observed > expected) & (prior * observed >= MIN_PRECISION * expected)
    )
    scored = overrepresented.withColumn(
        "evidence", observed * log(try_divide(observed, expected)) - observed + expected
    )
    top_prefixes = (
        scored.where(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "prefix")
        .limit(limit)
    )
    return np.sort(np.array([row.prefix for row in top_prefixes.collect()], np.int64))
