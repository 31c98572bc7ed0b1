"""Quality scoring with a small byte-level convolutional network, which needs no tokenizer or vocabulary.

Each text is split into overlapping chunks. A chunk's byte embeddings pass through a convolution, max pooling and a
hidden layer. The hidden activations are mean- and max-pooled over all chunks to produce one probability, so both
document-wide and localized defects affect the score.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, xxhash64

from caseweave.llm.frames import column, with_struct_fields
from caseweave.llm.optimizer import Adam, sigmoid
from caseweave.llm.samples import sample_by_hash, fetch_texts
from caseweave.llm.texts import TEXT_CHUNK_LENGTH, map_texts

MAX_EXAMPLES = 4_000
MAX_EXAMPLE_BYTES = 16 << 20
TRAINING_STEPS = 400
BATCH_SIZE = 16
LEARNING_RATE = 0.01

CHUNK_SIZE = 128
# Chunks overlap by more than the kernel size, so no byte n-gram is missed at a chunk boundary.
CHUNK_STRIDE = 120
KERNEL_SIZE = 4
EMBEDDING_DIM = 8
NUM_FILTERS = 24
HIDDEN_DIM = 16
# This byte never occurs in UTF-8.
PADDING_BYTE = b"\xff"
CHUNKS_PER_BATCH = 32


class QualityNetwork(NamedTuple):
    """Model parameters, in layer order."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _ForwardPass(NamedTuple):
    """Activations and scores from a forward pass. Text k has `n_chunks[k]` chunks, starting at `first_chunk[k]`."""

    chunks: np.ndarray
    first_chunk: np.ndarray
    n_chunks: np.ndarray
    peaks: np.ndarray
    peak_places: np.ndarray
    described: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    id: str = "doc_id",
    text: str = "text",
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    seed: int = 0,
) -> QualityNetwork:
    """Train the network to predict the binary `label` column of `labels`, joined to `docs` by id.

    Training uses a deterministic sample of untruncated texts, limited to `max_examples` texts and `max_bytes` in
    total. Null ids and labels are ignored, and multiple labels for one id are averaged. With no training examples,
    the network scores every text 0.5.
    """
    valid_labels = labels.select(
        column(id).alias("id"), column(label).cast("double").alias("label")
    ).dropna()
    sample = fetch_texts(
        docs,
        sample_by_hash(
            valid_labels.groupBy("id").agg(avg("label").alias("label")), max_examples
        ),
        id,
        text,
    )
    # The unpartitioned window is safe because it processes at most `max_examples` narrow rows.
    lengths = sample.select("id", length("text").alias("length")).where(
        col("length") <= max_bytes
    )
    running_totals = lengths.withColumn(
        "total", F.sum("length").over(Window.orderBy(xxhash64("id"), "id"))
    )
    within_limit = broadcast(running_totals.where(col("total") <= max_bytes))
    examples = sample.join(within_limit, "id", "left_semi").toArrow().sort_by("id")
    return train(examples["text"].to_pylist(), examples["label"].to_numpy(), seed)


def score_quality(
    docs: DataFrame, network: QualityNetwork, text: str = "text"
) -> DataFrame:
    """Add `quality_score`, the probability of label 1. A null or empty text is scored as one chunk of padding."""

    def score_texts(texts: Iterator[bytes]) -> Iterator[tuple[float]]:
        for batch in _batch_texts(texts):
            yield from zip(forward(network, batch).scores.tolist())

    return with_struct_fields(
        docs, map_texts(text, score_texts, "quality_score double")
    )


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    seed: int = 0,
    n_steps: int = TRAINING_STEPS,
) -> QualityNetwork:
    """Train a new network by minimizing the cross-entropy loss on random mini-batches."""
    rng = np.random.default_rng(seed)
    layers = [
        rng.normal(0, 0.5, (256, EMBEDDING_DIM)),
        rng.normal(
            0,
            (KERNEL_SIZE * EMBEDDING_DIM) ** -0.5,
            (NUM_FILTERS, KERNEL_SIZE * EMBEDDING_DIM),
        ),
        rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_DIM)),
        np.full(HIDDEN_DIM, 0.1),
        np.zeros(2 * HIDDEN_DIM),
        np.zeros(1),
    ]
    # Max-pooled activations are all positive, so zero-center the weights to avoid dead ReLUs at initialization.
    layers[2] -= layers[2].mean(axis=0)
    network = QualityNetwork(*[layer.astype(np.float32) for layer in layers])
    optimizer = Adam(network, LEARNING_RATE, n_steps)
    for _ in range(n_steps if len(texts) else 0):
        batch_indices = rng.integers(len(texts), size=BATCH_SIZE)
        optimizer.step(
            compute_gradients(
                network,
                [texts[index] for index in batch_indices],
                labels[batch_indices],
            )
        )
    return network


def forward(network: QualityNetwork, texts: Sequence[bytes]) -> _ForwardPass:
    """Run a forward pass over one or more texts."""
    chunks, first_chunk, n_chunks = _split_into_chunks(texts)
    max_activations = np.empty((len(chunks), NUM_FILTERS), network.filters.dtype)
    max_indices = np.empty((len(chunks), NUM_FILTERS), np.uint8)
    for start in range(0, len(chunks), CHUNKS_PER_BATCH):
        batch = slice(start, start + CHUNKS_PER_BATCH)
        embedded = network.embedding.take(chunks[batch], axis=0).reshape(
            -1, CHUNK_SIZE * EMBEDDING_DIM
        )
        windows = sliding_window_view(embedded, KERNEL_SIZE * EMBEDDING_DIM, axis=1)[
            :, ::EMBEDDING_DIM
        ]
        # Use a separate matrix product per chunk so that rounding doesn't depend on its position in the batch.
        feature_maps = network.filters @ np.ascontiguousarray(windows).transpose(
            0, 2, 1
        )
        indices = feature_maps.argmax(axis=2)
        max_activations[batch] = np.take_along_axis(
            feature_maps, indices[..., None], axis=2
        )[..., 0]
        max_indices[batch] = indices
    chunk_features = np.maximum(
        (max_activations[:, None] @ network.hidden)[:, 0] + network.hidden_bias, 0
    )
    means = (
        np.add.reduceat(chunk_features, first_chunk, dtype=np.float64)
        / n_chunks[:, None]
    )
    pooled = np.hstack([means, np.maximum.reduceat(chunk_features, first_chunk)])
    scores = sigmoid((pooled * network.output).sum(axis=1) + network.output_bias)
    return _ForwardPass(
        chunks,
        first_chunk,
        n_chunks,
        max_activations,
        max_indices,
        chunk_features,
        pooled,
        scores,
    )


def compute_gradients(
    network: QualityNetwork, texts: Sequence[bytes], labels: np.ndarray
) -> QualityNetwork:
    """Compute the gradients of the mean cross-entropy loss. Max pooling backpropagates only to the argmax windows."""
    outputs = forward(network, texts)
    d_logits = (outputs.scores - labels) / len(texts)
    d_means, d_maxima = np.hsplit(np.outer(d_logits, network.output), 2)

    text_indices = np.repeat(np.arange(len(texts)), outputs.n_chunks)
    is_max = outputs.described == outputs.pooled[text_indices, HIDDEN_DIM:]
    n_maxima = np.add.reduceat(is_max, outputs.first_chunk, dtype=np.int64)
    d_chunk_features = (d_means / outputs.n_chunks[:, None])[text_indices] + is_max * (
        d_maxima / n_maxima
    )[text_indices]
    d_hidden = (d_chunk_features * (outputs.described > 0)).astype(outputs.peaks.dtype)
    d_max_activations = d_hidden @ network.hidden.T

    # Sum the gradient by filter, kernel offset and byte value; the embedding and filter gradients are linear in it.
    max_windows = sliding_window_view(outputs.chunks, KERNEL_SIZE, axis=1)[
        np.arange(len(text_indices))[:, None], outputs.peak_places
    ]
    bin_indices = max_windows + 256 * np.arange(NUM_FILTERS * KERNEL_SIZE).reshape(
        NUM_FILTERS, KERNEL_SIZE
    )
    grad_by_byte = np.bincount(
        bin_indices.ravel(),
        np.repeat(d_max_activations.ravel(), KERNEL_SIZE),
        256 * NUM_FILTERS * KERNEL_SIZE,
    ).reshape(-1, 256)
    return QualityNetwork(
        embedding=grad_by_byte.T @ network.filters.reshape(-1, EMBEDDING_DIM),
        filters=(grad_by_byte @ network.embedding).reshape(NUM_FILTERS, -1),
        hidden=outputs.peaks.T @ d_hidden,
        hidden_bias=d_hidden.sum(axis=0),
        output=d_logits @ outputs.pooled,
        output_bias=d_logits.sum(keepdims=True),
    )


def _split_into_chunks(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into chunks. The last chunk is right-aligned, so only texts shorter than one chunk are padded."""
    padded = [data.ljust(CHUNK_SIZE, PADDING_BYTE) for data in texts]
    lengths = np.array([len(data) for data in padded])
    n_chunks = 1 + -((CHUNK_SIZE - lengths) // CHUNK_STRIDE)
    first_chunk = n_chunks.cumsum() - n_chunks
    ends = lengths.cumsum()
    starts = CHUNK_STRIDE * np.arange(n_chunks.sum()) + np.repeat(
        ends - lengths - CHUNK_STRIDE * first_chunk, n_chunks
    )
    starts = np.minimum(starts, np.repeat(ends - CHUNK_SIZE, n_chunks))
    return (
        sliding_window_view(np.frombuffer(b"".join(padded), np.uint8), CHUNK_SIZE)[
            starts
        ],
        first_chunk,
        n_chunks,
    )


def _batch_texts(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Group consecutive texts into batches large enough to amortize the overhead of a forward pass."""
    batch, batch_bytes = [], 0
    for data in texts:
        batch.append(data)
        batch_bytes += len(data) + CHUNK_SIZE
        if batch_bytes >= TEXT_CHUNK_LENGTH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
