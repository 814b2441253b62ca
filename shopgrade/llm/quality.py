"""A multiple instance learning quality classifier, trained on document-level labels.

Each document is a bag of passages. A single layer encodes each passage, gated attention weights the passages in a bag,
and the weighted mean encoding is classified (Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance
Learning", 2018). A short low-quality passage can therefore determine a long document's score without passage labels.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from shopgrade.llm.passages import NUM_FEATURES, extract_passage_features
from shopgrade.llm.runtime import apply_text_kernel
from shopgrade.llm.words import lengths_to_bounds, run_indices

_Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the classifier.

    At most `max_documents` labelled documents are sampled by id hash. All of their passages are kept, since any one
    may explain the label. `label_noise` is the assumed fraction of incorrect labels, which keeps the loss from pushing
    the model to memorize them.
    """

    max_documents: int = 4000
    label_noise: float = 0.05
    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 400
    batch_documents: int = 128
    learning_rate: float = 0.01
    weight_decay: float = 0.003
    seed: int = 0


class _Activations(NamedTuple):
    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: _Weights, features: np.ndarray, bounds: np.ndarray
) -> _Activations:
    """Run the forward pass on non-empty bags of mean-centred passage features."""
    bag_ids = run_indices(bounds)
    bag_starts = bounds[:-1]
    encodings = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encodings @ weights["content"])
    gate = _sigmoid(encodings @ weights["gate"])
    attention_logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, bag_starts)[bag_ids]
    )
    attention = exp_logits / np.add.reduceat(exp_logits, bag_starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encodings, bag_starts)
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return _Activations(encodings, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: _Weights,
    features: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    label_noise: float,
) -> _Weights:
    """Compute gradients of the mean log loss, assuming each label was flipped with probability `label_noise`."""
    bag_ids = run_indices(bounds)
    encodings, content, gate, attention, pooled, scores = forward(
        weights, features, bounds
    )
    noisy_probs = label_noise + (1 - 2 * label_noise) * scores
    grad_scale = (
        (1 - 2 * label_noise)
        * scores
        * (1 - scores)
        / np.maximum(noisy_probs * (1 - noisy_probs), 1e-12)
    )
    d_logit = (noisy_probs - labels) * grad_scale / len(labels)
    d_attention_logits = (
        d_logit[bag_ids]
        * attention
        * ((encodings - pooled[bag_ids]) @ weights["output"])
    )
    d_gated = np.outer(d_attention_logits, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encodings = np.outer(d_logit[bag_ids] * attention, weights["output"])
    d_encodings += d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_input = d_encodings * (1 - encodings**2)
    return {
        "encoder": features.T @ d_input,
        "encoder_bias": d_input.sum(axis=0),
        "content": encodings.T @ d_content,
        "gate": encodings.T @ d_gate,
        "attention": (content * gate).T @ d_attention_logits,
        "output": pooled.T @ d_logit,
        "output_bias": d_logit.sum(keepdims=True),
    }


def init_weights(config: TrainingConfig) -> _Weights:
    """Initialize random weights with a zero output layer, so every bag initially scores 0.5."""
    rng = np.random.default_rng(config.seed)
    encoding_size = config.encoding_size
    attention_size = config.attention_size
    shapes = {
        "encoder": (NUM_FEATURES, encoding_size),
        "content": (encoding_size, attention_size),
        "gate": (encoding_size, attention_size),
        "attention": (attention_size,),
    }
    random_weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return random_weights | {
        "encoder_bias": np.zeros(encoding_size),
        "output": np.zeros(encoding_size),
        "output_bias": np.zeros(1),
    }


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with a few thousand parameters, regardless of corpus size."""

    centre: np.ndarray
    weights: _Weights

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct column with the text's `score` in [0, 1] and its per-passage `attention` weights.

        A null or blank text has no passages and scores 0.
        """
        return apply_text_kernel(
            self._assess, "struct<score: double, attention: array<float>>", text
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the `score` column, computed from `text` only."""
        return documents.withColumn("score", self.assess()["score"])

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least `threshold`, without modifying them or shuffling."""
        return documents.filter(self.assess()["score"] >= threshold)

    def _assess(self, texts: pa.Array) -> pa.Array:
        features, bounds = extract_passage_features(texts)
        activations = forward(self.weights, features - self.centre, np.unique(bounds))
        scores = np.zeros(len(texts))
        scores[np.diff(bounds) > 0] = activations.scores
        attention = pa.ListArray.from_arrays(
            bounds, activations.attention.astype(np.float32)
        )
        return pa.StructArray.from_arrays([scores, attention], ["score", "attention"])


def train(
    bags: list[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> QualityModel:
    """Train on bags of passage features using Adam with linear learning rate decay to 0."""
    weights = init_weights(config)
    if not bags:
        return QualityModel(np.zeros(NUM_FEATURES), weights)
    feature_means = np.mean(
        [bag.mean(axis=0) for bag in bags], axis=0, dtype=np.float64
    )
    rng = np.random.default_rng(config.seed)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, config.steps + 1):
        batch_indices = rng.integers(len(bags), size=config.batch_documents)
        features = np.vstack([bags[k] for k in batch_indices]) - feature_means
        bounds = lengths_to_bounds([len(bags[k]) for k in batch_indices])
        step_size = (
            config.learning_rate
            * (1 - step / (config.steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            weights, features, bounds, labels[batch_indices], config.label_noise
        ).items():
            if name in ("encoder", "output"):
                gradient += config.weight_decay * weights[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return QualityModel(feature_means, weights)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the classifier to a bounded sample of the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Null ids, other label values and blank texts are ignored. Multiple labels for an id are averaged, and documents are
    deduplicated by id. If there are no usable labels, every non-blank text scores 0.5.
    """

    def serialize_bags(texts: pa.Array) -> pa.Array:
        features, bounds = extract_passage_features(texts)
        return pa.array(
            [bag.tobytes() for bag in np.split(features, bounds[1:-1])], pa.binary()
        )

    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(config.seed), "doc_id"), "doc_id")
        .limit(config.max_documents)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(apply_text_kernel(serialize_bags, "binary", "text")).alias("bag"))
        .filter(octet_length("bag") > 0)
        .toArrow()
        .sort_by("doc_id")
    )
    bags = [
        np.frombuffer(bag.as_buffer(), np.float32).reshape(-1, NUM_FEATURES)
        for bag in examples["bag"]
    ]
    return train(bags, examples["label"].to_numpy(), config)
