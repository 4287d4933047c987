"""Data-parallel training of a feed-forward network, with per-epoch metrics.

Spark ML's perceptron supports neither regression nor validation metrics, so this module trains by
parameter averaging (McDonald, Hall and Mann, 2010). Each epoch is one Spark job: every task starts
from the same weights and runs Adam on its own shard, and Spark averages the results. Tasks are
stateless, so failed tasks can be retried. Sharding depends only on the data and the seed, so
training is reproducible across clusters.

Split times are so strongly correlated that gradient descent barely picks up informative
differences, such as a slowdown. The features are therefore whitened during training, and the
whitening transform is then fused into the first layer.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from splitline.operators.evaluation import DECISION_THRESHOLD, compute_ranking_metrics
from splitline.operators.folds import TRAIN, VALIDATION
from splitline.sources.scratch import checkpoint
from splitline.tasks import to_matrix, register_module_by_value, sum_over_tasks

MONITORED_FOLDS = (TRAIN, VALIDATION)

# Added to each variance to limit how much whitening amplifies low-variance directions.
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Network and training hyperparameters. Larger shards converge in fewer epochs; smaller ones use more cores."""

    hidden_units: tuple[int, ...] = (64, 32)
    epochs: int = 12
    shard_rows: int = 20_000
    batch_rows: int = 32
    learning_rate: float = 0.003
    decay_per_epoch: float = 0.85
    weight_decay: float = 0.003
    seed: int = 17


class EpochMetric(NamedTuple):
    """A metric evaluated at the end of an epoch. Epoch 0 is the untrained network."""

    epoch: int
    fold: str
    metric: str
    value: float | None


@dataclass(frozen=True)
class Network:
    """A ReLU network with one output (a probability for classifiers). ``weights`` is flattened in layer order."""

    is_classifier: bool
    layer_sizes: list[int]
    weights: list[float]

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` column with ``prediction``."""

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            weights = np.array(self.weights)
            for batch in batches:
                predictions = self.activate(
                    self.forward(weights, to_matrix(batch["features"]))[-1][:, 0]
                )
                yield batch.drop_columns("features").append_column(
                    "prediction", pa.array(predictions)
                )

        return df.mapInArrow(
            predict_batches,
            StructType(
                [*df.drop("features").schema, StructField("prediction", DoubleType())]
            ),
        )

    def layers(self, flat_params: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into one matrix view per layer, with the bias in the last row."""
        views = []
        for fan_in, fan_out in pairwise(self.layer_sizes):
            size = (fan_in + 1) * fan_out
            views.append(flat_params[:size].reshape(-1, fan_out))
            flat_params = flat_params[size:]
        return views

    def forward(self, weights: np.ndarray, features: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return each layer's input, followed by the raw output before `activate`."""
        *hidden_layers, output_layer = self.layers(weights)
        activations = [features]
        for layer in hidden_layers:
            activations.append(np.maximum(activations[-1] @ layer[:-1] + layer[-1], 0))
        return [*activations, activations[-1] @ output_layer[:-1] + output_layer[-1]]

    def activate(self, outputs: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(outputs / 2)) / 2 if self.is_classifier else outputs

    def losses(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the per-row loss: cross-entropy for a classifier, otherwise half the squared error."""
        return (
            np.logaddexp(0, outputs) - labels * outputs
            if self.is_classifier
            else np.square(outputs - labels) / 2
        )

    def gradient(
        self, weights: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean loss by backpropagation."""
        *activations, outputs = self.forward(weights, features)
        delta = (self.activate(outputs) - labels[:, None]) / len(labels)
        gradient = np.empty_like(weights)
        for inputs, layer, layer_grad in reversed(
            list(zip(activations, self.layers(weights), self.layers(gradient)))
        ):
            layer_grad[:-1], layer_grad[-1] = inputs.T @ delta, delta.sum(axis=0)
            delta = delta @ layer[:-1].T * (inputs > 0)
        return gradient


def train_network(
    matrix_df: DataFrame,
    label_col: str,
    is_classifier: bool,
    config: TrainingConfig = TrainingConfig(),
) -> tuple[Network | None, list[EpochMetric]]:
    """Train on the "train" fold and return the network with the lowest validation loss, plus the metric history.

    Returns ``(None, [])`` if there are no training rows. Test rows are never read.
    """
    df = matrix_df.filter(col("fold").isin(*MONITORED_FOLDS)).select(
        xxhash64("row_id", lit(config.seed)).alias("lot"),
        (col("fold") == TRAIN).alias("is_train"),
        col(label_col).cast("double").alias("truth"),
        "features",
    )
    n_train, mean, width = (
        df.filter("is_train")
        .agg(count("*"), avg("truth"), F.max(F.size("features")))
        .first()
    )
    if n_train == 0:
        return None, []
    n_shards = math.ceil(n_train / config.shard_rows)
    shards = checkpoint(
        df.repartition(n_shards, "lot").sortWithinPartitions("lot").drop("lot")
    )

    network = Network(is_classifier, [width, *config.hidden_units, 1], [])
    whitening = _Whitening.fit(shards, width)
    state = _Adam.start(_initial_weights(network, mean, config.seed))
    history = []
    weight_history = []
    best_weights = state.weights
    best_loss = math.inf
    # Each pass evaluates its starting weights, so the final pass is evaluation only.
    for epoch in range(config.epochs + 1):
        fold_sums, next_state = _run_epoch(
            shards, network, whitening, state, config, epoch
        )
        by_fold = {
            fold: _compute_metrics(sums, is_classifier)
            for fold, sums in zip(MONITORED_FOLDS, fold_sums)
            if sums[0]
        }
        history += [
            EpochMetric(epoch, fold, *item)
            for fold, metrics in by_fold.items()
            for item in metrics.items()
        ]
        loss = by_fold.get(VALIDATION, by_fold[TRAIN])["loss"]
        if loss < best_loss:
            best_weights, best_loss = state.weights, loss
        weight_history.append(state.weights)
        state = next_state
    if is_classifier:
        history += _compute_roc_auc(shards, network, whitening, weight_history)
    return (
        Network(
            is_classifier,
            network.layer_sizes,
            whitening.absorbed_into(network, best_weights).tolist(),
        ),
        history,
    )


class _Shard(NamedTuple):
    features: np.ndarray
    truth: np.ndarray
    is_train: np.ndarray

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch], width: int) -> "_Shard":
        """Concatenate a partition's batches so that training order is independent of the Arrow batch size."""
        if not (batches := list(batches)):
            return cls(np.zeros((0, width)), np.zeros(0), np.zeros(0, bool))
        table = pa.Table.from_batches(batches)
        return cls(
            to_matrix(table["features"]),
            np.asarray(table["truth"]),
            np.asarray(table["is_train"]),
        )


class _Whitening(NamedTuple):
    """ZCA whitening: an affine transform that decorrelates the training features, with mean 0 and variance 1."""

    mean: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, shards: DataFrame, width: int) -> "_Whitening":
        def compute_gram_matrix(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            shard = _Shard.of(batches, width)
            design = np.insert(shard.features[shard.is_train], 0, 1, axis=1)
            return (design.T @ design).ravel()

        gram = sum_over_tasks(shards, compute_gram_matrix).reshape(width + 1, -1)
        mean = gram[0, 1:] / gram[0, 0]
        eigenvalues, eigenvectors = np.linalg.eigh(
            gram[1:, 1:] / gram[0, 0] - np.outer(mean, mean)
        )
        return cls(
            mean,
            eigenvectors
            / np.sqrt(np.maximum(eigenvalues, 0) + _MIN_VARIANCE)
            @ eigenvectors.T,
        )

    def apply(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) @ self.rotation

    def absorbed_into(self, network: Network, weights: np.ndarray) -> np.ndarray:
        """Return weights with the whitening fused into the first layer, for use on unwhitened features."""
        fused_weights = weights.copy()
        first_layer = network.layers(fused_weights)[0]
        first_layer[:-1] = self.rotation @ first_layer[:-1]
        first_layer[-1] -= self.mean @ first_layer[:-1]
        return fused_weights


class _Adam:
    """The Adam optimiser (Kingma and Ba, 2015). All state is in one vector so it can be averaged across tasks."""

    def __init__(self, vector: np.ndarray):
        self.vector = vector
        self.weights, self._mean, self._mean_square = np.split(vector[:-1], 3)

    @classmethod
    def start(cls, weights: np.ndarray) -> "_Adam":
        return cls(np.concatenate([weights, np.zeros(2 * len(weights) + 1)]))

    def step(self, gradient: np.ndarray, lr: float) -> None:
        self.vector[-1] += 1
        steps = self.vector[-1]
        self._mean += 0.1 * (gradient - self._mean)
        self._mean_square += 0.001 * (np.square(gradient) - self._mean_square)
        self.weights -= (
            lr
            * self._mean
            / (1 - 0.9**steps)
            / (np.sqrt(self._mean_square / (1 - 0.999**steps)) + 1e-7)
        )


def _initial_weights(network: Network, label_mean: float, seed: int) -> np.ndarray:
    """Return He-initialised weights, with the output layer set to predict the label mean."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(
        sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(network.layer_sizes))
    )
    *hidden_layers, output_layer = network.layers(weights)
    for layer in hidden_layers:
        layer[:-1] = rng.normal(0, math.sqrt(2 / (len(layer) - 1)), layer[:-1].shape)
    base_rate = min(max(label_mean, 1e-6), 1 - 1e-6)
    output_layer[-1] = (
        math.log(base_rate / (1 - base_rate)) if network.is_classifier else label_mean
    )
    return weights


def _run_epoch(
    shards: DataFrame,
    network: Network,
    whitening: _Whitening,
    state: _Adam,
    config: TrainingConfig,
    epoch: int,
) -> tuple[list[np.ndarray], _Adam]:
    """Run one epoch. Return each monitored fold's `_compute_metric_sums` before the update, and the new state."""
    lr = config.learning_rate * config.decay_per_epoch**epoch
    decay = np.full_like(state.weights, config.weight_decay)
    for layer in network.layers(decay):
        layer[-1] = 0

    def evaluate_and_train(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        adam = _Adam(state.vector.copy())
        rng = np.random.default_rng([config.seed, epoch])
        raw_features, labels, is_train = _Shard.of(batches, network.layer_sizes[0])
        features = whitening.apply(raw_features)
        outputs = network.forward(state.weights, features)[-1][:, 0]
        shuffled_indices = (
            rng.permutation(np.flatnonzero(is_train)) if epoch < config.epochs else ()
        )
        for start in range(0, len(shuffled_indices), config.batch_rows):
            indices = shuffled_indices[start : start + config.batch_rows]
            adam.step(
                network.gradient(adam.weights, features[indices], labels[indices])
                + decay * adam.weights,
                lr,
            )
        fold_sums = (
            _compute_metric_sums(network, outputs[mask], labels[mask])
            for mask in (is_train, ~is_train)
        )
        return np.concatenate([adam.vector * is_train.sum(), *fold_sums])

    weighted_state_sum, fold_sums = np.split(
        sum_over_tasks(shards, evaluate_and_train), [len(state.vector)]
    )
    return np.split(fold_sums, len(MONITORED_FOLDS)), _Adam(
        weighted_state_sum / fold_sums[0]
    )


def _compute_roc_auc(
    shards: DataFrame,
    network: Network,
    whitening: _Whitening,
    weights: Sequence[np.ndarray],
) -> list[EpochMetric]:
    """Compute ROC AUC per epoch and fold. Exact AUC needs all scores sorted, so all epochs are processed together."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_features, labels, is_train = _Shard.of(batches, network.layer_sizes[0])
        features = whitening.apply(raw_features)
        for epoch, epoch_weights in enumerate(weights):
            scores = network.activate(
                network.forward(epoch_weights, features)[-1][:, 0]
            )
            columns = [
                np.full(len(labels), epoch),
                is_train,
                labels.astype(np.int64),
                scores,
            ]
            yield pa.record_batch(
                columns, names=["epoch", "is_train", "label", "score"]
            )

    scored_df = checkpoint(
        shards.mapInArrow(
            score_partition, "epoch long, is_train boolean, label long, score double"
        )
    )
    auc_rows = compute_ranking_metrics(scored_df, ["epoch", "is_train"]).collect()
    return sorted(
        EpochMetric(
            r.epoch, TRAIN if r.is_train else VALIDATION, "roc_area", r.roc_area
        )
        for r in auc_rows
    )


def _compute_metric_sums(
    network: Network, outputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return partial sums: row count, loss, then absolute error or the actual, predicted and true positives."""
    totals = [len(labels), network.losses(outputs, labels).sum()]
    if not network.is_classifier:
        return np.array([*totals, np.abs(outputs - labels).sum()])
    is_predicted_pos = network.activate(outputs) > DECISION_THRESHOLD
    return np.array(
        [*totals, labels.sum(), is_predicted_pos.sum(), labels[is_predicted_pos].sum()]
    )


def _compute_metrics(sums: np.ndarray, is_classifier: bool) -> dict[str, float | None]:
    def safe_divide(numerator: float, denominator: float) -> float | None:
        return float(numerator / denominator) if denominator else None

    n_rows, loss = sums[0], float(sums[1] / sums[0])
    if not is_classifier:
        return {
            "loss": loss,
            "mae": safe_divide(sums[2], n_rows),
            "rmse": math.sqrt(2 * loss),
        }
    actual_pos, predicted_pos, true_pos = sums[2:]
    return {
        "loss": loss,
        "accuracy": safe_divide(
            n_rows - (actual_pos - true_pos) - (predicted_pos - true_pos), n_rows
        ),
        "precision": safe_divide(true_pos, predicted_pos),
        "recall": safe_divide(true_pos, actual_pos),
    }


register_module_by_value(__name__)
