"""A feed-forward network with ReLU hidden layers.

MLlib's perceptron has only sigmoid layers and no early stopping. This network is trained by
model averaging: in each epoch every shard runs mini-batch Adam over its own rows, starting from
the global weights, and Spark aggregates the results into the next global weights.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from clickloom.models.matrices import CHUNK_ROWS, sigmoid
from clickloom.models.quantiles import exact_quantiles
from clickloom.models.shards import Shards
from clickloom.schemas import Schema
from clickloom.session import SEED

Layers = list[tuple[np.ndarray, np.ndarray]]

_ADAM_DECAYS = (0.9, 0.999)
_ADAM_EPSILON = 1e-8
# Crawler features are thousands of times larger than normal. Clip gradients so one such row cannot dominate a step.
_MAX_GRADIENT_NORM = 5.0

_HUGE_INPUT = 2.0**400
_NEGLIGIBLE_PROBABILITY = 1e-300


@dataclass(frozen=True)
class NetworkParams:
    """Hyperparameters. Training stops once validation loss has not improved by ``min_gain`` for ``patience`` epochs.

    The validation loss is the Brier score, the mean squared error of the probabilities. Unlike log loss, it
    cannot be dominated by a single outlier such as a crawler.
    """

    hidden: tuple[int, ...] = (128, 64, 32)
    max_passes: int = 500
    batch_size: int = 200
    learning_rate: float = 1e-3
    l2: float = 1e-4
    min_gain: float = 0.002
    patience: int = 10
    seed: int = SEED


def _forward_pass(
    layers: Layers, inputs: np.ndarray, bias_scale: np.ndarray | float = 1.0
) -> list[np.ndarray]:
    """Return the inputs followed by each layer's activations. ReLU is applied to all but the last layer."""
    activations = [inputs]
    for layer_no, (weights, biases) in enumerate(layers, 1):
        values = activations[-1] @ weights
        values += biases * bias_scale
        activations.append(
            values if layer_no == len(layers) else np.maximum(values, 0, out=values)
        )
    return activations


class Network:
    """A fitted network, stored as one row per layer. Weight ``i * n_out + j`` connects input i to output j."""

    SCHEMA = Schema(
        layer_no="bigint",
        n_in="int",
        n_out="int",
        weights="array<double>",
        biases="array<double>",
    )

    def __init__(self, records: Sequence[Mapping], n_features: int):
        self.records = sorted(records, key=lambda layer: layer["layer_no"])
        self._layers: Layers = []
        width = n_features
        for layer in self.records:
            weights = np.array(layer["weights"], float)
            biases = np.array(layer["biases"], float)
            if (layer["n_in"], weights.size, biases.size) != (
                width,
                width * layer["n_out"],
                layer["n_out"],
            ):
                raise ValueError(
                    f"layer {layer['layer_no']} does not fit its {width} inputs"
                )
            self._layers.append((weights.reshape(width, -1), biases))
            width = layer["n_out"]
        if not self._layers or width != 1:
            raise ValueError("the network must end in a single output")

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        # Matrix products round differently in a partial last tile. Padding gives every row the
        # same arithmetic, so identical features get identical scores regardless of row position.
        padded = np.pad(features, ((0, -len(features) % CHUNK_ROWS), (0, 0)))
        # ReLU outputs scale linearly when inputs and biases are scaled together, so rows that
        # would overflow are computed at a smaller scale.
        may_overflow = np.abs(padded).max(axis=1, keepdims=True) > _HUGE_INPUT
        scale = (
            np.where(may_overflow, 1 / _HUGE_INPUT, 1.0) if may_overflow.any() else 1.0
        )
        with np.errstate(over="ignore"):
            margin = _forward_pass(self._layers, padded * scale, scale)[-1] / scale
        probability = sigmoid(margin[: len(features), 0])
        return np.where(probability < _NEGLIGIBLE_PROBABILITY, 0.0, probability)


class NetworkFit(NamedTuple):
    """The network with the lowest validation loss, and the validation loss before each epoch."""

    network: Network | None
    losses: list[float]


class _Examples(NamedTuple):
    number: int
    inputs: np.ndarray
    labels: np.ndarray
    held_back: np.ndarray


class _Adam(NamedTuple):
    """Adam optimiser state: the flattened parameters, moment estimates and step count."""

    parameters: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    steps: float

    def step(self, gradient: np.ndarray, learning_rate: float) -> "_Adam":
        (beta1, beta2), steps = _ADAM_DECAYS, self.steps + 1
        mean = beta1 * self.mean + (1 - beta1) * gradient
        square = beta2 * self.square + (1 - beta2) * gradient**2
        step_size = learning_rate * np.sqrt(1 - beta2**steps) / (1 - beta1**steps)
        return _Adam(
            self.parameters - step_size * mean / (np.sqrt(square) + _ADAM_EPSILON),
            mean,
            square,
            steps,
        )


def _unflatten_parameters(parameters: np.ndarray, widths: Sequence[int]) -> Layers:
    """Return per-layer views of a flat vector that holds each layer's weights followed by its biases."""
    end_offsets = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(widths)])
    matrices = map(
        np.reshape,
        np.split(parameters, end_offsets[:-1]),
        [(-1, n_out) for n_out in widths[1:]],
    )
    return [(matrix[:-1], matrix[-1]) for matrix in matrices]


def _init_adam_state(widths: Sequence[int], seed: int) -> _Adam:
    rng = np.random.default_rng(seed)
    parameters = np.concatenate(
        [
            rng.uniform(-1, 1, (n_in + 1) * n_out) * np.sqrt(6 / (n_in + n_out))
            for n_in, n_out in pairwise(widths)
        ]
    )
    return _Adam(parameters, np.zeros_like(parameters), np.zeros_like(parameters), 0)


def loss_gradient(
    layers: Layers, inputs: np.ndarray, labels: np.ndarray, l2: float
) -> np.ndarray:
    """Return the gradient of the L2-regularised mean log loss, in flattened parameter order."""
    *layer_inputs, margin = _forward_pass(layers, inputs)
    error = sigmoid(margin) - labels[:, None]
    gradients = []
    for (weights, _), layer_input in zip(
        reversed(layers), reversed(layer_inputs), strict=True
    ):
        gradients += [error.sum(axis=0), (layer_input.T @ error + l2 * weights).ravel()]
        error = (error @ weights.T) * (layer_input > 0)
    return np.concatenate(gradients[::-1]) / len(inputs)


def _build_shard_examples(
    centre: np.ndarray, spread: np.ndarray, number: int, matrix: np.ndarray
) -> _Examples:
    return _Examples(
        number,
        (matrix[:, :-2] - centre) / spread,
        matrix[:, -2].copy(),
        matrix[:, -1] > 0,
    )


def _run_epoch(
    params: NetworkParams,
    widths: Sequence[int],
    number: int,
    state: _Adam,
    shard: _Examples,
) -> list:
    """Evaluate the global weights on the shard's validation rows, then train on its remaining rows."""
    margin = _forward_pass(
        _unflatten_parameters(state.parameters, widths), shard.inputs[shard.held_back]
    )[-1]
    loss = np.square(
        sigmoid(np.nan_to_num(margin[:, 0])) - shard.labels[shard.held_back]
    ).sum()
    train_indices = np.random.default_rng(
        [params.seed, number, shard.number]
    ).permutation(np.flatnonzero(~shard.held_back))
    for start in range(0, len(train_indices), params.batch_size):
        batch = train_indices[start : start + params.batch_size]
        layers = _unflatten_parameters(state.parameters, widths)
        gradient = loss_gradient(
            layers, shard.inputs[batch], shard.labels[batch], params.l2
        )
        if np.isfinite(norm := np.linalg.norm(gradient)):
            state = state.step(
                gradient / max(norm / _MAX_GRADIENT_NORM, 1), params.learning_rate
            )
    return [loss, *(len(train_indices) * component for component in state)]


def _robust_scale(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's median and a quantile-based scale that is robust to outliers."""
    minimum, p05, median, p95, maximum = exact_quantiles(
        df, columns, [0, 0.05, 0.5, 0.95, 1]
    )
    return median, np.select(
        [p95 > p05, maximum > minimum], [(p95 - p05) / 3, maximum - minimum], 1.0
    )


def _export_network(layers: Layers, centre: np.ndarray, spread: np.ndarray) -> Network:
    """Fold the input scaling into the first layer, so that the network takes raw features."""
    weights, biases = layers[0]
    unscaled = [
        (weights / spread[:, None], biases - (centre / spread) @ weights),
        *layers[1:],
    ]
    rows = (
        (layer_no, *w.shape, w.ravel().tolist(), b.tolist())
        for layer_no, (w, b) in enumerate(unscaled)
    )
    return Network(
        [dict(zip(Network.SCHEMA, row, strict=True)) for row in rows], len(centre)
    )


def fit_network(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    label: str = "label",
    params: NetworkParams = NetworkParams(),
) -> NetworkFit:
    """Train a network with early stopping, using the ``held_back`` rows as the validation set.

    The network is None unless the training rows contain both classes. ``df`` is read several times.
    """
    n_rows, n_validation, n_classes = df.selectExpr(
        "count(*)",
        "count_if(held_back)",
        f"size(collect_set(if(held_back, NULL, {label})))",
    ).first()
    if n_classes < 2:
        return NetworkFit(None, [])
    centre, spread = _robust_scale(df, columns)
    widths = (len(columns), *params.hidden, 1)
    state = best_state = _init_adam_state(widths, params.seed)
    losses = []
    target_loss = np.inf
    last_improved_epoch = 0
    with Shards(
        df,
        n_rows,
        [key],
        [*columns, label, "int(held_back)"],
        partial(_build_shard_examples, centre, spread),
    ) as shards:
        for epoch in range(params.max_passes + 1):
            loss, *weighted_sums = shards.total(
                partial(_run_epoch, params, widths, epoch, state)
            )
            losses.append(float(loss) / max(n_validation, 1))
            if losses[-1] == min(losses):
                best_state = state
            if losses[-1] < target_loss:
                target_loss, last_improved_epoch = losses[-1] - params.min_gain, epoch
            elif epoch - last_improved_epoch >= params.patience:
                break
            state = _Adam(*(total / (n_rows - n_validation) for total in weighted_sums))
    return NetworkFit(
        _export_network(
            _unflatten_parameters(best_state.parameters, widths), centre, spread
        ),
        losses,
    )
