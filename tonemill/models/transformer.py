"""A pretrained transformer encoder with first-token ([CLS]) pooling.

Weights are stored as a table of named modules. Sequences are never padded, so their cost depends
only on their own length, and the last layer is computed for the first token only. Every operation
returns its output together with a backward function that backpropagates a gradient through it.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tonemill.functions.arrays import flatten_with_lengths
from tonemill.models.encoders import Backward, MeanEncoder, Parameters, TrainableEncoder
from tonemill.sources.tables import collect_bounded

HEAD_WIDTH = 16
HIDDEN = "hidden"

_MAX_MODULES = 1_000
_TOKENS_PER_PACK = 1024
_LAYER_NORM_EPS = 1e-12
# Softmax denominators within this factor of 1 are numerically safe even in single precision.
_MAX_SOFTMAX_SUM = 1e20
# NumPy has no erf, so GELU is approximated by Taylor expansions around grid points.
_GRID_REACH, _POINTS_PER_UNIT = 9, 512

_LayerOutput = tuple[np.ndarray, Callable[[np.ndarray, Parameters], np.ndarray]]


@dataclass(frozen=True, eq=False)
class TransformerEncoder(TrainableEncoder):
    """Self-attention and feed-forward sublayers, each with a residual connection and layer norm.

    The layers compute in ``precision``, but parameters and results are always float64.
    In single precision, short sequences are packed together and can affect each other's rounding.
    """

    kind = "transformer"

    precision: type[np.floating] = np.float64

    @classmethod
    def from_table(cls, pretrained: MeanEncoder, modules: DataFrame) -> Self:
        """Build an encoder from pretrained embeddings and ``name, weights, bias`` rows.

        Raises ``ValueError`` if a module is missing or has the wrong shape.
        """
        table = collect_bounded(
            modules.select("name", "weights", "bias"), _MAX_MODULES, "modules"
        )
        return cls.over(pretrained, {row["name"]: row for row in table.to_pylist()})

    @classmethod
    def over(cls, pretrained: MeanEncoder, modules: dict[str, dict]) -> Self:
        """Like ``from_table``, but take a dict of module name to ``weights`` and ``bias``."""
        if pretrained.width % min(pretrained.width, HEAD_WIDTH):
            raise ValueError(
                f"embeddings must divide into attention heads of {HEAD_WIDTH}"
            )
        layers = {
            name.partition(".")[0] for name in modules if name.startswith("layer")
        }
        shapes = module_shapes(
            pretrained.width, max(len(layers), 1), pretrained.max_length
        )
        parameters = dict(pretrained.parameters)
        for name, (n_rows, n_columns, n_biases) in shapes.items():
            if name not in modules:
                raise ValueError(f"the encoder lacks the module {name}")
            weights = modules[name]["weights"]
            bias = modules[name]["bias"]
            if [*map(len, weights), len(bias)] != [*[n_columns] * n_rows, n_biases]:
                raise ValueError(
                    f"{name} needs {n_rows} rows of {n_columns} and {n_biases} biases"
                )
            parameters[f"{name}.weights"] = np.array(weights, float)
            parameters[f"{name}.bias"] = np.array(bias, float)
        return cls(pretrained.vocabulary, parameters, pretrained.max_length)

    @property
    def modules(self) -> dict[str, dict]:
        """Each module's ``weights`` and ``bias`` as lists, keyed by module name."""
        names = [
            name.removesuffix(".bias")
            for name in self.parameters
            if name.endswith(".bias")
        ]
        return {
            name: {
                key: self.parameters[f"{name}.{key}"].tolist()
                for key in ("weights", "bias")
            }
            for name in names
        }

    def with_hidden_layer(self, weights: np.ndarray, bias: np.ndarray) -> Self:
        """Return a copy with a dense ReLU layer on top of the first token's hidden state."""
        hidden_params = {f"{HIDDEN}.weights": weights, f"{HIDDEN}.bias": bias}
        return replace(self, parameters=self.parameters | hidden_params)

    def embed(self, tokens: pa.ListArray) -> np.ndarray:
        params = self._working_parameters()
        vectors = (self._read(params, pack)[0] for pack in self._packs(tokens))
        return np.vstack([np.empty((0, self.width)), *vectors])

    def forward(self, tokens: pa.ListArray) -> tuple[np.ndarray, Backward]:
        params = self._working_parameters()
        vectors, backward_fns = zip(
            *(self._read(params, pack) for pack in self._packs(tokens))
        )

        def backward(d_out: np.ndarray) -> tuple[Parameters, Iterable[np.ndarray]]:
            grads = {
                name: np.zeros(array.shape, self.precision)
                for name, array in params.items()
            }
            d_packs = (
                d_out[span].astype(self.precision)
                for span in _sequence_slices(map(len, vectors))
            )
            d_tokens = [fn(d_pack, grads) for fn, d_pack in zip(backward_fns, d_packs)]
            return grads, np.vstack(d_tokens).T

        return np.vstack(vectors, dtype=float), backward

    def _working_parameters(self) -> Parameters:
        return {
            name: x.astype(self.precision) for name, x in self.dense_parameters.items()
        }

    def _packs(self, tokens: pa.ListArray) -> Iterator[list[np.ndarray]]:
        """Pack consecutive sequences together to amortize the overhead of each array operation."""
        pack, n_tokens = [], 0
        max_tokens = 0 if self.precision == np.float64 else _TOKENS_PER_PACK
        for sequence in _split_sequences(tokens):
            if pack and n_tokens + len(sequence) > max_tokens:
                yield pack
                pack, n_tokens = [], 0
            pack.append(sequence)
            n_tokens += len(sequence)
        if pack:
            yield pack

    def _read(self, params: Parameters, sequences: list[np.ndarray]) -> _LayerOutput:
        n_layers = sum(name.endswith("query.bias") for name in params)
        spans = _sequence_slices(map(len, sequences))
        embedded = self.parameters["embeddings"].take(np.concatenate(sequences), axis=0)
        inputs = embedded.astype(self.precision, copy=False)
        for span, sequence in zip(spans, sequences):
            inputs[span] += params["positions.weights"][: len(sequence)]
        steps = [_layer_norm(params, "input_norm", inputs)]
        for i in range(1, n_layers + 1):
            steps.append(
                _attention(params, f"layer{i}", steps[-1][0], spans, i == n_layers)
            )
            steps.append(_feed_forward(params, f"layer{i}", steps[-1][0]))
        if f"{HIDDEN}.bias" in params:
            steps.append(_dense(params, HIDDEN, steps[-1][0]))
            relu_mask = steps[-1][0] > 0
            steps.append((steps[-1][0] * relu_mask, lambda d_out, _: d_out * relu_mask))

        def backward(d_out: np.ndarray, grads: Parameters) -> np.ndarray:
            for _, step_backward in reversed(steps):
                d_out = step_backward(d_out, grads)
            for span, sequence in zip(spans, sequences):
                grads["positions.weights"][: len(sequence)] += d_out[span]
            return d_out

        return steps[-1][0], backward


def module_shapes(
    width: int, n_layers: int, max_length: int
) -> dict[str, tuple[int, int, int]]:
    """Return the expected ``(n_rows, n_columns, n_biases)`` of each module."""
    norm = 1, width, width
    layer = dict.fromkeys(("query", "key", "value", "merge"), (width, width, width)) | {
        "attention_norm": norm,
        "expand": (4 * width, width, 4 * width),
        "reduce": (width, 4 * width, width),
        "output_norm": norm,
    }
    stacked = {
        f"layer{n + 1}.{name}": layer[name] for n in range(n_layers) for name in layer
    }
    return {"positions": (max_length, width, 0), "input_norm": norm, **stacked}


def _split_sequences(tokens: pa.ListArray) -> list[np.ndarray]:
    indexes, lengths = flatten_with_lengths(tokens)
    return np.split(indexes, np.cumsum(lengths))[:-1]


def _sequence_slices(lengths: Iterable[int]) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(accumulate(lengths, initial=0))]


def _attention(
    params: Parameters,
    layer: str,
    states: np.ndarray,
    spans: list[slice],
    cls_only: bool,
) -> _LayerOutput:
    """Apply multi-head self-attention within each sequence, for all tokens or only the first."""
    head_width = min(HEAD_WIDTH, states.shape[1])
    q_rows = np.array([span.start for span in spans]) if cls_only else slice(None)
    q_spans = _sequence_slices([1] * len(spans)) if cls_only else spans

    def split_heads(rows: np.ndarray) -> np.ndarray:
        return rows.reshape(len(rows), -1, head_width).swapaxes(0, 1)

    def merge_heads(sequences: Iterable[np.ndarray]) -> np.ndarray:
        return (
            np.concatenate(sequences, axis=1)
            .swapaxes(0, 1)
            .reshape(-1, states.shape[1])
        )

    q, query_backward = _dense(params, f"{layer}.query", states[q_rows])
    k, key_backward = _dense(params, f"{layer}.key", states)
    v, value_backward = _dense(params, f"{layer}.value", states)
    q, k, v = split_heads(q / math.sqrt(head_width)), split_heads(k), split_heads(v)
    context, backward_fns = zip(
        *(
            _attend(q[:, q_span], k[:, span], v[:, span])
            for q_span, span in zip(q_spans, spans)
        )
    )
    merged, merge_backward = _dense(params, f"{layer}.merge", merge_heads(context))
    outputs, norm_backward = _layer_norm(
        params, f"{layer}.attention_norm", states[q_rows] + merged
    )

    def backward(d_out: np.ndarray, grads: Parameters) -> np.ndarray:
        d_residual = norm_backward(d_out, grads)
        d_context = split_heads(merge_backward(d_residual, grads))
        d_sequences = (
            fn(d_context[:, q_span]) for fn, q_span in zip(backward_fns, q_spans)
        )
        d_q, d_k, d_v = map(merge_heads, zip(*d_sequences))
        d_states = key_backward(d_k, grads) + value_backward(d_v, grads)
        d_states[q_rows] += d_residual + query_backward(
            d_q / math.sqrt(head_width), grads
        )
        return d_states

    return outputs, backward


def _attend(
    queries: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[np.ndarray, ...]]]:
    """Return one sequence's per-head attention output and a backward function for all inputs."""
    weights, totals = _attention_weights(queries, keys)
    context = weights @ values / totals

    def backward(d_out: np.ndarray) -> tuple[np.ndarray, ...]:
        d_scaled = d_out / totals
        d_scores = d_scaled @ values.mT
        d_scores -= np.einsum("hij,hij->hi", d_scaled, context)[:, :, None]
        d_scores *= weights
        return d_scores @ keys, d_scores.mT @ queries, weights.mT @ d_scaled

    return context, backward


def _attention_weights(
    queries: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's unnormalized attention weights and softmax denominator.

    The weight matrix is quadratic in sequence length, so each pass over it is expensive. The
    maximum score is subtracted only if the exponentials risk overflow or underflow.
    """
    weights = queries @ keys.mT
    ones = np.ones((keys.shape[1], 1), keys.dtype)
    with np.errstate(over="ignore", invalid="ignore"):
        totals = np.exp(weights, out=weights) @ ones
    if not 1 / _MAX_SOFTMAX_SUM < totals.min() <= totals.max() < _MAX_SOFTMAX_SUM:
        weights = queries @ keys.mT
        weights -= weights.max(axis=2, keepdims=True)
        totals = np.exp(weights, out=weights) @ ones
    return weights, totals


def _feed_forward(params: Parameters, layer: str, states: np.ndarray) -> _LayerOutput:
    expanded, expand_backward = _dense(params, f"{layer}.expand", states)
    activations, gelu_grad = _gelu(expanded)
    reduced, reduce_backward = _dense(params, f"{layer}.reduce", activations)
    outputs, norm_backward = _layer_norm(
        params, f"{layer}.output_norm", states + reduced
    )

    def backward(d_out: np.ndarray, grads: Parameters) -> np.ndarray:
        d_residual = norm_backward(d_out, grads)
        return d_residual + expand_backward(
            reduce_backward(d_residual, grads) * gelu_grad(), grads
        )

    return outputs, backward


def _gelu(inputs: np.ndarray) -> tuple[np.ndarray, Callable[[], np.ndarray]]:
    """Return the GELU activations, ``x * normal_cdf(x)``, and a function for their derivative."""
    positions = inputs * _POINTS_PER_UNIT
    positions += _GRID_REACH * _POINTS_PER_UNIT + 0.5
    grid_indexes = positions.astype(np.intp)
    terms = [row.take(grid_indexes, mode="clip") for row in _GELU[inputs.dtype.type]]
    for higher, lower in pairwise(terms):
        lower += np.multiply(higher, inputs, out=positions)

    def compute_derivative() -> np.ndarray:
        total = terms[0]
        for term in terms[1:-1]:
            total = total * inputs
            total += term
        return total

    return terms[-1], compute_derivative


def _gelu_polynomials(precision: type[np.floating]) -> np.ndarray:
    """Return GELU polynomial coefficients, one column per grid point, highest power first.

    The approximation is cubic for float64 (accurate to 1e-12) and linear otherwise (1e-6).
    """
    max_index = _GRID_REACH * _POINTS_PER_UNIT
    z = np.arange(-max_index, max_index + 1) / _POINTS_PER_UNIT
    cdf = np.array([math.erfc(-point / math.sqrt(2)) / 2 for point in z])
    pdf = np.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    # The boundary polynomials also apply to all inputs outside the grid.
    cdf[[0, -1]], pdf[[0, -1]] = (0, 1), 0
    taylor_coeffs = [pdf * z * (z * z - 4) / 6, pdf * (1 - z * z / 2), cdf + z * pdf]
    terms = np.array([*taylor_coeffs, z * cdf])[0 if precision == np.float64 else 2 :]
    for end in range(len(terms), 1, -1):
        for i in range(1, end):
            terms[i] -= z * terms[i - 1]
    return terms.astype(precision)


_GELU = {
    precision: _gelu_polynomials(precision) for precision in (np.float32, np.float64)
}


def _dense(params: Parameters, name: str, inputs: np.ndarray) -> _LayerOutput:
    def backward(d_out: np.ndarray, grads: Parameters) -> np.ndarray:
        grads[f"{name}.weights"] += d_out.T.dot(inputs)
        grads[f"{name}.bias"] += _column_sums(d_out)
        return d_out.dot(params[f"{name}.weights"])

    outputs = inputs.dot(params[f"{name}.weights"].T)
    outputs += params[f"{name}.bias"]
    return outputs, backward


def _layer_norm(params: Parameters, name: str, inputs: np.ndarray) -> _LayerOutput:
    mean = np.full((inputs.shape[1], 1), 1 / inputs.shape[1], inputs.dtype)
    normed = inputs - inputs.dot(mean)
    inv_std = 1 / np.sqrt(np.square(normed).dot(mean) + _LAYER_NORM_EPS)
    normed *= inv_std

    def backward(d_out: np.ndarray, grads: Parameters) -> np.ndarray:
        grads[f"{name}.weights"] += _column_sums(d_out * normed)
        grads[f"{name}.bias"] += _column_sums(d_out)
        d_normed = d_out * params[f"{name}.weights"]
        return (
            d_normed - d_normed.dot(mean) - normed * (d_normed * normed).dot(mean)
        ) * inv_std

    return normed * params[f"{name}.weights"] + params[f"{name}.bias"], backward


def _column_sums(rows: np.ndarray) -> np.ndarray:
    """Sum each column with a dot product, several times faster than ``sum`` on rows this short."""
    return np.ones(len(rows), rows.dtype).dot(rows)
