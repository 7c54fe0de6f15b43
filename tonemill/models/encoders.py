"""Encoders that map a text's tokens to a fixed-size vector.

An encoder is small and of fixed size, so it is shipped to the tasks and applied to one Arrow
batch at a time. Its input is a list of vocabulary indexes per text, boundary tokens included.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from tonemill.functions.arrays import starts, flatten_with_lengths, to_matrix
from tonemill.models.vocabulary import MAX_LENGTH, Vocabulary
from tonemill.sources.tables import collect_bounded

Parameters = dict[str, np.ndarray]
# Maps the output gradient to the gradients of the dense parameters and of each token's embedding.
# The embedding gradient is yielded column by column to avoid holding all of it in memory.
Backward = Callable[[np.ndarray], tuple[Parameters, Iterable[np.ndarray]]]

MAX_EMBEDDINGS = 131_072
MAX_WIDTH = 1024
ATTENTION_TEMPERATURE = 128.0

_TEXT_BATCH_SIZE = 256


@dataclass(frozen=True, eq=False)
class Encoder(ABC):
    """Base encoder with a vocabulary, a maximum sequence length and named parameter arrays."""

    kind: ClassVar[str]

    vocabulary: Vocabulary
    parameters: Parameters
    max_length: int = MAX_LENGTH

    @property
    def width(self) -> int:
        """The dimension of the output vectors."""
        return self.parameters["embeddings"].shape[1]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Tokenise full texts, then truncate them and add boundary tokens within ``max_length``."""
        return self.vocabulary.frame(self.vocabulary.pieces(texts), self.max_length)

    def with_parameters(self, parameters: Parameters) -> Self:
        """Return a copy with the given parameters replaced. Unknown names are ignored."""
        updated = {
            name: parameters.get(name, old) for name, old in self.parameters.items()
        }
        return replace(self, parameters=updated)

    @abstractmethod
    def embed(self, tokens: pa.ListArray) -> np.ndarray:
        """Return one vector per text, independent of the other texts in the batch."""


class TrainableEncoder(Encoder):
    """An encoder whose parameters can be fine-tuned."""

    @property
    def dense_parameters(self) -> Parameters:
        """The parameters that receive a gradient from every text: all except the embeddings."""
        return {
            name: array
            for name, array in self.parameters.items()
            if name != "embeddings"
        }

    @abstractmethod
    def forward(self, tokens: pa.ListArray) -> tuple[np.ndarray, Backward]:
        """Return the vectors and a function to backpropagate their gradient to the parameters."""

    def embed(self, tokens: pa.ListArray) -> np.ndarray:
        offsets = range(0, len(tokens), _TEXT_BATCH_SIZE)
        blocks = [
            self.forward(tokens.slice(start, _TEXT_BATCH_SIZE))[0] for start in offsets
        ]
        return np.concatenate([np.empty((0, self.width)), *blocks])


class MeanEncoder(TrainableEncoder):
    """Encodes a text by mean pooling its token embeddings."""

    kind = "mean"

    @classmethod
    def from_table(cls, wordpieces: DataFrame, max_length: int = MAX_LENGTH) -> Self:
        """Load pretrained embeddings from a table with columns ``token_id, token, embedding``."""
        embedding = when(size("embedding") <= MAX_WIDTH, col("embedding")).alias(
            "embedding"
        )
        df = wordpieces.select("token_id", "token", embedding)
        table = collect_bounded(df, MAX_EMBEDDINGS, "embeddings").sort_by("token_id")
        vocabulary = Vocabulary(table)
        embeddings = table["embedding"].combine_chunks()
        if embeddings.null_count or len(embeddings.value_lengths().unique()) > 1:
            raise ValueError(
                f"embeddings must all have one width, of at most {MAX_WIDTH}"
            )
        return cls(
            vocabulary, {"embeddings": to_matrix(embeddings).astype(float)}, max_length
        )

    def forward(self, tokens: pa.ListArray) -> tuple[np.ndarray, Backward]:
        embeddings = self.parameters["embeddings"]
        indexes, lengths = flatten_with_lengths(tokens)
        ones = np.ones(lengths.max())
        sums = [
            ones[:length] @ embeddings.take(indexes[start : start + length], axis=0)
            for start, length in zip(starts(lengths).tolist(), lengths.tolist())
        ]

        def backward(gradient: np.ndarray) -> tuple[Parameters, Iterable[np.ndarray]]:
            return {}, (column.repeat(lengths) for column in gradient.T / lengths)

        return np.array(sums) / lengths[:, None], backward


class HashedEncoder(Encoder):
    """Encodes a text as a unit-norm vector of hashed token counts. Requires no pretraining."""

    kind = "hashed"

    @classmethod
    def over(
        cls, vocabulary: Vocabulary, width: int = 256, max_length: int = 2**31 - 1
    ) -> Self:
        """Create an encoder with ``width`` hash buckets. By default, texts are not truncated."""
        return cls(
            vocabulary, {"buckets": np.arange(len(vocabulary)) % width}, max_length
        )

    @property
    def width(self) -> int:
        return int(self.parameters["buckets"].max()) + 1

    def embed(self, tokens: pa.ListArray) -> np.ndarray:
        indexes, lengths = flatten_with_lengths(tokens)
        n_texts, width = len(lengths), self.width
        bins = (
            np.repeat(np.arange(n_texts) * width, lengths)
            + self.parameters["buckets"][indexes]
        )
        counts = np.bincount(bins, minlength=n_texts * width).reshape(n_texts, width)
        return np.sqrt(counts / lengths[:, None])


def attention_layer(
    encoder: MeanEncoder,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a sequence encoder that takes padded IDs and attention masks, like an exported model.

    Each hidden state is the token's embedding plus the attention output of the first position.
    """
    token_ids = encoder.vocabulary.ids
    embeddings = encoder.parameters["embeddings"]

    def compute_hidden_states(
        input_ids: np.ndarray, attention_mask: np.ndarray
    ) -> np.ndarray:
        inputs = embeddings[token_ids.searchsorted(input_ids)]
        scores = (inputs @ inputs[:, 0, :, None])[:, :, 0] / ATTENTION_TEMPERATURE
        scores[attention_mask == 0] = -np.inf
        attention = np.exp(scores - scores.max(axis=1, keepdims=True))
        attention /= attention.sum(axis=1, keepdims=True)
        inputs += attention[:, None, :] @ inputs
        return inputs

    return compute_hidden_states
