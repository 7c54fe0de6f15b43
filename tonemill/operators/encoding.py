"""Convert text columns to token ids, padded examples and embeddings.

Tokenization and embedding run in one Arrow stage on the existing partitions. The alternative,
exploding every text into tokens and joining them to the vocabulary, would shuffle a hundred times
as many rows as the corpus has. Null texts produce null outputs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    least,
    lit,
    posexplode,
    size,
    transform,
)

from tonemill.functions.arrays import (
    split_by_lengths,
    from_matrix,
    filter_values,
    flatten_with_lengths,
)
from tonemill.functions.tokens import attention_mask, pad, truncate
from tonemill.models.encoders import Encoder
from tonemill.models.transformer import TransformerEncoder
from tonemill.models.vocabulary import MAX_LENGTH, Vocabulary
from tonemill.session import parallelism

# Maps padded ids and attention masks, both (batch, length), to states (batch, length, width).
SequenceEncoder = Callable[[np.ndarray, np.ndarray], np.ndarray]


def token_ids(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Tokenize a text into subword ids, without truncating or adding ``[CLS]`` and ``[SEP]``."""

    @arrow_udf("array<bigint>")
    def tokenize(texts: pa.Array) -> pa.Array:
        indexes, lengths = flatten_with_lengths(vocabulary.pieces(texts))
        return split_by_lengths(vocabulary.ids[indexes], lengths, texts.is_null())

    return tokenize(text)


def encode(
    texts: DataFrame, vocabulary: Vocabulary, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Replace ``text`` with unpadded ``input_ids``, ``n_tokens`` and a ``truncated`` flag."""
    tokenized = texts.withColumn("_pieces", token_ids("text", vocabulary))
    return _add_special_tokens(tokenized.drop("text"), vocabulary, max_length)


def encode_batches(
    batches: DataFrame, vocabulary: Vocabulary, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Explode each ``texts`` batch into examples indexed by ``pos``, padded to the batch's longest.

    Each batch is tokenized before it is exploded, so finding its longest text needs no shuffle.
    """

    @arrow_udf("array<array<bigint>>")
    def tokenize(text_lists: pa.Array) -> pa.Array:
        indexes, lengths = flatten_with_lengths(vocabulary.pieces(text_lists.flatten()))
        ids_per_text = split_by_lengths(vocabulary.ids[indexes], lengths)
        return split_by_lengths(
            ids_per_text, text_lists.value_lengths().fill_null(0).to_numpy()
        )

    pad_length = least(array_max(transform("_lists", size)) + 2, lit(max_length))
    tokenized = (
        batches.withColumn("_lists", tokenize.asNondeterministic()("texts"))
        .withColumn("_longest", pad_length)
        .select("*", posexplode("_lists").alias("pos", "_pieces"))
        .withColumn("pos", col("pos").cast("bigint"))
    )
    padded = pad_fixed(
        _add_special_tokens(tokenized, vocabulary, max_length),
        vocabulary,
        col("_longest"),
    )
    return padded.drop("texts", "_lists", "_longest")


def pad_fixed(
    encoded: DataFrame, vocabulary: Vocabulary, length: Column | int = MAX_LENGTH
) -> DataFrame:
    """Pad ``input_ids`` to a given length, and add the ``attention_mask``."""
    return encoded.withColumns(
        {
            "input_ids": pad(col("input_ids"), vocabulary.pad_id, lit(length)),
            "attention_mask": attention_mask(col("n_tokens"), lit(length)),
        }
    )


def pad_longest(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pad all rows to the longest sequence. Materialize ``encoded`` first, as it is read twice."""
    return pad_fixed(encoded, vocabulary, encoded.select(F.max("n_tokens")).scalar())


def token_indexes(text: Column | str, encoder: Encoder) -> Column:
    """Tokenize a text into the encoder's input indexes, for fine-tuning the encoder."""

    @arrow_udf("array<int>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return encoder.encode(texts)

    return tokenize(text)


def repartition_for_encoder(texts: DataFrame, encoder: Encoder) -> DataFrame:
    """Repartition evenly across all cores for a transformer encoder; otherwise do nothing.

    Running a transformer costs far more than a shuffle, and a scan may have only a few partitions.
    """
    if not isinstance(encoder, TransformerEncoder):
        return texts
    n_tasks = parallelism(texts.sparkSession)
    return texts.repartition(
        n_tasks - n_tasks % texts.sparkSession.sparkContext.defaultParallelism
    )


def text_vector(text: Column | str, encoder: Encoder) -> Column:
    """Compute the encoder's embedding for a text."""

    @arrow_udf("array<double>")
    def embed(texts: pa.Array) -> pa.Array:
        return from_matrix(encoder.embed(encoder.encode(texts)), texts.is_null())

    return embed(text)


def token_vector(encoder: Encoder) -> Column:
    """Embed the unmasked tokens of ``input_ids``, or all tokens if ``attention_mask`` is null."""

    @arrow_udf("array<double>")
    def embed(input_ids: pa.Array, masks: pa.Array) -> pa.Array:
        is_unmasked = np.repeat(masks.is_null(), input_ids.value_lengths())
        is_unmasked[~is_unmasked] = masks.flatten().to_numpy() != 0
        tokens = encoder.vocabulary.indexes_of(filter_values(input_ids, is_unmasked))
        return from_matrix(encoder.embed(tokens))

    return embed("input_ids", "attention_mask")


def first_token_state(
    text: Column | str,
    vocabulary: Vocabulary,
    load_encoder: Callable[[], SequenceEncoder],
    batch_size: int = 64,
    max_length: int = MAX_LENGTH,
) -> Column:
    """Return the first token's hidden state from any sequence encoder, such as an ONNX session.

    ``load_encoder`` runs once per task. Texts are batched by length to minimize padding.
    """

    def embed_batch(encoder: SequenceEncoder, tokens: pa.ListArray) -> np.ndarray:
        indexes, lengths = flatten_with_lengths(tokens)
        mask = np.arange(lengths.max()) < lengths[:, None]
        input_ids = np.full(mask.shape, vocabulary.pad_id, np.int64)
        input_ids[mask] = vocabulary.ids[indexes]
        states = np.asarray(encoder(input_ids, mask.astype(np.int64)))
        if states.ndim != 3 or states.shape[:2] != mask.shape:
            raise ValueError(
                f"the encoder must return one state per text and position, {mask.shape} by width, "
                f"but returned the shape {states.shape}"
            )
        return states[:, 0].astype(float)

    @arrow_udf("array<double>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder()
        for texts in batches:
            tokens = vocabulary.frame(vocabulary.pieces(texts), max_length)
            order = np.argsort(tokens.value_lengths())
            groups = np.split(order, range(batch_size, len(order), batch_size))
            states = np.concatenate(
                [embed_batch(encoder, tokens.take(group)) for group in groups]
            )
            yield from_matrix(states[np.argsort(order)], texts.is_null())

    return embed(text)


def _add_special_tokens(
    tokenized: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    tokens = col("_pieces")
    input_ids = truncate(tokens, vocabulary.start_id, vocabulary.end_id, max_length)
    return (
        tokenized.withColumns(
            {"input_ids": input_ids, "truncated": size(tokens) > max_length - 2}
        )
        .withColumn("n_tokens", size("input_ids"))
        .drop("_pieces")
    )
