"""SentencePiece encoding and decoding of a corpus, without a shuffle."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.functions.arrays import (
    flat_map,
    split_by_lengths,
    filter_values,
    positions_in_lists,
    flatten_with_lengths,
)
from tonemill.llm.hashed_words import as_strings, slice_by_size, slice_texts
from tonemill.llm.piece_lattice import Lattice
from tonemill.sources import files

DEFAULT_MODEL = "piece_bpe_32k.model"

_WORD_BOUNDARY_MARKER = "▁"
_MAX_MODEL_BYTES = 64 << 20
# Encoding uses tens of bytes of memory per character, so batches are processed in slices.
_SLICE_BYTES = 1 << 20
_SLICE_IDS = 2 << 20
_MAX_REMEMBERED_BYTES = 24 << 20


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a model file as bytes. Defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``."""
    if path is None:
        path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    model = files.read_bytes(spark, path)
    if len(model) > _MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to send to every task")
    return model


def encode(docs: DataFrame, model: bytes, verify: bool = False) -> DataFrame:
    """Tokenize each input row's full text, returning ``doc_id``, token ``ids`` and ``n_tokens``.

    The ids match those of the ``sentencepiece`` package without BOS or EOS tokens, except that
    user-defined symbols get no precedence. With ``verify``, the ids are decoded and ``round_trips``
    reports whether the result equals the input. It is false if normalization changes the text, and
    for any text containing U+2581, which SentencePiece treats as a space.

    Null and empty texts produce no tokens. Duplicate rows and rows with a null ``doc_id`` are
    encoded normally, though identical texts in the same batch slice are tokenized only once. Other
    columns are ignored, and empty input returns no rows.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or Codec(model)
            for row_slice in slice_texts(batch["text"], _SLICE_BYTES):
                dict_encoded = (
                    batch["text"][row_slice].fill_null("").dictionary_encode()
                )
                texts = as_strings(dict_encoded.dictionary)
                ids = codec.encode(texts)
                columns = {"ids": ids, "n_tokens": ids.value_lengths()}
                if verify:
                    columns["round_trips"] = pc.equal(
                        codec.decode(ids), pa.array(texts)
                    )
                output_batch = pa.record_batch(columns).take(dict_encoded.indices)
                yield output_batch.add_column(0, "doc_id", batch["doc_id"][row_slice])

    schema = (
        "doc_id bigint, ids array<int>, n_tokens int" + ", round_trips boolean" * verify
    )
    input_df = docs.select(col("doc_id").cast("long"), "text")
    return input_df.mapInArrow(
        lambda batches: _iter_with_memory_release(encode_batches(batches)), schema
    )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode each input row's token ``ids``, returning ``doc_id`` and ``text``.

    Control tokens are dropped, and a null or empty array decodes to an empty string. Null, unknown
    or out-of-vocabulary ids and invalid UTF-8 bytes become U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or Codec(model)
            for row_slice in slice_by_size(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), _SLICE_IDS
            ):
                texts = codec.decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    input_df = encoded.select(col("doc_id").cast("long"), "ids")
    return input_df.mapInArrow(decode_batches, "doc_id bigint, text string")


class Codec:
    """Per-task encoder and decoder. The model file supplies the vocabulary and normalization.

    Internally, the word boundary marker is represented as a plain space.
    """

    def __init__(self, model: bytes) -> None:
        # Import lazily so that the other operators work without this package.
        from sentencepiece import SentencePieceProcessor

        self._file = processor = SentencePieceProcessor(model_proto=model)
        token_ids = list(range(processor.get_piece_size()))
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        token_bytes = []
        for token_id, piece, is_byte, is_control in zip(
            token_ids,
            processor.id_to_piece(token_ids),
            processor.is_byte(token_ids),
            processor.is_control(token_ids),
        ):
            if is_byte:
                self._byte_ids[byte := int(piece[1:-1], 16)] = token_id
                token_bytes.append(bytes([byte]))
            elif is_control:
                token_bytes.append(b"")
            else:
                self._ids[piece := piece.replace(_WORD_BOUNDARY_MARKER, " ")] = token_id
                token_bytes.append(piece.encode())
        del self._ids[processor.id_to_piece(processor.unk_id())]
        token_bytes[processor.unk_id()] = "�".encode()
        if any(" " in piece.lstrip(" ") for piece in self._ids):
            raise ValueError("the model has pieces that reach across words")
        self._spellings = pa.array(token_bytes, pa.binary())
        self._marks_first_word = processor.normalize("a").startswith(
            _WORD_BOUNDARY_MARKER
        )
        scores = dict(zip(self._ids, processor.get_score(list(self._ids.values()))))
        # BPE merge ranks are integers, whereas unigram log-probabilities never are.
        self._lattice = Lattice(
            scores, all(score.is_integer() for score in scores.values())
        )
        self._seen_words = pa.array([], pa.string())
        self._seen_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text, tokenizing each distinct word only once."""
        normalized = [
            self._file.normalize(text).replace(_WORD_BOUNDARY_MARKER, " ").encode()
            for text in texts
        ]
        ids = flat_map(_split_words(normalized), self._encode_words)
        return (
            ids if self._byte_ids else _collapse_unknown_runs(ids, self._file.unk_id())
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids, lengths = flatten_with_lengths(ids)
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        flat_ids = np.where(in_vocab, flat_ids, self._file.unk_id()).astype(
            np.int32, copy=False
        )
        joined = pc.binary_join(
            split_by_lengths(self._spellings.take(flat_ids), lengths), b""
        )
        dummy_prefix = " " if self._marks_first_word else ""
        return pa.array(
            [text.removeprefix(dummy_prefix) for text in as_strings(joined)],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Look up distinct words in a cache of the task's earliest words and tokenize the misses."""
        # index_in builds its hash table from the second array, so pass the growing cache first.
        match_indices = pc.index_in(self._seen_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._seen_words) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        ids = pa.concat_arrays([self._seen_ids, self._cut_words(new_words)])
        if ids.nbytes <= _MAX_REMEMBERED_BYTES:
            self._seen_words, self._seen_ids = (
                pa.concat_arrays([self._seen_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _cut_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words)
        pieces, lengths = [], []
        for word_pieces in self._lattice.cut(
            words.take(order).to_numpy(zero_copy_only=False)
        ):
            pieces += word_pieces
            lengths.append(len(word_pieces))
        segmentations = split_by_lengths(
            pa.array(pieces, pa.string()), np.array(lengths, np.int64)
        )
        return flat_map(segmentations, self._piece_ids).take(
            np.argsort(order.to_numpy())
        )

    def _piece_ids(self, pieces: pa.Array) -> pa.ListArray:
        def encode_piece(piece: str) -> list[int]:
            if piece in self._ids:
                return [self._ids[piece]]
            if self._byte_ids:
                return [self._byte_ids[byte] for byte in piece.encode()]
            return [self._file.unk_id()]

        return pa.array(map(encode_piece, pieces.to_pylist()), pa.list_(pa.int32()))


def _iter_with_memory_release(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Release unused Arrow memory after each batch and at the end, since workers are reused."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
    pa.default_memory_pool().release_unused()


def _collapse_unknown_runs(ids: pa.ListArray, unk_id: int) -> pa.ListArray:
    """Collapse consecutive unknown tokens in each list into one."""
    flat_ids, lengths = flatten_with_lengths(ids)
    is_repeat = (
        (flat_ids == unk_id)
        & (np.roll(flat_ids, 1) == unk_id)
        & (positions_in_lists(lengths) > 0)
    )
    return filter_values(ids, ~is_repeat)


def _split_words(texts: list[bytes]) -> pa.ListArray:
    """Split each text before every run of spaces, so words keep their leading boundary markers."""
    data = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return split_by_lengths(words, np.diff(np.searchsorted(word_offsets, text_offsets)))
