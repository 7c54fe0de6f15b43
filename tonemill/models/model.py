"""A model is an encoder with a linear head, saved as a self-contained folder."""

import hashlib
import io
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.functions.arrays import from_matrix
from tonemill.models.encoders import Encoder, HashedEncoder, MeanEncoder
from tonemill.models.transformer import TransformerEncoder
from tonemill.models.vocabulary import Vocabulary
from tonemill.sources import files
from tonemill.sources.tables import collect_bounded

CLASSIFIER = "classifier"
SVM = "svm"

_ENCODERS = {
    encoder.kind: encoder
    for encoder in (MeanEncoder, TransformerEncoder, HashedEncoder)
}
_MANIFEST = "model.json"
_VOCABULARY = "vocabulary.json"
_PARAMETERS = "encoder.npz"
_MAX_HEADS = 10_000


@dataclass(frozen=True, eq=False)
class Head:
    """A linear layer that maps a text vector to its *outputs*.

    A classifier outputs one logit per class. A binary SVM outputs a single margin, which
    ``sigmoid`` calibrates to a probability. If ``classes`` is set, an SVM outputs one margin per
    class, and ``sigmoid`` holds their interleaved slopes and offsets.
    """

    family: str
    weights: np.ndarray
    bias: np.ndarray
    sigmoid: Sequence[float] = ()
    classes: Sequence = ()

    @classmethod
    def from_record(cls, record: Mapping) -> "Head":
        """Build a head from a row of a heads table or the output of ``to_record()``."""
        weights = np.array(record["weights"], float)
        bias = np.array(record["bias"], float)
        if record["family"] not in (CLASSIFIER, SVM):
            raise ValueError(f"unknown model family {record['family']!r}")
        if weights.ndim != 2 or bias.shape != weights.shape[:1]:
            raise ValueError("a head needs one bias for each row of weights")
        return cls(
            record["family"],
            weights,
            bias,
            record["sigmoid"],
            record.get("classes", ()),
        )

    def to_record(self) -> dict:
        """Return the head as a JSON-serialisable dict."""
        return {
            "family": self.family,
            "weights": self.weights.tolist(),
            "bias": self.bias.tolist(),
            "sigmoid": list(self.sigmoid),
            "classes": list(self.classes),
        }

    def outputs(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of outputs per vector.

        Matrix multiplication may round differently at a batch boundary. Summing one feature at a
        time gives equal vectors bit-identical outputs, which preserves ties in evaluation curves.
        """
        total = np.zeros((len(self.bias), len(vectors)))
        for weights, feature in zip(self.weights.T, vectors.T, strict=True):
            total += weights[:, None] * feature
        return total.T + self.bias

    def scores(self, outputs: np.ndarray) -> np.ndarray:
        """Return a binary head's two scores per row: logits, or calibrated SVM probabilities."""
        if self.family == CLASSIFIER:
            return outputs
        slope, offset = self.sigmoid
        positive = np.exp(-np.logaddexp(0, slope * outputs + offset))
        return np.hstack([1 - positive, positive])


@dataclass(frozen=True, eq=False)
class Model:
    """An encoder and a head that together score texts."""

    encoder: Encoder
    head: Head

    def outputs(self, texts: Sequence[str] | pa.Array) -> np.ndarray:
        """Return the head's outputs for a batch of texts."""
        batch = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        return self.head.outputs(self.encoder.embed(self.encoder.encode(batch)))


def load_heads(heads: DataFrame) -> dict[str, Head]:
    """Load all heads from a table, keyed by ``model_name``."""
    records = (
        collect_bounded(heads, _MAX_HEADS, "model heads")
        .sort_by("model_name")
        .to_pylist()
    )
    return {record["model_name"]: Head.from_record(record) for record in records}


def load_head(heads: DataFrame, model_name: str) -> Head:
    """Load the head for ``model_name`` from a table."""
    matches = load_heads(heads.filter(col("model_name") == model_name))
    if not matches:
        raise LookupError(f"there is no model named {model_name!r}")
    return matches[model_name]


def model_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return the embeddings and head as rows of ``kind, name, numbers, bias`` for inspection."""
    embeddings = from_matrix(model.encoder.parameters["embeddings"])
    tokens = {"name": model.encoder.vocabulary.tokens, "numbers": embeddings}
    names = [str(name) for name in model.head.classes or range(len(model.head.bias))]
    classes = {
        "name": names,
        "numbers": from_matrix(model.head.weights),
        "bias": model.head.bias,
    }
    tables = [
        pa.table({"kind": [kind] * len(columns["name"]), **columns})
        for kind, columns in (("token", tokens), ("class", classes))
    ]
    return spark.createDataFrame(pa.concat_tables(tables, promote_options="default"))


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Write a model as JSON and NumPy files, without pickling."""
    save_encoder(spark, model.encoder, folder, head=model.head.to_record())


def save_encoder(
    spark: SparkSession, encoder: Encoder, folder: str, **extra: dict
) -> None:
    """Write an encoder, adding any ``extra`` entries to its manifest.

    The manifest is written last and holds the checksums of the other files, so a partially
    copied or written folder fails validation on load.
    """
    buffer = io.BytesIO()
    np.savez(buffer, **encoder.parameters)
    token_ids = dict(
        zip(encoder.vocabulary.tokens.to_pylist(), encoder.vocabulary.ids.tolist())
    )
    parts = {
        _VOCABULARY: json.dumps(token_ids).encode(),
        _PARAMETERS: buffer.getvalue(),
    }
    manifest = {
        **extra,
        "encoder": encoder.kind,
        "max_length": encoder.max_length,
        "sha256": {
            name: hashlib.sha256(content).hexdigest() for name, content in parts.items()
        },
    }
    for name, content in (parts | {_MANIFEST: json.dumps(manifest).encode()}).items():
        files.write_bytes(spark, f"{folder}/{name}", content)


def load_saved_head(spark: SparkSession, folder: str) -> Head:
    """Load the head of a saved model without reading its encoder."""
    return Head.from_record(files.read_json(spark, f"{folder}/{_MANIFEST}")["head"])


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a saved model, raising ``ValueError`` if a file is missing or fails its checksum."""
    return _read_model(folder, lambda name: files.read_bytes(spark, f"{folder}/{name}"))


def load_encoder(spark: SparkSession, folder: str) -> Encoder:
    """Load an encoder saved alone or in a model, with the same file checks as ``load_model``."""
    return _read_verified_encoder(
        folder, lambda name: files.read_bytes(spark, f"{folder}/{name}")
    )[0]


def load_model_in_task(folder: str) -> Model:
    """Like ``load_model``, but without a SparkSession. Paths without a scheme are local."""
    filesystem, path = files.resolve_in_task(folder)

    def read_file(name: str) -> bytes:
        with filesystem.open_input_file(f"{path}/{name}") as file:
            return file.read()

    return _read_model(folder, read_file)


def _read_model(folder: str, read_file: Callable[[str], bytes]) -> Model:
    encoder, manifest = _read_verified_encoder(folder, read_file)
    if "head" not in manifest:
        raise ValueError(f"{folder} is not a complete model: it has no head")
    return Model(encoder, Head.from_record(manifest["head"]))


def _read_verified_encoder(
    folder: str, read_file: Callable[[str], bytes]
) -> tuple[Encoder, dict]:
    try:
        manifest = json.loads(read_file(_MANIFEST))
        parts = {name: read_file(name) for name in (_VOCABULARY, _PARAMETERS)}
    except (FileNotFoundError, json.JSONDecodeError) as error:
        raise ValueError(f"{folder} is not a complete model: {error!r}") from error
    for name, content in parts.items():
        if hashlib.sha256(content).hexdigest() != manifest["sha256"][name]:
            raise ValueError(
                f"{folder} is not a complete model: {name} fails its checksum"
            )

    token_ids = json.loads(parts[_VOCABULARY])
    tokens = pa.table({"token": list(token_ids), "token_id": list(token_ids.values())})
    parameters = dict(np.load(io.BytesIO(parts[_PARAMETERS])))
    encoder = _ENCODERS[manifest["encoder"]](
        Vocabulary(tokens), parameters, manifest["max_length"]
    )
    return encoder, manifest
