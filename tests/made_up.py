"""Builders for small test inputs. All words, names and numbers are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.models.encoders import MeanEncoder
from tonemill.models.model import Head, Model
from tonemill.models.transformer import TransformerEncoder, module_shapes
from tonemill.models.vocabulary import Vocabulary
from tonemill.sources.tables import SCHEMAS, records_to_dataframe

TOKENS = "[PAD] [UNK] [CLS] [SEP] this movie is ok suck ##s cafe ! good bad".split()


def timestamp_at(seconds):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def frame(spark, schema, rows):
    """Create a DataFrame from tuples or dicts; ``schema`` is a DDL string or a table name."""
    schema = SCHEMAS.get(schema, schema)
    return records_to_dataframe(spark, _rows_to_dicts(schema, rows), schema)


def append_parquet_file(directory, table_name, rows):
    """Write rows to a new Parquet file in ``directory`` using the named table's schema."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    arrow_table = pa.Table.from_pylist(
        _rows_to_dicts(SCHEMAS[table_name], rows), schema
    )
    pq.write_table(arrow_table, directory / ".arriving")
    (directory / ".arriving").rename(
        directory / f"{len(list(directory.iterdir())):03d}.parquet"
    )
    return str(directory)


def wordpieces(width=3):
    """Return WordPiece embedding rows in which only the first dimension encodes sentiment."""
    noise = np.random.default_rng(0).normal(size=(len(TOKENS), width - 1))
    sentiment = {"good": 4.0, "bad": -4.0}
    return [
        (i, token, [sentiment.get(token, 0.0), *noise[i]])
        for i, token in enumerate(TOKENS)
    ]


def encoder(max_length=512):
    ids, tokens, embeddings = zip(*wordpieces())
    vocabulary = Vocabulary(pa.table({"token_id": ids, "token": tokens}))
    return MeanEncoder(vocabulary, {"embeddings": np.array(embeddings)}, max_length)


def modules(max_length=512, width=3):
    """Return ``transformer_weights`` rows for a two-layer model over the synthetic embeddings."""
    rng = np.random.default_rng(0)
    return [
        {"name": name, "bias": rng.normal(0, 0.1, n_biases).tolist()}
        | {
            "weights": rng.normal(
                name.endswith("norm"), 0.7 / width**0.5, shape
            ).tolist()
        }
        for name, (*shape, n_biases) in module_shapes(width, 2, max_length).items()
    ]


def make_transformer(max_length=512):
    modules_by_name = {module["name"]: module for module in modules(max_length)}
    return TransformerEncoder.over(encoder(max_length), modules_by_name)


def head(scale=1.0):
    """Build a classifier head whose logits for the text ``good`` are ``-scale`` and ``scale``."""
    return Head(
        "classifier", 0.75 * scale * np.array([[-1, 0, 0], [1, 0, 0]]), np.zeros(2)
    )


def model(scale=1.0):
    return Model(encoder(), head(scale))


def examples(n, first_id=0):
    """Generate label-sorted ``id, label, text`` rows; one word usually predicts the label."""
    rng = random.Random(first_id)
    rows = []
    for i in range(n):
        label = int(i >= n // 2)
        sentiment = ("bad", "good")[label if rng.random() < 0.9 else 1 - label]
        rows.append(
            (
                first_id + 3 * i,
                label,
                " ".join([*rng.choices(TOKENS[4:8], k=3), sentiment]),
            )
        )
    return rows


def make_storage_event(event_id, *locations):
    """Build a ``storage_events`` S3 notification row at an offset of ``event_id`` seconds."""
    records = [
        {"s3": {"bucket": {"name": b}, "object": {"key": key}}} for b, key in locations
    ]
    return event_id, timestamp_at(event_id), json.dumps({"Records": records})


def generate_fuzz_strings(alphabet, n, longest=8):
    """Generate ``n`` random strings, each of up to ``longest`` fragments from ``alphabet``."""
    rng = random.Random(1)
    empty = alphabet[0][:0]
    return [
        empty.join(rng.choices(alphabet, k=rng.randrange(longest + 1)))
        for _ in range(n)
    ]


def _rows_to_dicts(schema, rows):
    column_names = StructType.fromDDL(schema).names
    return [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
