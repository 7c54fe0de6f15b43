"""Approximate nearest neighbour search by cosine similarity over sharded small-world graphs.

Vectors are hash-partitioned into shards, so dense regions are spread across all shards and shard
size does not grow with the table. An index is a table with one row per shard. Each query block
searches every shard, and only each shard's top results are shuffled and merged.

Rows have a ``vec_id`` and an ``embedding``. A row is skipped if its id is null, or if its vector
is null, empty or zero, or contains a null or non-finite value. Only vectors of the same dimension
are compared. Other columns are ignored, and empty input produces an empty index or result.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tonemill.functions.arrays import from_matrix, positions_in_lists, starts, to_matrix
from tonemill.llm.small_world import SmallWorldGraph
from tonemill.operators.ordering import head
from tonemill.operators.repeats import deduplicate_within_batches
from tonemill.session import parallelism

_NUMBERS_PER_BLOCK = 8 << 20
_QUERY_BATCH_SIZE = 256
_TILE_KEYS = ("width", "block", "lane")
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class GraphIndexConfig:
    """Index build settings. Each shard holds about ``rows_per_shard`` vectors.

    A new node is linked to ``degree`` of the ``build_beam`` nearest candidates found for it.
    """

    rows_per_shard: int = 8192
    degree: int = 16
    build_beam: int = 32

    def __post_init__(self) -> None:
        if self.rows_per_shard < 1 or not 2 <= self.degree <= self.build_beam <= 1024:
            raise ValueError(
                f"a shard needs rows, and 2 <= degree <= build_beam <= 1024: {self}"
            )


def build_index(
    vectors: DataFrame, config: GraphIndexConfig = GraphIndexConfig()
) -> DataFrame:
    """Build an index of all valid vectors. Materialize the result before searching it.

    Each row holds a shard's flattened distinct ``vectors``, its ``layer_sizes``, its flattened
    ``neighbours`` and its ``ids``. Each vector has ``copies`` ids, in ascending order. Identical
    vectors share one node, and duplicate rows count once. The index doesn't depend on partitioning.
    """
    n_shards = max(math.ceil(vectors.count() / config.rows_per_shard), 1)
    element_type = vectors.schema["embedding"].dataType.elementType.simpleString()

    def index_shard(rows: pa.Table) -> pa.Table:
        matrix = to_matrix(rows["embedding"].combine_chunks())
        row_bytes = matrix.view(f"V{matrix[0].nbytes}")[:, 0]
        _, first_indexes, inverse = np.unique(
            row_bytes, return_index=True, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(first_indexes))
        node_id_pairs = np.column_stack(
            [np.argsort(order)[inverse], rows["vec_id"].to_numpy()]
        )
        nodes, ids = np.unique(node_id_pairs, axis=0).T
        distinct = matrix[first_indexes[order]]
        graph = SmallWorldGraph.build(
            _l2_normalize(distinct), config.degree, config.build_beam
        )
        arrays = {
            "vectors": distinct,
            "layer_sizes": np.array([len(layer) for layer in graph.layers], np.int32),
            "neighbours": graph.neighbours,
            "ids": ids,
            "copies": np.bincount(nodes).astype(np.int32),
        }
        columns = {
            name: from_matrix(values.reshape(1, -1)) for name, values in arrays.items()
        }
        return pa.table(
            {"width": rows["width"][:1], "shard": rows["shard"][:1], **columns}
        )

    return (
        _filter_valid_vectors(vectors)
        .withColumn("shard", pmod("ticket", lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .groupBy("width", "shard")
        .applyInArrow(
            index_shard,
            f"width int, shard int, vectors array<{element_type}>, layer_sizes array<int>, "
            "neighbours array<int>, ids array<bigint>, copies array<int>",
        )
    )


def nearest(
    index: DataFrame, queries: DataFrame, k: int = 5, beam: int = 160
) -> DataFrame:
    """Search a materialized index for each query's ``k`` approximate nearest neighbours.

    Returns ``query_id, rank, vec_id, score``. The score is the exact cosine similarity of the
    original vectors, and ties go to the smaller id. A query never matches its own id. If a query
    id or indexed id has several vectors, its best score is used. A wider ``beam`` improves recall
    but takes longer.
    """
    if not 1 <= k < beam:
        raise ValueError("k must be at least 1, and less than the beam")
    n_shards, max_dim = index.agg(F.max("shard") + 1, F.max("width")).first()
    n_shard_groups = min(n_shards or 1, parallelism(index.sparkSession))
    n_blocks = max(math.ceil(queries.count() * (max_dim or 0) / _NUMBERS_PER_BLOCK), 1)
    replicated_queries = _filter_valid_vectors(queries).select(
        "width",
        pmod("ticket", lit(n_blocks)).cast("int").alias("block"),
        explode(sequence(lit(0), lit(n_shard_groups - 1))).alias("lane"),
        struct("vec_id", "embedding").alias("query"),
    )
    replicated_shards = index.select(
        "width",
        explode(sequence(lit(0), lit(n_blocks - 1))).alias("block"),
        (col("shard") % n_shard_groups).alias("lane"),
        struct("vectors", "layer_sizes", "neighbours", "ids", "copies").alias("graph"),
    )
    candidates = (
        replicated_queries.unionByName(replicated_shards, allowMissingColumns=True)
        .repartitionById(
            n_blocks * n_shard_groups, col("block") * n_shard_groups + col("lane")
        )
        .sortWithinPartitions(*_TILE_KEYS, isnull("query"))
        .mapInArrow(lambda batches: _search_tiles(batches, k, beam), _RESULT_SCHEMA)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    top_k = head(candidates, ["query_id"], [-col("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep valid rows, adding the dimension (``width``) and an id and vector hash (``ticket``)."""
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    is_valid = (
        col("vec_id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    valid_rows = df.filter(is_valid).select(
        col("vec_id").cast("bigint"),
        "embedding",
        size("embedding").alias("width"),
        xxhash64("vec_id", "embedding").alias("ticket"),
    )
    return deduplicate_within_batches(valid_rows, "vec_id", "ticket")


def _search_tiles(
    batches: Iterable[pa.RecordBatch], k: int, beam: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each tile's queries, which must come first, then search its shards one at a time."""

    def split_by_tile() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            tile_keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEYS])
            boundaries = np.flatnonzero(
                np.diff(tile_keys, axis=0, prepend=-1).any(axis=1)
            ).tolist()
            for start, end in itertools.pairwise([*boundaries, len(batch)]):
                yield tuple(tile_keys[start]), batch[start:end]

    for _, tile in itertools.groupby(
        split_by_tile(), lambda keyed_batch: keyed_batch[0]
    ):
        query_chunks = []
        for _, rows in tile:
            query_chunks.append(rows["query"].drop_null())
            for shard in rows["graph"].drop_null():
                yield from _search_shard(shard, pa.concat_arrays(query_chunks), k, beam)


def _search_shard(
    shard: pa.StructScalar, query_rows: pa.StructArray, k: int, beam: int
) -> Iterator[pa.RecordBatch]:
    if not len(query_rows):
        return
    arrays = {name: values.values.to_numpy() for name, values in shard.items()}
    query_ids = query_rows.field("vec_id").to_numpy()
    queries = to_matrix(query_rows.field("embedding"))
    vectors = _rescale_vectors(arrays["vectors"].reshape(-1, queries.shape[1]))
    graph = SmallWorldGraph.from_flat(
        _l2_normalize(vectors), arrays["layer_sizes"], arrays["neighbours"]
    )
    norms = np.linalg.norm(vectors, axis=1)
    id_offsets = starts(arrays["copies"])
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = _rescale_vectors(queries[start : start + _QUERY_BATCH_SIZE])
        hits = graph.search(_l2_normalize(batch), beam)
        dot_products = np.column_stack(
            [(batch * vectors[nodes]).sum(axis=1) for nodes in hits.T]
        )
        cosines = dot_products / (np.linalg.norm(batch, axis=1)[:, None] * norms[hits])

        # Only a node's first k ids can make the top k. Take one extra in case of a self-match.
        n_ids = np.where(hits < 0, 0, np.minimum(arrays["copies"][hits], k + 1)).ravel()
        ids = arrays["ids"][
            np.repeat(id_offsets[hits], n_ids) + positions_in_lists(n_ids)
        ]
        query_indexes = np.repeat(np.arange(hits.size) // beam, n_ids)
        scores = np.repeat(cosines, n_ids)
        non_self = np.flatnonzero(ids != query_ids[start + query_indexes])
        top_k = non_self[
            _top_k_per_query(
                query_indexes[non_self], ids[non_self], scores[non_self], k
            )
        ]
        columns = query_ids[start + query_indexes[top_k]], ids[top_k], scores[top_k]
        yield pa.record_batch(list(columns), ["query_id", "vec_id", "score"])


def _top_k_per_query(
    query_indexes: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the positions of each query's ``k`` highest-scoring distinct ids."""
    by_id = np.lexsort((-scores, ids, query_indexes))
    is_first = np.ones(len(by_id), bool)
    is_first[1:] = (np.diff(query_indexes[by_id]) != 0) | (np.diff(ids[by_id]) != 0)
    distinct = by_id[is_first]
    ranked = distinct[np.lexsort((-scores[distinct], query_indexes[distinct]))]
    return ranked[positions_in_lists(np.bincount(query_indexes[ranked])) < k]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to double and scale by a power of two, keeping squares in range and cosines intact."""
    doubles = vectors.astype(float)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)
