"""Connected components over a distributed edge list."""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from tonemill.llm.tables import left_join_skewed
from tonemill.sources.scratch import materialize

# Two million edges at Spark's default Arrow batch size of 10,000 rows.
_BATCHES_AT_ONCE = 200


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its component's minimum id, as ``root``.

    Follows Kiveris et al. (2014), so the iteration count is roughly logarithmic. Each task contracts
    its edges into stars before and after the shuffle, then pointer jumping redirects each edge to
    its target's root. Edges are partitioned by leaf, so the centre of a large star causes no skew.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    )
    while True:
        partitioned_edges = edges.mapInArrow(
            _combine_edges_map_side, edges.schema
        ).repartition("node")
        sorted_edges = partitioned_edges.sortWithinPartitions("node")
        stars = materialize(
            sorted_edges.mapInArrow(
                lambda x: _combine_edges_map_side(_align_batches_by_node(x)),
                edges.schema,
            )
        )
        unconverged = materialize(_find_unconverged_nodes(stars))
        if unconverged.isEmpty():
            return stars
        edges = left_join_skewed(stars, unconverged, "root", spread_by="node").select(
            "node", coalesce("onward", "root").alias("root")
        )


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return nodes that have multiple roots or are both leaf and root, with their minimum root."""
    leaves = stars.select("node", col("root").alias("onward"))
    roots = stars.select("root", lit(None))
    return (
        leaves.union(roots)
        .groupBy(col("node").alias("root"))
        .agg(F.min("onward").alias("onward"), count("*").alias("n_links"))
        .filter("onward is not null and n_links > 1")
        .drop("n_links")
    )


def _combine_edges_map_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce shuffle size by emitting at most one edge per node for each bounded chunk."""
    for chunk in batched(batches, _BATCHES_AT_ONCE):
        yield from _to_stars(chunk)


def _align_batches_by_node(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Adjust the boundaries of sorted batches so a node's edges are never split across chunks."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_node_start = int(
            np.searchsorted(nodes := rows["node"].to_numpy(), nodes[-1])
        )
        pending = [rows[last_node_start:]]
        yield rows[:last_node_start]
    yield from pending


def _to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node directly to the smallest node reachable within these batches."""
    edges = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edges:
        return
    nodes, node_indices = np.unique(np.concatenate(edges), return_inverse=True)
    endpoints = node_indices.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    is_leaf = nodes[roots] != nodes
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})
