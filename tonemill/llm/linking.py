"""Cluster similar texts from candidate buckets without enumerating all pairs.

The first pass verifies only a spanning forest of each block of a bucket, which links a million near
duplicates in a few million comparisons. Buckets dominated by such a group are then merged into a
pool. If any bucket still has too many unresolved pairs, low-overlap texts are pruned from all
buckets, and the texts left in an oversized bucket are compared with its hub (most central text).
The final pass compares the remaining unlinked pairs, so no link is missed. Candidate generation
uses only parity bitmaps and, after pruning, traces; full texts are shuffled only for the pairs
that these filters cannot rule out.
"""

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    arrays_overlap,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tonemill.llm import parity, traces
from tonemill.llm.alignment import isin
from tonemill.llm.components import connected_components
from tonemill.llm.expressions import record
from tonemill.llm.tables import (
    left_join_skewed,
    broadcast_arrays_if_small,
    broadcast_if_small,
)
from tonemill.operators.joins import salted_join
from tonemill.session import parallelism
from tonemill.sources.scratch import materialize

BLOCK_SIZE = 128
SUMMARY_COLUMNS = ("size", "parity", "outline")

_BLOCKING_ROUNDS = 3
# In a pool, each text outside the dominant group is compared with the whole group, so buckets
# containing less than this fraction of the group are not pooled.
_MIN_POOLED_FRACTION = 0.25
# Pruning is iterative: elements shared only with pruned texts no longer count as overlap.
_MAX_PRUNING_ROUNDS = 3
# If a text is in more pairs than this, salt the join to spread its replication across tasks.
_MAX_UNSALTED_PAIRS = 4_000
# In smaller buckets, verifying the few pairs is cheaper than shuffling traces.
_MIN_TRACED_MEMBERS = 16
_PAIRS_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})
_PRUNING_RESULT_TYPE = pa.struct({"most_overlap": pa.int64(), "tags": pa.binary()})


class Similarity(Protocol):
    """A text similarity measure, with bounds that rule out most pairs without a full comparison."""

    @property
    def least_jaccard(self) -> float:
        """The minimum Jaccard similarity of the sets encoded in two similar texts' parity bitmaps."""

    def elements(self, text: Column) -> Column:
        """Convert the text to an array of hashes. Only shared hashes contribute to similarity."""

    def covered(self, is_shared: np.ndarray) -> int:
        """Return how much of a text's size is covered by the elements flagged in ``is_shared``."""

    def needed(self, size: Column, min_size: Column) -> Column:
        """Return the coverage required for a link with a text of at least ``min_size``."""

    def similar(self, first: Column, second: Column) -> Column:
        """Return whether two texts meet the similarity threshold."""


def link_similar(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is transitively linked to a smaller one.

    Two nodes are linked if they share a bucket and their texts are similar. ``candidates`` has
    ``node``, the ``SUMMARY_COLUMNS``, and a ``buckets`` array of ``bucket_size`` and ``bucket``.
    ``texts`` has each candidate's ``node`` and ``text``. No task holds more than about two blocks
    of a bucket, and the result does not depend on ``block_size``.
    """
    forest = _generate_candidate_pairs(
        _blocks(candidates, block_size), similarity, spanning_only=True
    )
    checked = _check(forest, texts, similarity)
    roots = connected_components(checked.filter("similar").select("a", "b"))

    def merge_components(pairs: DataFrame) -> DataFrame:
        unchecked = pairs.join(checked, ["a", "b"], "left_anti")
        edges = _check(unchecked, texts, similarity).filter("similar").select("a", "b")
        return roots if edges.isEmpty() else connected_components(roots.union(edges))

    pooled = _pool_buckets(candidates, roots, block_size).withColumn(
        "tags", lit(None).cast("binary")
    )
    unresolved = _plan_bucket_blocks(pooled, roots, block_size)
    for pruning_round in range(_MAX_PRUNING_ROUNDS):
        n_unlinked = unresolved.filter(
            "exists(buckets, b -> b.crowded AND b.largest != group)"
        ).count()
        if n_unlinked <= pruning_round * block_size:
            break
        remaining = _prune_low_overlap_nodes(unresolved, texts, similarity)
        roots = merge_components(
            _pair_with_hubs(_explode_buckets(remaining).filter("crowded"))
        )
        unresolved = _plan_bucket_blocks(remaining, roots, block_size)
    members = _explode_buckets(unresolved.withColumn("also_in", col("buckets.bucket")))
    return merge_components(
        _generate_candidate_pairs(_tiles(members), similarity, spanning_only=False)
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per text and bucket. ``own_buckets`` is null unless the bucket is a pool."""
    members = nodes.select("*", inline("buckets")).drop("buckets")
    in_pool = ~array_contains("own_buckets", col("bucket"))
    return members.withColumn("own_buckets", when(in_pool, col("own_buckets")))


def _with_groups(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Set each text's ``group`` to the smallest node id in its current connected component."""
    with_roots = nodes.join(broadcast_if_small(roots), "node", "left")
    return with_roots.withColumn("group", coalesce("root", "node")).drop("root")


def _blocks(candidates: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each bucket into blocks. Each bucket splits differently, connecting the blocks.

    A few partitionings are enough for that, so a text uses only the smallest few of its large
    buckets. Near duplicates share dozens of buckets, so blocks are built from node ids alone and
    deduplicated by membership before the summary columns are joined.
    """
    n_small = F.size(
        F.filter("buckets", lambda bucket: bucket.bucket_size <= block_size)
    )
    selected_buckets = F.slice(sort_array("buckets"), 1, n_small + _BLOCKING_ROUNDS)
    members = candidates.select("node", inline(selected_buckets))
    block = pmod(xxhash64("node", "bucket"), ceil(col("bucket_size") / block_size))
    return (
        members.select("node", "bucket", block.alias("block"))
        .repartition("bucket", "block")
        .groupBy("bucket", "block")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .filter(F.size("nodes") > 1)
        .groupBy("nodes")
        .agg(F.min(struct("bucket", "block")).alias("first"))
        .select("first.*", explode("nodes").alias("node"))
        .join(candidates.select("node", *SUMMARY_COLUMNS), "node")
        .withColumns({"group": col("node"), "other": col("block")})
    )


def _pool_buckets(
    candidates: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Merge all ``buckets`` dominated by the same large group into one bucket, called its pool.

    Near duplicates share dozens of buckets, and a few texts from other groups keep them all
    unresolved. In a pool, each duplicate appears once and is compared with each such text once.
    Pooled texts record their original buckets in ``own_buckets`` and are paired only if they share
    one, so pooling neither adds nor loses links.
    """
    group_sizes = roots.groupBy(col("root").alias("group")).agg(
        (count("*") + 1).alias("n_texts")
    )
    large_groups = materialize(group_sizes.filter(col("n_texts") > block_size))
    if large_groups.isEmpty():
        return candidates.withColumn("own_buckets", lit(None).cast("array<bigint>"))

    nodes = _with_groups(candidates, roots).withColumn("own", col("buckets.bucket"))
    pools = materialize(_find_dominated_buckets(nodes, large_groups))
    buckets_by_group = materialize(
        pools.groupBy("group").agg(collect_list("bucket").alias("filled"))
    )

    def array_or_empty(name: str) -> Column:
        return coalesce(name, array())

    pool_id = xxhash64("group")
    joined = nodes.join(
        broadcast_arrays_if_small(buckets_by_group, "filled"), "group", "left"
    )
    joined = joined.withColumn("rest", array_except("own", array_or_empty("filled")))
    other_group_pools = (
        left_join_skewed(
            joined.select("node", explode("rest").alias("bucket")),
            pools,
            "bucket",
            "node",
        )
        .filter(col("group").isNotNull())
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("visited"), collect_set(pool_id).alias("pools")
        )
    )
    group_pool = array_compact(array(when(arrays_overlap("own", "filled"), pool_id)))
    pool_ids = concat(group_pool, array_or_empty("pools"))
    buckets = concat(array_except("rest", array_or_empty("visited")), pool_ids)
    return materialize(
        joined.join(other_group_pools, "node", "left").select(
            "node",
            *SUMMARY_COLUMNS,
            transform(buckets, lambda bucket: record(bucket=bucket)).alias("buckets"),
            when(F.size(pool_ids) > 0, col("own")).alias("own_buckets"),
        )
    )


def _find_dominated_buckets(nodes: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Find each ``bucket`` that is mostly one large ``group`` and contains enough of it to be pooled."""
    joined = left_join_skewed(
        nodes.select("node", "group", "own"), large_groups, "group", spread_by="node"
    )
    group_if_large = when(col("n_texts").isNotNull(), col("group")).alias("group")
    return (
        joined.select(group_if_large, "n_texts", explode("own").alias("bucket"))
        .groupBy("bucket", "group", "n_texts")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "group", "n_texts")).alias("most"),
            F.sum("count").alias("n"),
        )
        .filter(2 * col("most.count") > col("n"))
        .filter(col("most.count") >= _MIN_POOLED_FRACTION * col("most.n_texts"))
        .select("bucket", "most.group")
    )


def _plan_bucket_blocks(
    nodes: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Materialize each text's ``group`` and those of its ``buckets`` that still span several groups.

    A bucket's ``largest`` group occupies ``n_settled`` blocks, and all others occupy ``n_open``. A
    bucket is ``crowded`` if it has more unresolved pairs than there are pairs between two blocks.
    """
    with_groups = _with_groups(
        nodes.select("node", *SUMMARY_COLUMNS, "tags", "own_buckets", "buckets"), roots
    )
    members = with_groups.select(
        "node", "group", "size", explode("buckets.bucket").alias("bucket")
    )
    n_others = F.sum("count") - F.max("count")
    layouts = materialize(
        members.groupBy("bucket", "group")
        .agg(count("*").alias("count"), F.min("size").alias("size"))
        .groupBy("bucket")
        .agg(
            max_by("group", "count").alias("largest"),
            F.min("size").alias("least_size"),
            (F.sum("count") >= _MIN_TRACED_MEMBERS).alias("traced"),
            ceil(F.max("count") / block_size).alias("n_settled"),
            ceil(n_others / block_size).alias("n_open"),
            (n_others / block_size * F.sum("count") > block_size).alias("crowded"),
        )
        .filter("n_open > 0")
    )
    unresolved_buckets = (
        left_join_skewed(members, layouts, "bucket", spread_by="node")
        .filter(col("n_open").isNotNull())
        .groupBy("node")
        .agg(collect_list(struct(*layouts.columns)).alias("buckets"))
    )
    return materialize(with_groups.drop("buckets").join(unresolved_buckets, "node"))


def _prune_low_overlap_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Remove texts from their buckets if they overlap too little with all other groups combined.

    Oversized buckets consist of such texts: templated pages or heavily edited duplicates. Counting
    their elements takes linear time, and only texts that cannot meet the threshold are removed.
    The remaining texts get their trace ``tags``.
    """

    def compute_overlap(
        text_elements: pa.ListScalar, shared_elements: pa.ListScalar
    ) -> tuple[int, bytes]:
        hashes = text_elements.values.to_numpy()
        is_shared = isin(hashes, shared_elements.values.to_numpy())
        return similarity.covered(is_shared), traces.compute_tags(hashes, is_shared)

    @arrow_udf("most_overlap bigint, tags binary")
    def compute_overlap_udf(elements: pa.Array, shared: pa.Array) -> pa.Array:
        return pa.array(
            list(map(compute_overlap, elements, shared)), _PRUNING_RESULT_TYPE
        )

    with_text = texts.join(broadcast_if_small(nodes.select("node", "group")), "node")
    elements = similarity.elements(col("text")).alias("elements")
    node_elements = materialize(with_text.select("node", "group", elements))
    element = explode(array_distinct("elements")).alias("element")
    postings = node_elements.select("node", "group", element)
    cross_group_elements = materialize(
        postings.groupBy("element")
        .agg((F.min("group") < F.max("group")).alias("spans_groups"))
        .filter("spans_groups")
    )
    shared = (
        left_join_skewed(postings, cross_group_elements, "element", spread_by="node")
        .filter("spans_groups")
        .groupBy("node")
        .agg(collect_list("element").alias("shared"))
    )
    overlap = compute_overlap_udf("elements", "shared").alias("overlap")
    overlaps = node_elements.hint("merge").join(shared, "node").select("node", overlap)

    def can_meet_threshold(bucket: Column) -> Column:
        min_overlap = similarity.needed(col("size"), bucket.least_size)
        return col("most_overlap") >= min_overlap * (1 - 1e-9)

    with_overlap = nodes.drop("tags").join(overlaps.select("node", "overlap.*"), "node")
    return materialize(
        with_overlap.withColumn("buckets", F.filter("buckets", can_meet_threshold))
    )


def _pair_with_hubs(members: DataFrame) -> DataFrame:
    """Pair each text with a hub: the bucket member with the lowest unique fraction, then size.

    Edited duplicates may all be similar to their original but too different to link to each other.
    """
    unique_fraction = 1 - col("most_overlap") / col("size")
    rank = struct(unique_fraction, "size", "node", "group", "own_buckets")
    hubs = materialize(members.groupBy("bucket").agg(F.min(rank).alias("hub")))
    return (
        left_join_skewed(members, hubs, "bucket", spread_by="node")
        .filter(
            isnull("own_buckets") | arrays_overlap("own_buckets", "hub.own_buckets")
        )
        .groupBy("node", "group")
        .agg(F.min("hub").alias("hub"))
        .filter(col("group") != col("hub.group"))
        .select(
            least("node", "hub.node").alias("a"),
            greatest("node", "hub.node").alias("b"),
        )
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Pair all blocks of a bucket, except where both belong to the largest group (negative ids)."""
    in_largest = col("group") == col("largest")
    node_hash = xxhash64("node")
    block = when(in_largest, -1 - pmod(node_hash, "n_settled")).otherwise(
        pmod(node_hash, "n_open")
    )
    other_blocks = sequence(
        when(in_largest, 0).otherwise(-col("n_settled")), col("n_open") - 1
    )
    return members.withColumn("block", block).withColumn("other", explode(other_blocks))


def _generate_candidate_pairs(
    tiled: DataFrame, similarity: Similarity, spanning_only: bool
) -> DataFrame:
    """Return the distinct candidate pairs between each member's ``block`` and the ``other`` block.

    Unless ``spanning_only`` is set, members list their buckets in ``also_in``, and a pair is emitted
    only from its first shared bucket, provided it passes the trace filter. In a pool, the pair must
    also share one of its ``own_buckets``.
    """

    def generate_tile_pairs(tile: pa.StructScalar) -> Iterator[dict[str, int]]:
        blocks: dict[int, list[parity.BucketMember]] = {
            n: [] for n in tile["blocks"].as_py()
        }
        columns = (x.to_pylist() for x in tile["members"].values.flatten())
        earlier_buckets = {}
        source_buckets = {}
        node_traces = {}
        for block, node, *fields, buckets, own_buckets, tags, required_overlap in zip(
            *columns
        ):
            blocks[block].append(parity.unpack_member(node, *fields))
            earlier_buckets[node], source_buckets[node] = set(buckets), set(
                own_buckets or ()
            )
            node_traces[node] = traces.Trace(tags, required_overlap)

        def should_compare(a: parity.BucketMember, b: parity.BucketMember) -> bool:
            return (
                earlier_buckets[a.node].isdisjoint(earlier_buckets[b.node])
                and not (
                    source_buckets[a.node]
                    and source_buckets[a.node].isdisjoint(source_buckets[b.node])
                )
                and traces.may_overlap(
                    node_traces[a.node], node_traces[b.node], similarity.covered
                )
                and parity.may_align(a, b)
            )

        left, right = [*blocks.values(), None][:2]
        pairs = parity.find_candidate_pairs(left, right, similarity.least_jaccard)
        filtered_pairs = (pair for pair in pairs if should_compare(*pair[1:]))
        for _, a, b in (
            parity.select_spanning_pairs(pairs) if spanning_only else filtered_pairs
        ):
            yield {"a": min(a.node, b.node), "b": max(a.node, b.node)}

    def generate_pair_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer = []
            for tile in batch.to_struct_array():
                buffer.extend(generate_tile_pairs(tile))
                if len(buffer) >= 10_000:
                    yield pa.RecordBatch.from_pylist(buffer, _PAIRS_SCHEMA)
                    buffer = []
            yield pa.RecordBatch.from_pylist(buffer, _PAIRS_SCHEMA)

    if spanning_only:
        no_buckets = array().cast("array<bigint>")
        filter_columns = no_buckets, no_buckets, lit(None).cast("binary"), lit(0.0)
    else:
        preceding_buckets = F.filter("also_in", lambda bucket: bucket < col("bucket"))
        min_overlap = similarity.needed(col("size"), col("least_size"))
        filter_columns = (
            preceding_buckets,
            "own_buckets",
            when(col("traced"), col("tags")),
            min_overlap,
        )
    member = struct("block", "node", "group", *SUMMARY_COLUMNS, *filter_columns)
    return (
        tiled.select(
            "bucket", sort_array(array("block", "other")).alias("blocks"), member
        )
        .toDF("bucket", "blocks", "member")
        .repartition(parallelism(tiled.sparkSession), "bucket", "blocks")
        .groupBy("bucket", "blocks")
        .agg(collect_list("member").alias("members"))
        .filter(F.size("members") > 1)
        .mapInArrow(generate_pair_batches, "a bigint, b bigint")
        .distinct()
    )


def _check(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize whether each pair's texts are ``similar``. Each text is shuffled once per pair."""
    endpoints = array(
        *(record(node=col(side), a=col("a"), b=col("b")) for side in "ab")
    )
    endpoint_rows = materialize(pairs.select(inline(endpoints)))
    pair_texts = (
        _with_texts(endpoint_rows, texts)
        .repartition(parallelism(texts.sparkSession), "a", "b")
        .groupBy("a", "b")
        .agg(collect_list("text").alias("texts"))
    )
    is_similar = similarity.similar(col("texts")[0], col("texts")[1])
    return materialize(pair_texts.select("a", "b", is_similar.alias("similar")))


def _with_texts(endpoints: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each pair endpoint to its text, salting if skewed. A hub may be in a third of all pairs."""
    max_degree = endpoints.groupBy("node").count().agg(F.max("count")).first()[0] or 0
    if max_degree <= _MAX_UNSALTED_PAIRS:
        return texts.join(broadcast_if_small(endpoints), "node")
    nodes = materialize(endpoints.select("node").distinct())
    # Without the hint the pairs might be broadcast, which would undo the salting.
    required_texts = texts.join(broadcast_if_small(nodes), "node", "left_semi").hint(
        "merge"
    )
    keyed_endpoints = endpoints.withColumn("pair", xxhash64("a", "b"))
    return salted_join(
        keyed_endpoints, required_texts, "node", spread_by="pair", how="inner"
    ).drop("pair")
