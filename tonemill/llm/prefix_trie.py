"""Build a trie of conversations to find shared prefixes and the savings from prefix caching.

Each node is keyed by a 128-bit hash of its turns, so texts are hashed map-side and never shuffled.
The trie is partitioned into connected shards of bounded width and height. Subtree sums are computed
within each shard, then across the shard roots, and finally recomputed within the shards that have
child shards.
"""

import hashlib
import itertools
import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    every,
    expr,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from tonemill.llm.expressions import digest, or_empty
from tonemill.llm.tables import (
    left_join_skewed,
    broadcast_if_small,
    materialize_all_with_cleanup,
)
from tonemill.llm.time_forward import QUEUE_CAPACITY, subtree_sums
from tonemill.operators.ordering import StripedFunction, Stripes, group_sum, running_sum
from tonemill.sources.scratch import materialize

SHARD_SIZE = 16_384

_HASH_LANES = ("high", "low")
_VALUE_COLUMNS = ("leaves", "saved")
_SUBTREE_SUM_COLUMNS = tuple(f"{name}_below" for name in _VALUE_COLUMNS)
# Width of the id range passed to each digest update.
_IDS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class PrefixTrie:
    """Materialized trie ``nodes``, and ``endings`` mapping each ``conv_id`` to its last ``node``.

    Each node has its ``parent``, ``depth``, ``n_convs`` and ``n_children``. ``conv_id`` is the
    smallest id among its conversations, and ``parent_conv_id`` is the same for its parent. Over the
    subtree rooted at the node, ``n_leaves`` counts leaf nodes and ``saved_bytes`` counts the bytes
    saved by storing text once rather than once per conversation.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_size: int = SHARD_SIZE,
    queue_capacity: int = QUEUE_CAPACITY,
) -> PrefixTrie:
    """Build a trie from ``conv_id, turn, role, text`` rows, with an empty root at depth 0.

    Turns are ordered by ``turn``, nulls first, with ties broken by a digest of role and text.
    Duplicate rows count as separate turns. A null role or text is treated as empty. Rows with a
    null id and extra columns are ignored. A ``conv_id`` in ``conversations`` that has no turns ends
    at the root. If there are no conversations at all, the trie has no nodes.

    A shard has fewer than ``shard_size`` branches and at most ``shard_size`` levels. Neither
    ``shard_size`` nor ``queue_capacity`` affects the result.
    """
    if shard_size < 2:
        raise ValueError("shard_size must be at least 2")

    def build_tables() -> tuple[DataFrame, DataFrame]:
        paths = materialize(_paths(turns, conversations))
        nodes = _add_subtree_sums(
            _build_nodes(paths, shard_size), shard_size, queue_capacity
        )
        return nodes, paths.filter("ends").select("conv_id", "node")

    return PrefixTrie(*materialize_all_with_cleanup(turns.sparkSession, build_tables))


def compute_terminal_digests(terminals: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of the sorted, comma-joined conversation ids ending at each ``node``.

    Id ranges are sorted and serialized in parallel. Only the hashing, which is inherently
    sequential, runs in a single task, and that task holds one range at a time.
    """

    def iter_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node, node_chunks in itertools.groupby(chunks, operator.itemgetter(0)):
            hasher = hashlib.sha256(next(node_chunks)[1])
            for _, ids in node_chunks:
                hasher.update(b"," + ids)
            yield {"node": node, "sha256": hasher.hexdigest()}

    def hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            pa.RecordBatch.from_pylist, itertools.batched(iter_digests(batches), 10_000)
        )

    serialized_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    return (
        terminals.groupBy("node", expr(f"conv_id div {_IDS_PER_CHUNK} AS chunk"))
        .agg(serialized_ids.cast("binary").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "chunk")
        .select("node", "ids")
        .mapInArrow(hash_chunks, "node binary, sha256 string")
    )


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation and node on its path, including the root.

    A prefix is hashed as the XOR of its turns' hashes, each salted by its depth. Unlike a chained
    hash, this can be computed in stripes, so even a single huge conversation is split across tasks.
    """
    role, text = or_empty("role"), or_empty("text")
    hashed_turns = materialize(
        turns.dropna(subset=["conv_id"]).select(
            col("conv_id").cast("bigint"),
            "turn",
            digest(concat_ws(":", octet_length(role), role, text)).alias("content"),
            octet_length(text).alias("n_bytes"),
            monotonically_increasing_id().alias("row"),
        )
    )
    depth = col("depth")
    turn_hashes = {
        lane: xxhash64(lit(lane), "depth", "content") for lane in _HASH_LANES
    }
    prefixes = (
        Stripes.cut(hashed_turns, ["conv_id"], ["turn", "content", "row"])
        .with_columns(depth=running_sum(lit(1)), length=group_sum(lit(1)))
        .with_columns(**{lane: _running_xor(turn_hashes[lane]) for lane in _HASH_LANES})
    )
    parent_hashes = [col(lane).bitwiseXOR(turn_hashes[lane]) for lane in _HASH_LANES]
    turn_rows = prefixes.rows.select(
        *("conv_id", "depth", "n_bytes"),
        _node_key(depth, *map(col, _HASH_LANES)).alias("node"),
        _node_key(depth - 1, *parent_hashes).alias("parent"),
        (depth == col("length")).alias("ends"),
    )
    all_conv_ids = hashed_turns.selectExpr("conv_id", "false AS ends")
    if conversations is not None:
        all_conv_ids = all_conv_ids.union(
            conversations.selectExpr("conv_id", "true").dropna()
        )
    zero = lit(0)
    root_rows = (
        all_conv_ids.groupBy("conv_id")
        .agg(every("ends").alias("ends"))
        .withColumns(
            {"depth": zero, "n_bytes": zero, "node": _node_key(zero, zero, zero)}
        )
    )
    return turn_rows.unionByName(root_rows, allowMissingColumns=True)


def _build_nodes(paths: DataFrame, shard_size: int) -> DataFrame:
    """Aggregate paths into distinct nodes, each with its metrics and the root of its ``shard``.

    A node's tier is the integer base-``shard_size`` logarithm of its conversation count, and never
    increases along a path. A new shard starts wherever the tier drops, and every ``shard_size``
    levels.
    """
    powers = [shard_size**tier for tier in range(1, 63) if shard_size**tier < 1 << 63]
    tier = reduce(
        operator.add, ((col("count") >= power).cast("int") for power in powers)
    )
    hot_nodes = paths.groupBy("node").count().filter(col("count") >= shard_size)
    tiers = materialize(hot_nodes.select("node", tier.alias("tier")))
    segment_window = Window.partitionBy(
        "conv_id", expr(f"depth div {shard_size}"), "tier"
    )
    return (
        left_join_skewed(paths, tiers, "node", spread_by="conv_id")
        .withColumn("shard", F.max("node").over(segment_window))
        .groupBy("shard", "node", "parent", "depth", "n_bytes")
        .agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            every("ends").cast("bigint").alias("leaves"),
        )
        .withColumn("saved", (col("n_convs") - 1) * col("n_bytes"))
        .drop("n_bytes")
    )


def _add_subtree_sums(
    nodes: DataFrame, shard_size: int, queue_capacity: int
) -> DataFrame:
    local_sums = materialize(subtree_sums(nodes, _VALUE_COLUMNS, queue_capacity))
    # Other parents need no lookup: each has a single child with the same conv_id and shard.
    parents = local_sums.filter(
        f"n_convs > 1 OR (depth + 1) % {shard_size} = 0"
    ).selectExpr("node AS parent", "conv_id AS parent_conv_id", "shard AS above")
    with_parents = left_join_skewed(local_sums, parents, "parent", spread_by="node")
    shard_roots = materialize(
        with_parents.filter("node = shard").select(
            "shard", "parent", "above", *_SUBTREE_SUM_COLUMNS
        )
    )
    parent_shards = broadcast_if_small(
        materialize(shard_roots.selectExpr("above AS shard").dropna().distinct())
    )

    child_shard_sums = _aggregate_across_shards(
        shard_roots, parent_shards, queue_capacity
    )
    updated_values = {
        name: col(name) + zeroifnull(f"arriving.{name}_below")
        for name in _VALUE_COLUMNS
    }
    parent_shard_nodes = with_parents.join(parent_shards, "shard", "left_semi").drop(
        "n_children", *_SUBTREE_SUM_COLUMNS
    )
    updated_nodes = parent_shard_nodes.join(
        child_shard_sums, "node", "left"
    ).withColumns(updated_values)
    recomputed = subtree_sums(updated_nodes, _VALUE_COLUMNS, queue_capacity)
    leaf_shard_nodes = with_parents.join(parent_shards, "shard", "left_anti")
    return leaf_shard_nodes.unionByName(
        recomputed, allowMissingColumns=True
    ).selectExpr(
        *("node", "parent", "conv_id", "depth"),
        "if(depth > 0, coalesce(parent_conv_id, conv_id), null) AS parent_conv_id",
        "n_convs",
        "n_children + zeroifnull(arriving.n_children) AS n_children",
        "leaves_below AS n_leaves",
        "saved_below AS saved_bytes",
    )


def _aggregate_across_shards(
    shard_roots: DataFrame, upper: DataFrame, queue_capacity: int
) -> DataFrame:
    """For each ``node`` with child shards, return their count and subtree sums as ``arriving``.

    Most shards are leaves and are added directly to their parent shard. The non-leaf shards in
    ``upper``, at most about one per ``shard_size`` turns, form a small tree that is aggregated in
    one more pass.
    """
    sums = [F.sum(name).alias(name) for name in _SUBTREE_SUM_COLUMNS]
    leaf_shards = shard_roots.join(upper, "shard", "left_anti")
    leaf_contributions = leaf_shards.selectExpr("above AS shard", *_SUBTREE_SUM_COLUMNS)
    shard_tree = (
        shard_roots.join(upper, "shard", "left_semi")
        .unionByName(leaf_contributions, allowMissingColumns=True)
        .groupBy(col("shard").alias("node"))
        .agg(F.max("above").alias("parent"), F.max("parent").alias("hangs_from"), *sums)
        .withColumnsRenamed(dict(zip(_SUBTREE_SUM_COLUMNS, _VALUE_COLUMNS)))
        .withColumn("shard", _node_key(lit(0), lit(0), lit(0)))
    )
    parent_shard_sums = subtree_sums(
        shard_tree, _VALUE_COLUMNS, queue_capacity
    ).selectExpr("hangs_from AS node", *_SUBTREE_SUM_COLUMNS)
    return (
        parent_shard_sums.union(leaf_shards.select("parent", *_SUBTREE_SUM_COLUMNS))
        .groupBy("node")
        .agg(struct(count("*").alias("n_children"), *sums).alias("arriving"))
    )


def _node_key(depth: Column, *lanes: Column) -> Column:
    """Build a binary key prefixed with the inverted depth, so keys sort in reverse level order."""
    depth_prefix = lpad(F.hex(0xFF_FFFF_FFFF - depth), 10, "0")
    return unhex(concat(depth_prefix, *(lpad(F.hex(lane), 16, "0") for lane in lanes)))


def _running_xor(column: Column) -> StripedFunction:
    def xor_up_to(frame_end: int, values: Column, window: WindowSpec) -> Column:
        return bit_xor(values).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return StripedFunction(
        within=partial(xor_up_to, 0, column),
        summary=bit_xor(column),
        across=partial(xor_up_to, -1),
        combine=lambda local_xor, preceding_xor: local_xor.bitwiseXOR(
            zeroifnull(preceding_xor)
        ),
    )
