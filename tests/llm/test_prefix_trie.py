"""All conversations in these tests are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql.functions import array, coalesce, collect_list, sort_array

from tests.compare import assert_same_rows, collect_rows
from tests.made_up import frame
from tonemill.llm import prefix_trie
from tonemill.llm.prefix_trie import build_trie, compute_terminal_digests
from tonemill.llm.time_forward import SpillingQueue

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie(conversations):
    """Return each node's statistics and the IDs ending there, given (role, text) lists by ID."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaf_counts = defaultdict(int)
    saved_bytes = defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaf_counts[node] += not children[node]
        if node:
            saved_bytes[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            children[node[:-1]].add(node)
            leaf_counts[node[:-1]] += leaf_counts[node]
            saved_bytes[node[:-1]] += saved_bytes[node]
    return [
        (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
        )
        + (
            leaf_counts[node],
            saved_bytes[node],
            [i for i in ids if len(conversations[i]) == len(node)],
        )
        for node, ids in members.items()
    ]


def create_turns_df(spark, conversations):
    rows = [
        (i, 10 * n, *turn)
        for i, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return frame(spark, TURNS_SCHEMA, rows)


def summarize_trie(trie):
    terminal_ids = trie.endings.groupBy("node").agg(
        sort_array(collect_list("conv_id")).alias("ids")
    )
    joined = trie.nodes.join(terminal_ids, "node", "left").drop("node", "parent")
    return joined.withColumn("ids", coalesce("ids", array()))


def test_spilling_queue_pops_in_time_order_with_bounded_buffer(tmp_path):
    rng = random.Random(0)
    queue = SpillingQueue(str(tmp_path), 16)
    pending = defaultdict(list)
    for now in range(200):
        assert sorted(queue.pop_all(bytes([now]))) == sorted(pending.pop(now, []))
        for due_time in (rng.randrange(now + 1, 256) for _ in range(9)):
            pending[due_time].append((now, -(2**62)))
            queue.push((bytes([due_time]), now, -(2**62)))
        assert len(queue._fresh) < 16
    assert len(list(tmp_path.iterdir())) > 50


def test_trie_matches_reference_with_small_shards_and_queues(
    spark, like_a_cluster, monkeypatch
):
    rng = random.Random(1)
    turns = [("user", "hi"), ("user", "é😀"), ("assistant", "hi")]
    ids = range(-50, 250)
    conversations = {
        i: rng.choices(turns, [6, 1, 1], k=rng.randint(1, 11)) for i in ids
    }
    conversations[999] = rng.choices(turns, k=700)
    conversations[1000] = conversations[999][:350] + turns
    monkeypatch.setattr("tonemill.llm.tables.MAX_BROADCAST_ROWS", 0)
    trie = build_trie(
        create_turns_df(spark, conversations), shard_size=4, queue_capacity=2
    )
    assert_same_rows(summarize_trie(trie), reference_trie(conversations))


def test_shared_prefix_does_not_cause_shard_skew(spark):
    prefix = [("system", "be brief")]
    conversations = {
        i: [*prefix, ("user", str(i % 90)), ("user", str(i))] for i in range(900)
    }
    paths = prefix_trie._paths(create_turns_df(spark, conversations), None)
    shard_sizes = (
        prefix_trie._build_nodes(paths, shard_size=50).groupBy("shard").count()
    )
    assert sorted(collect_rows(shard_sizes.select("count"))) == [(2,)] + [(11,)] * 90


def test_handles_edge_cases(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 5, "a", long_text),
        (1, None, None, None),
        (2, -9, "", ""),
        (2, 0, "a", long_text),
    ]
    rows += [(3, 0, "a", "b:c")] * 2 + [(4, 0, "a:b", "c"), (None, 0, "a", "lost")]
    turns = frame(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "1 depth", "2 node", "3 row", "4 content"
    )
    expected = {
        1: [("", ""), ("a", long_text)],
        3: [("a", "b:c")] * 2,
        4: [("a:b", "c")],
        -7: [],
    }
    conv_ids = frame(spark, "conv_id long", [(-7,), (-7,), (1,), (None,)])
    trie = build_trie(turns, conv_ids)
    assert_same_rows(summarize_trie(trie), reference_trie(expected | {2: expected[1]}))


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [(1, 0, "a", "x"), (1, 0, "a", "y"), (2, 7, "a", "y"), (2, 7, "a", "x")]
    nodes = build_trie(frame(spark, TURNS_SCHEMA, rows)).nodes
    assert_same_rows(nodes.select("depth", "n_convs"), [(0, 2), (1, 2), (2, 2)])


def test_empty_input_produces_empty_trie(spark):
    trie = build_trie(frame(spark, TURNS_SCHEMA, []))
    assert trie.nodes.isEmpty() and compute_terminal_digests(trie.endings).isEmpty()


def test_digests_hash_ids_in_numeric_order_across_chunks(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "_IDS_PER_CHUNK", 8)
    ids = {b"hot": [*range(-300, 2000, 3), 2**63 - 1], b"one": [5]}
    endings = frame(
        spark, "node binary, conv_id long", [(n, i) for n in ids for i in ids[n][::-1]]
    )
    serialized = {
        node: ",".join(map(str, conv_ids)).encode() for node, conv_ids in ids.items()
    }
    expected = [
        (node, hashlib.sha256(payload).hexdigest())
        for node, payload in serialized.items()
    ]
    assert_same_rows(compute_terminal_digests(endings), expected)
