import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from tests.compare import assert_same_rows, collect_rows
from tests.event_log import measured
from tests.llm.corpora import (
    brute_force_clusters,
    create_docs_df,
    apply_random_edits,
    create_edge_case_docs,
    generate_prose,
)
from tests.made_up import frame
from tonemill.llm import alignment, components, linking, parity, queries, traces
from tonemill.llm.components import connected_components
from tonemill.llm.near_dedup import drop_near_duplicates, find_duplicate_clusters
from tonemill.llm.order_minhash import OrderMinHash
from tonemill.llm.tables import filter_duplicate_keys


def lcs_length(a, b):
    row = np.zeros(len(b) + 1, int)
    for symbol in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == symbol)))
    return row[-1]


def shingle_text(text):
    words = (text or "").lower().split()
    words += [""] * (5 - len(words))
    shingles = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return np.array([hash(word) for word in words]), shingles, set(shingles)


def are_near(first, second):
    def get_shared_shingle_words(doc, other):
        starts = (i for i, shingle in enumerate(doc[1]) if shingle in other[2])
        return doc[0][
            sorted({start + offset for start in starts for offset in range(5)})
        ]

    min_overlap = 4 * max(len(first[0]), len(second[0])) / 5
    if min(len(first[0]), len(second[0])) < min_overlap or first[2].isdisjoint(
        second[2]
    ):
        return False
    a = get_shared_shingle_words(first, second)
    b = get_shared_shingle_words(second, first)
    return min(len(a), len(b)) >= min_overlap and lcs_length(a, b) >= min_overlap


def reference_clusters(texts):
    return brute_force_clusters([shingle_text(text) for text in texts], are_near)


def test_banded_alignment_is_exact_across_strips(monkeypatch):
    monkeypatch.setattr(alignment, "_STRIP", 7)
    rng = np.random.default_rng(0)
    for _ in range(1500):
        a = rng.integers(0, rng.integers(1, 9), rng.integers(0, 50))
        b = np.insert(a, rng.integers(0, len(a) + 1, 6), rng.integers(0, 9, 6))
        b = b[rng.random(len(b)) < rng.uniform(0.6, 1)]
        expected_length = lcs_length(a, b)
        assert alignment.has_common_subsequence(a, b, expected_length)
        assert not alignment.has_common_subsequence(a, b, expected_length + 1)


def test_parity_filter_keeps_similar_pairs_and_prunes_dissimilar_pairs():
    rng = np.random.default_rng(0)

    def is_candidate_pair(a, b):
        members = [
            parity.unpack_member(i, i, len(x), parity.build_parity_bitmap(x))
            for i, x in enumerate((a, b))
        ]
        return any(parity.find_candidate_pairs(members, None, 0.8))

    for n in [*range(10, 700, 10), 200_000]:
        elements = rng.integers(0, 2**64, n, np.uint64)
        assert is_candidate_pair(elements, elements[n // 5 :])
        assert is_candidate_pair(elements[n // 10 :], elements[: -n // 10])
        assert n < 100 or not is_candidate_pair(elements[n // 5 :], elements[: -n // 5])


def test_sketches_collide_at_expected_rate_and_are_order_sensitive(spark):
    texts = []
    for seed in range(60):
        words = generate_prose(seed, 504).split()
        reordered = [
            word for start in range(475, -1, -25) for word in words[start : start + 25]
        ]
        texts += [" ".join(x) for x in (words, words[:404], reordered)]
    sketches_df = create_docs_df(spark, texts).select(
        OrderMinHash().sketch(col("text")).sketches
    )
    sketches = np.array(collect_rows(sketches_df)).reshape(60, 3, -1)
    assert (sketches[:, 0] == sketches[:, 1]).mean() == pytest.approx(0.8**2, abs=0.04)
    assert (sketches[:, 0] == sketches[:, 2]).mean() < 0.05


def test_connected_components_of_long_chain_and_large_star(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 2)
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 4000)),
        (7, 7),
    ]
    expected = [(node, 0) for node in range(1, 300)]
    expected += [(node, 1000) for node in [*range(1001, 4000), 5000]]
    assert_same_rows(
        connected_components(frame(spark, "a long, b long", edges)), expected
    )


def test_hub_with_largest_id_emits_one_edge_per_batch_group(monkeypatch):
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 5)
    star = pa.table({"node": [5000] * 1000, "root": range(1000)})
    combined = pa.Table.from_batches(
        components._combine_edges_map_side(iter(star.to_batches(100)))
    )
    assert len(combined) == 1000
    assert combined["node"].to_pylist().count(5000) == 2


def test_oversized_buckets_do_not_miss_duplicates(spark, settings, monkeypatch):
    base = generate_prose(0, 150)
    template = generate_prose(1, 150)
    chain = [generate_prose(2, 300)]
    for step in range(8):
        chain.append(apply_random_edits(chain[-1], 18, 900 + step))
    swapped_halves = base.split()[75:] + base.split()[:75]
    texts = [
        *(apply_random_edits(base, 1 + seed % 12, seed) for seed in range(120)),
        *(
            f"{template} {generate_prose(seed, 10 + seed % 60)}"
            for seed in range(100, 160)
        ),
        *(
            apply_random_edits(" ".join(swapped_halves), 1, seed)
            for seed in range(200, 205)
        ),
        *chain,
        *[base.upper(), "a b", "A  b", "a b c", "x " * 100, "x " * 90, "x " * 50] * 2,
    ]
    monkeypatch.setattr("tonemill.llm.tables.MAX_BROADCAST_ROWS", 0)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clusters_df = find_duplicate_clusters(
            create_docs_df(spark, texts), block_size=6
        )
    assert_same_rows(clusters_df, reference_clusters(texts))


@pytest.fixture
def checked(monkeypatch):
    """Record the number of candidate pairs aligned in each pass."""
    original_check, pair_counts = linking._check, []

    def check_spy(*args):
        result_df = original_check(*args)
        pair_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(linking, "_check", check_spy)
    return pair_counts


def test_recall_with_up_to_ten_percent_of_words_edited(spark):
    texts = []
    for seed in range(300):
        n_words = (50, 100, 300, 1000)[seed % 4]
        original = generate_prose(seed, n_words)
        texts += [
            original,
            apply_random_edits(original, n_words // (10 + seed % 5), seed),
        ]
    labels = dict(
        collect_rows(
            find_duplicate_clusters(create_docs_df(spark, texts)).drop("class_size")
        )
    )
    assert all(label // 2 == doc_id // 2 for doc_id, label in labels.items())
    assert np.mean([labels[i] == labels[i + 1] for i in range(0, 600, 2)]) >= 0.95


def test_reordered_passages_are_mostly_pruned_before_alignment(spark, checked):
    passages = [generate_prose(seed, 40) for seed in range(12)]
    texts = [" ".join(random.Random(seed).sample(passages, 12)) for seed in range(100)]
    texts.append(" ".join([*texts[0].split()[60:], *texts[0].split()[:60]]))
    assert (
        find_duplicate_clusters(create_docs_df(spark, texts))
        .filter("doc_id = 100")
        .first()
        .class_id
        == 0
    )
    assert sum(checked) < 0.15 * 100 * 101 / 2


def test_large_near_duplicate_cluster_needs_few_alignments(spark, checked):
    texts = [f"{generate_prose(0, 100)} copy {i}" for i in range(2000)]
    assert_same_rows(
        find_duplicate_clusters(create_docs_df(spark, texts)),
        [(i, 0, 2000) for i in range(2000)],
    )
    assert sum(checked) < 10 * len(texts)


@pytest.fixture
def sent(monkeypatch):
    """Record the number of bucket members that reach the pairwise block comparison pass."""
    original_tiles, counts = linking._tiles, []
    monkeypatch.setattr(
        linking, "_tiles", lambda df: counts.append(df.count()) or original_tiles(df)
    )
    return counts


def test_variants_are_clustered_transitively_through_original(spark, sent):
    texts = [
        apply_random_edits(generate_prose(0, 200), 16, seed) for seed in range(1, 1000)
    ] + [generate_prose(0, 200)]
    clusters_df = find_duplicate_clusters(create_docs_df(spark, texts), block_size=16)
    assert_same_rows(clusters_df, [(i, 0, 1000) for i in range(1000)])
    assert sum(sent) < 1000


def test_non_members_are_compared_with_large_cluster_once_across_buckets(spark, sent):
    base = generate_prose(0, 150)
    duplicates = [f"{base} copy {i}" for i in range(600)]
    non_members = [f"{base} {generate_prose(seed, 50)}" for seed in range(1, 6)]
    clusters_df = find_duplicate_clusters(
        create_docs_df(spark, duplicates + non_members)
    )
    assert_same_rows(
        clusters_df, [(i, 0, 600) if i < 600 else (i, i, 1) for i in range(605)]
    )
    assert sum(sent) < 2 * len(duplicates)


@pytest.mark.parametrize("block_size", [4, 16])
def test_merged_buckets_link_only_texts_that_shared_a_bucket(
    spark, monkeypatch, block_size
):
    # Nodes 0-39 fill buckets 1-3. Nodes 40-47 form duplicate pairs outside that cluster, and only
    # the pair (46, 47) has no bucket in common.
    pair_buckets = {40: [1], 41: [1], 42: [2, -(2**63)], 43: [3, -(2**63)]}
    pair_buckets |= {44: [2, 2**63 - 1], 45: [3, 2**63 - 1], 46: [1], 47: [2]}
    buckets = dict.fromkeys(range(40), [1, 2, 3]) | pair_buckets
    texts = {
        node: (
            generate_prose(node // 2, 20)
            if node in pair_buckets
            else generate_prose(0, 30)
        )
        for node in buckets
    }
    texts[46] = texts[47] = generate_prose(1, 10)
    candidates_df = spark.createDataFrame(
        [
            (n, len(texts[n].split()), bytes(8), b"", [(4, b) for b in buckets[n]])
            for n in buckets
        ],
        "node long, size int, parity binary, outline binary, "
        "buckets array<struct<bucket_size: long, bucket: long>>",
    )
    original_blocks = linking._blocks
    monkeypatch.setattr(
        linking, "_blocks", lambda df, n: original_blocks(df.filter("node < 40"), n)
    )
    texts_df = frame(spark, "node long, text string", texts.items())
    roots_df = linking.link_similar(candidates_df, texts_df, OrderMinHash(), block_size)
    assert_same_rows(
        roots_df, [*((node, 0) for node in range(1, 40)), (41, 40), (43, 42), (45, 44)]
    )


def test_text_join_spreads_hot_node_across_partitions(spark, like_a_cluster):
    texts_df = spark.range(30_001).selectExpr(
        "id AS node", "if(id % 3 = 0, 'a b', 'c d') AS text"
    )
    pairs_df = spark.range(1, 30_001).selectExpr("0L AS a", "id AS b")
    joined_df = linking._with_texts(pairs_df.withColumn("node", col("a")), texts_df)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < sum(partition_sizes) / 2
    checked_df = linking._check(pairs_df, texts_df, OrderMinHash())
    assert sorted(collect_rows(checked_df)) == [
        (0, b, b % 3 == 0) for b in range(1, 30_001)
    ]


def test_templated_pages_and_distinct_clusters_are_pruned_from_oversized_buckets(
    spark, sent
):
    template = generate_prose(0, 200)
    suffixes = [generate_prose(1, 56), generate_prose(2, 56)]
    duplicates = [f"{template} {suffixes[i % 2]} copy {i}" for i in range(400)]
    pages = [f"{template} {generate_prose(seed, 56)}" for seed in range(400, 1000)]
    clusters_df = find_duplicate_clusters(
        create_docs_df(spark, duplicates + pages), block_size=16
    )
    assert_same_rows(
        clusters_df, [(i, i % 2, 200) if i < 400 else (i, i, 1) for i in range(1000)]
    )
    assert sum(sent) < 1000


def test_trace_overlap_filter_has_no_false_negatives():
    rng = np.random.default_rng(0)
    covered = OrderMinHash().covered
    n_tight_bounds = 0
    for n in [*range(1, 300), 200_000]:
        a, replacements = rng.integers(-(2**63), 2**63, (2, n))
        b = np.where(rng.random(n) < rng.random(), a, replacements)
        tags = [
            traces.compute_tags(x, (a == b) | (rng.random(n) < 0.5)) for x in (a, b)
        ]
        at_bound, above_bound = (
            [traces.Trace(x, covered(a == b) + k) for x in tags] for k in (0, 1)
        )
        assert traces.may_overlap(*at_bound, covered)
        assert traces.may_overlap(above_bound[0], traces.Trace(None, n), covered)
        n_tight_bounds += not traces.may_overlap(*above_bound, covered)
    assert n_tight_bounds > 270


def test_texts_spliced_from_large_cluster_are_not_aligned_with_every_member(
    spark, checked
):
    base = generate_prose(0, 150).split()
    suffixes = [generate_prose(seed, 12) for seed in range(1, 401)]
    texts = [" ".join([*base, suffix]) for suffix in suffixes]
    for i, prefix_length in enumerate([116] * 14 + [120]):
        texts.append(" ".join(base[:prefix_length] + suffixes[10 + 3 * i : 13 + 3 * i]))
    expected = reference_clusters(texts)
    assert [size for *_, size in expected[400:]] == [1] * 14 + [401]
    assert_same_rows(
        find_duplicate_clusters(create_docs_df(spark, texts), block_size=16), expected
    )
    assert checked[-1] < 100


def test_edge_case_rows_and_very_long_text(spark):
    long_text = generate_prose(3, 120_000)
    docs = create_edge_case_docs(spark, long_text)
    near_duplicate_df = docs.filter("doc_id = 3").withColumns(
        {"doc_id": lit(0), "text": lit(apply_random_edits(long_text, 900, 0))}
    )
    deduped_df = drop_near_duplicates(
        docs.union(near_duplicate_df).union(near_duplicate_df)
    )
    assert deduped_df.columns == docs.columns
    expected_df = docs.filter("doc_id = -4 or text = 'another text'").union(
        near_duplicate_df
    )
    assert_same_rows(deduped_df, collect_rows(expected_df))


def test_empty_input(spark):
    assert find_duplicate_clusters(create_docs_df(spark, [])).isEmpty()


def test_query_matches_brute_force_clusters(spark, data_dir, tables):
    docs = sorted(tables["documents"], key=lambda doc: doc["doc_id"])
    clusters = reference_clusters([doc["text"] for doc in docs])
    expected = [(docs[i]["doc_id"], docs[root]["doc_id"]) for i, root, _ in clusters]
    assert_same_rows(queries.find_near_duplicates(spark, data_dir), expected)


def test_duplicate_keys_are_found_in_one_shuffle(
    spark, tmp_path, like_a_cluster, monkeypatch
):
    monkeypatch.setattr("tonemill.llm.tables.MAX_BROADCAST_ROWS", 0)
    df = spark.range(60_000).select("id", xxhash64(col("id") % 50_000).alias("key"))
    with measured(spark, tmp_path) as baseline:
        df.repartition("key").write.format("noop").mode("append").save()
    with measured(spark, tmp_path) as metrics:
        duplicates = filter_duplicate_keys(df, "key", "n", "id").toArrow()
    assert duplicates["n"].to_pylist() == [2] * 20_000
    assert metrics.bytes_shuffled < 1.2 * baseline.bytes_shuffled


def test_hot_key_is_counted_exactly_without_partition_skew(spark, like_a_cluster):
    key_expr = "CASE WHEN id < 20000 THEN -1 WHEN id < 20003 THEN -2 WHEN id > 20010 THEN id END AS key"
    duplicates_df = filter_duplicate_keys(
        spark.range(21_000).selectExpr("id", key_expr), "key", "n", "id"
    )
    assert_same_rows(
        duplicates_df.groupBy("key", "n").count(), [(-1, 20_000, 20_000), (-2, 3, 3)]
    )
    assert (
        max(n for _, n in duplicates_df.groupBy(spark_partition_id()).count().collect())
        < 5_000
    )


def test_texts_sharing_many_buckets_emit_summaries_once(spark):
    shared_buckets = [(2, bucket) for bucket in range(40)]
    buckets = {1: [*shared_buckets, (2, 77)], 2: shared_buckets, 3: [(2, 77), (2, 99)]}
    candidates_df = spark.createDataFrame(
        [(node, 9, b"", b"", node_buckets) for node, node_buckets in buckets.items()],
        "node long, size int, parity binary, outline binary, "
        "buckets array<struct<bucket_size: long, bucket: long>>",
    )
    blocks_df = linking._blocks(candidates_df, linking.BLOCK_SIZE).select(
        "bucket", "node"
    )
    assert_same_rows(blocks_df, [(0, 1), (0, 2), (77, 1), (77, 3)])
