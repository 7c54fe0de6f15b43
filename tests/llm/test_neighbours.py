import math

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import with_colliding_columns
from tests.made_up import frame
from tonemill.llm import neighbours, queries
from tonemill.llm.neighbours import GraphIndexConfig, build_index, nearest
from tonemill.llm.small_world import SmallWorldGraph
from tonemill.sources.scratch import materialize

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(rows, query_rows, k=5):
    def normalize_valid_vectors(records):
        non_null = [(i, v) for i, v in records if i is not None and v and None not in v]
        return [
            (i, np.divide(v, norm))
            for i, v in non_null
            if 0 < (norm := math.hypot(*v)) < np.inf
        ]

    candidates = normalize_valid_vectors(rows)
    scores_by_query = {}
    for query_id, query in normalize_valid_vectors(query_rows):
        scores = scores_by_query.setdefault(query_id, {})
        for vec_id, vector in candidates:
            if vec_id != query_id and len(vector) == len(query):
                scores[vec_id] = max(scores.get(vec_id, -2), float(query @ vector))
    return [
        (query_id, rank, *neighbour)
        for query_id, scores in scores_by_query.items()
        for rank, neighbour in enumerate(
            sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k], 1
        )
    ]


def recall(result_df, expected):
    ground_truth = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    hits = [
        (score, ground_truth[q, v])
        for q, _, v, score in collect_rows(result_df)
        if (q, v) in ground_truth
    ]
    assert all(score == pytest.approx(exact, abs=1e-12) for score, exact in hits)
    return len(hits) / len(ground_truth)


def search(spark, rows, query_rows, config=GraphIndexConfig(), **options):
    index_df = materialize(
        build_index(with_colliding_columns(frame(spark, SCHEMA, rows)), config)
    )
    return nearest(
        index_df, with_colliding_columns(frame(spark, SCHEMA, query_rows)), **options
    )


def test_search_visits_small_fraction_of_graph(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(6100, 8)).astype(np.float32)
    unit_vectors, query_vectors = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [6000]
    )
    built_graph = SmallWorldGraph.build(unit_vectors, degree=8, beam=32)
    expected_shapes = [(6000, 16), (750, 8), (93, 8), (11, 8), (1, 8)]
    assert [layer.shape for layer in built_graph.layers] == expected_shapes
    graph = SmallWorldGraph.from_flat(
        unit_vectors, [6000, 750, 93, 11, 1], built_graph.neighbours
    )
    visit_counts = []
    original_cosines = SmallWorldGraph._cosines

    def cosines_spy(self, query_batch, nodes):
        visit_counts.append((nodes >= 0).sum())
        return original_cosines(self, query_batch, nodes)

    monkeypatch.setattr(SmallWorldGraph, "_cosines", cosines_spy)
    assert (
        graph.search(query_vectors, 16)[:, 0]
        == (query_vectors @ unit_vectors.T).argmax(axis=1)
    ).mean() > 0.97
    assert sum(visit_counts) < 0.06 * len(query_vectors) * len(unit_vectors)


@pytest.mark.parametrize("layout", ["uniform", "clusters", "one dense spot"])
def test_recall_against_brute_force_with_full_shards(spark, layout):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(16_000, 64))
    if layout == "clusters":
        vectors = 0.1 * vectors + rng.normal(size=(40, 64))[rng.integers(0, 40, 16_000)]
    elif layout == "one dense spot":
        vectors[::3] = 0.02 * vectors[::3] + vectors[1]
    rows = list(enumerate(vectors.tolist()))
    assert (
        recall(search(spark, rows, rows[::251]), brute_force_knn(rows, rows[::251]))
        >= 0.93
    )


def test_duplicate_vectors_break_ties_by_smallest_id(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(neighbours, "_NUMBERS_PER_BLOCK", 100)
    vectors = np.random.default_rng(2).normal(size=(900, 4))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    result_df = search(
        spark, rows + rows[:1] * 500, rows[::10], GraphIndexConfig(rows_per_shard=150)
    )
    assert_same_rows(result_df, brute_force_knn(rows, rows[::10]))


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [None, None],
    ]
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1e200, 1e199]),
        (3, [3e-200, 1e-200]),
    ]
    rows += [(2, [0.0, -1.0]), (None, [1.0, 0.0])]
    rows += [(4, [1.0, 2.0, 3.0]), (-5, [1.0, 1.0, 1.0]), (6, [1.0])]
    assert_same_rows(search(spark, rows, rows), brute_force_knn(rows, rows))


def test_index_is_complete_and_independent_of_partitioning(spark):
    df = frame(
        spark,
        SCHEMA,
        enumerate(np.random.default_rng(3).normal(size=(700, 6)).tolist()),
    )
    index_df, repartitioned_index_df = (
        build_index(x, GraphIndexConfig(200)) for x in (df, df.repartition(5))
    )
    assert sorted(collect_rows(index_df)) == sorted(
        collect_rows(repartitioned_index_df)
    )
    assert sorted(i for shard in index_df.collect() for i in shard.ids) == list(
        range(700)
    )


def test_empty_inputs(spark):
    assert (
        search(spark, [], [(1, [1.0])]).isEmpty()
        and search(spark, [(1, [1.0])], []).isEmpty()
    )


def test_query_recall_against_brute_force(spark, data_dir, tables):
    rows = [(row["vec_id"], row["embedding"]) for row in tables["embeddings"]]
    expected = brute_force_knn(rows, [row for row in rows if row[0] % 50 == 0])
    result_df = queries.search_embeddings(spark, data_dir)
    assert result_df.count() == len(expected) and recall(result_df, expected) >= 0.98
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
