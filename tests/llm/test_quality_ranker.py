import zlib

import numpy as np
import pytest

from tests import plain
from tests.compare import collect_rows
from tests.llm.corpora import (
    create_docs_df,
    create_edge_case_docs,
    generate_prose,
    with_colliding_columns,
)
from tests.made_up import append_parquet_file, frame
from tonemill.llm import queries
from tonemill.llm.logistic import fit_logistic, sigmoid
from tonemill.llm.quality_ranker import (
    Training,
    classify_quality,
    fit_ranker,
    sample_preference_pairs,
)
from tonemill.llm.text_features import text_features

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_low_quality_text(seed, noise_ratio):
    """Generate prose with the last ``noise_ratio`` of words uppercased and suffixed with "!!"."""
    words = generate_prose(seed).split()
    n_clean = round((1 - noise_ratio) * len(words))
    return " ".join(words[:n_clean] + [f"{word.upper()}!!" for word in words[n_clean:]])


def test_logistic_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    differences[rng.random(20_000) > sigmoid(differences @ true_weights)] *= -1
    ones = np.ones(20_000)
    assert fit_logistic(differences, ones, ones, 1e-3) == pytest.approx(
        true_weights, abs=0.08
    )


def test_text_features_are_independent_of_batch():
    texts = ["", "a", "a a a", "a", generate_prose(0), "😀", generate_prose(0)]
    unbatched = np.vstack([text_features([text]) for text in texts])
    assert (
        np.array_equal(text_features(texts), unbatched) and np.isfinite(unbatched).all()
    )


def test_ranker_orders_unseen_texts_by_noise_level(spark):
    docs = create_docs_df(
        spark, [generate_low_quality_text(i, i % 5 / 4) for i in range(100)]
    )
    pairs = [(i, i + 1) for i in range(100) if i % 5 < 4] + [(None, 1), (1, 999)]
    ranker = fit_ranker(docs, frame(spark, "preferred long, other long", pairs))
    unseen_docs = create_docs_df(
        spark, [generate_low_quality_text(500 + i, i / 4) for i in range(5)]
    )
    scores = collect_rows(unseen_docs.select(ranker.merit("text")))
    assert scores == sorted(scores, reverse=True)


def test_pairs_are_distinct_balanced_and_bounded(spark):
    labels = frame(spark, LABELS_SCHEMA, [(i, int(i < 6)) for i in range(10)])
    assert sorted(collect_rows(sample_preference_pairs(labels))) == [
        (a, b) for a in range(6) for b in range(6, 10)
    ]
    assert (
        len(set(collect_rows(sample_preference_pairs(labels, Training(max_pairs=5)))))
        == 5
    )


def test_decision_threshold_is_at_given_quantile_of_all_documents(spark):
    docs = create_docs_df(
        spark, [generate_low_quality_text(i, i / 200) for i in range(200)]
    )
    labels = frame(spark, LABELS_SCHEMA, [(i, int(i < 100)) for i in range(0, 200, 10)])
    rows = classify_quality(docs, labels, quantile=0.8, min_score=0.3).collect()
    assert sum(row.predicted for row in rows) == pytest.approx(40, abs=1)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_handles_edge_cases_long_text_missing_labels_and_empty_input(spark):
    docs = create_edge_case_docs(spark, generate_prose(0, 120_000))
    label_rows = [(1, 1), (1, 1), (3, 0), (2, None), (None, 0), (77, 0), (-4, 5)]
    labels = frame(spark, LABELS_SCHEMA, label_rows).selectExpr("*", "0 AS merit")
    rows = classify_quality(docs, labels).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == 7 and scores[2] == scores[3] < 0.5
    assert [row.score for row in rows].count(scores[None]) == 3
    single_class_df = classify_quality(docs, labels.filter("label = 1")).select(
        "score", "predicted"
    )
    assert [predicted for _, predicted in set(collect_rows(single_class_df))] == [1]
    assert classify_quality(
        with_colliding_columns(create_docs_df(spark, [])), labels
    ).isEmpty()


def test_query_is_accurate_on_holdout_without_label_leakage(
    spark, data_dir, tables, tmp_path
):
    rows = {
        row.doc_id: row for row in queries.classify_quality(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 5 == 0) for i, row in rows.items()
    )
    held_out = [(x["quality"], rows[x["doc_id"]]) for x in tables["labels"]]
    held_out = [(label, row) for label, row in held_out if row.held_out]
    assert np.mean([label == row.predicted for label, row in held_out]) > 0.95
    assert (
        plain.pairwise_auc(*zip(*((label, row.score) for label, row in held_out)))
        > 0.98
    )

    flipped_labels = [
        x | {"quality": x["quality"] ^ rows[x["doc_id"]].held_out}
        for x in tables["labels"]
    ]
    append_parquet_file(tmp_path / "labels.parquet", "labels", flipped_labels)
    append_parquet_file(
        tmp_path / "documents.parquet", "documents", tables["documents"][::-1]
    )
    rerun_df = queries.classify_quality(spark, str(tmp_path))
    assert {row.doc_id: row for row in rerun_df.collect()} == rows
