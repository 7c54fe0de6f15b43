import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    brute_force_clusters,
    create_docs_df,
    apply_random_edits,
    create_edge_case_docs,
    generate_prose,
)
from tests.made_up import frame, generate_fuzz_strings
from tonemill.llm import queries
from tonemill.llm.spot_signatures import SpotSigs, jaccard, matching_classes


def reference_signatures(text, method=SpotSigs()):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchors = set(method.anchors)
    content_words = [word for word in words if word not in anchors]
    signatures, last_anchor_pos, offset = set(), 0, 0
    for pos, word in enumerate(words):
        offset += word not in anchors
        last_anchor_pos = pos if word in anchors else last_anchor_pos
        if pos == last_anchor_pos or pos - last_anchor_pos > method.max_gap:
            window = content_words[
                offset : offset + method.spacing * method.chain_length
            ]
            signatures.add((word, *window[method.spacing - 1 :: method.spacing]))
    return signatures


def reference_jaccard(a, b):
    return len(a & b) / len(a | b) if a or b else 1.0


def reference_clusters(texts):
    def is_near_duplicate(left, right):
        (text_a, a), (text_b, b) = left, right
        return (
            text_a == text_b or not a.isdisjoint(b) and reference_jaccard(a, b) >= 0.8
        )

    return brute_force_clusters(
        [(text or "", reference_signatures(text)) for text in texts], is_near_duplicate
    )


@pytest.mark.parametrize(
    "method", [SpotSigs(), SpotSigs(chain_length=3, spacing=2, max_gap=2)]
)
def test_fingerprint_jaccard_similarity_matches_reference(spark, method):
    texts = generate_fuzz_strings(
        ["the ", "Of ", "cat ", "Dög, ", "sat\n", "7 ", "| "], 400, longest=14
    )
    long_text = generate_prose(0, 150_000)
    pairs = [
        *zip(texts, texts[1:]),
        (None, ""),
        (long_text, long_text[: len(long_text) // 2]),
    ]
    signatures = frame(spark, "a string, b string", pairs).select(
        method.elements("a").alias("a"), method.elements("b").alias("b")
    )
    actual = signatures.select(
        F.size("a"),
        *(jaccard(signatures.a, signatures.b, threshold) for threshold in (0, 0.4)),
    )
    expected = []
    for a, b in ((reference_signatures(x, method) for x in pair) for pair in pairs):
        similarity = reference_jaccard(a, b)
        expected.append((len(a), similarity, similarity * (similarity >= 0.4)))
    assert collect_rows(actual) == expected


def test_finds_near_duplicates_across_length_partitions_and_despite_boilerplate(spark):
    words = generate_prose(0, 260).split()
    texts = [
        *(" ".join(words[:n]) for n in (40, 52, 62, 100, 112, 200, 230)),
        *(
            apply_random_edits(generate_prose(1, 200), 2 + seed % 12, seed)
            for seed in range(40)
        ),
        f"Home | Shop | Login | {generate_prose(2, 200)}",
        f"{generate_prose(2, 200)} Share Print Comments Newsletter",
    ]
    expected = reference_clusters(texts)
    assert expected[-1][1] == expected[-2][1]
    assert_same_rows(
        matching_classes(create_docs_df(spark, texts), block_size=8), expected
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_docs(spark, generate_prose(3))
    expected = [
        (1, 1, 3),
        (1, 1, 3),
        (None, 1, 3),
        (1, 1, 1),
        (2, 2, 2),
        (3, 2, 2),
        (-4, -4, 1),
    ]
    assert_same_rows(matching_classes(docs), expected)
    assert matching_classes(docs.limit(0)).isEmpty()


def test_query_matches_brute_force_clustering(spark, data_dir, tables):
    docs = sorted(tables["documents"], key=lambda doc: doc["doc_id"])
    clusters = reference_clusters([doc["text"] for doc in docs])
    expected = [
        (docs[i]["doc_id"], docs[first_idx]["doc_id"], size)
        for i, first_idx, size in clusters
    ]
    assert_same_rows(queries.match_fingerprints(spark, data_dir), expected)
