import gc
import random
import tracemalloc
import weakref
from functools import cache
from types import SimpleNamespace

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    create_docs_df,
    create_edge_case_docs,
    edge_case_rows,
    get_executed_plan,
    generate_prose,
)
from tests.made_up import frame, generate_fuzz_strings
from tonemill.llm import pieces, queries
from tonemill.llm.piece_lattice import Lattice

TEXT_FRAGMENTS = [
    *" " * 4,
    " " * 19,
    *"aeéñt\n\t\x00😀梦𪚥ﬁ7=-",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "====",
    "ла",
]


@pytest.fixture(scope="module")
def model(spark):
    return pieces.read_model(spark)


def test_unigram_segmentation_is_optimal_regardless_of_word_order():
    rng = random.Random(0)
    scores = {
        piece: -rng.uniform(1, 9)
        for piece in generate_fuzz_strings("abc", 60, longest=4)
        if piece
    }
    unk_score = min(scores.values()) - 10

    @cache
    def best_score(word):
        prefixes = [
            word[:n] for n in range(1, len(word) + 1) if n == 1 or word[:n] in scores
        ]
        return max(
            (scores.get(p, unk_score) + best_score(word[len(p) :]) for p in prefixes),
            default=0,
        )

    words = generate_fuzz_strings("aabbcc?", 2000, longest=10)
    for batch in (words, sorted(words)):
        for word, segments in zip(
            batch, Lattice(scores, by_merges=False).cut(batch), strict=True
        ):
            assert "".join(segments) == word
            assert sum(
                scores.get(piece, unk_score) for piece in segments
            ) == pytest.approx(best_score(word))


def test_token_ids_match_sentencepiece(model, monkeypatch):
    monkeypatch.setattr(pieces, "_MAX_REMEMBERED_BYTES", 100_000)
    codec = pieces.Codec(model)
    reference = SentencePieceProcessor(model_proto=model)
    texts = [
        *generate_fuzz_strings([*TEXT_FRAGMENTS, "▁"], 6000, longest=14),
        "ab" * 50_000,
        " " * 5000,
    ]
    for batch in ([""], texts[:500], texts[:2000], texts[:2000], texts):
        assert codec.encode(batch).to_pylist() == reference.encode(batch)


def test_lattice_is_freed_without_cyclic_gc():
    lattice = Lattice({"a": -1.0, "b": -2.0, "ab": 0.0}, by_merges=True)
    assert list(lattice.cut(["abb"])) == [["ab", "b"]]
    lattice_ref = weakref.ref(lattice)
    gc.disable()
    try:
        del lattice
        assert lattice_ref() is None
    finally:
        gc.enable()


@pytest.fixture
def task(spark, model, monkeypatch):
    """Return the encoder's ``mapInArrow`` function so tests can call it in-process."""
    docs = create_docs_df(spark, [])
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, func, schema: func)
    return pieces.encode(docs, model, verify=True)


def test_large_batch_is_encoded_with_bounded_memory(task):
    text = generate_prose(0, 300)
    batch = pa.record_batch(
        {"doc_id": range(4000), "text": [f"{i} {text}" for i in range(4000)]}
    )
    tracemalloc.start()
    try:
        n_round_trips = sum(
            encoded["round_trips"].true_count for encoded in task(iter([batch]))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_round_trips == 4000
    assert peak_bytes < 30 << 20


def test_task_releases_pool_memory_after_freeing_buffers(task, monkeypatch):
    batch = pa.record_batch({"doc_id": [1], "text": [generate_prose(0, 20_000)]})
    baseline = pa.total_allocated_bytes()
    allocated = []
    pool = SimpleNamespace(
        release_unused=lambda: allocated.append(pa.total_allocated_bytes() - baseline)
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    (encoded,) = task(iter([batch]))
    assert allocated and allocated[-1] < 1.5 * encoded.nbytes < allocated[0]


def test_consecutive_unknown_tokens_collapse_within_each_text():
    ids = pa.array([[0, 0, 5, 0, 0], [], [0, 7, 7, 0]], pa.list_(pa.int32()))
    assert pieces._collapse_unknown_runs(ids, 0).to_pylist() == [
        [0, 5, 0],
        [],
        [0, 7, 7, 0],
    ]


def test_encode_decode_round_trip(spark, model):
    texts = [
        *generate_fuzz_strings(TEXT_FRAGMENTS, 1000, longest=14),
        generate_prose(0, 150_000),
    ]
    encoded = pieces.encode(create_docs_df(spark, texts), model)
    assert "Exchange" not in get_executed_plan(encoded)
    assert_same_rows(pieces.decode(encoded, model), enumerate(texts))


def test_decode_handles_empty_control_and_invalid_ids(spark, model):
    (word_id,) = SentencePieceProcessor(model_proto=model).encode("word")
    lead_byte_id = SentencePieceProcessor(model_proto=model).piece_to_id("<0xE2>")
    ids = [None, [], [1, word_id, 2], [word_id, None, -1, 10**6, 0], [lead_byte_id]]
    decoded = pieces.decode(
        frame(spark, "doc_id int, ids array<int>", enumerate(ids)), model
    )
    assert_same_rows(decoded, enumerate(["", "", "word", "word" + "�" * 4, "�"]))


def test_handles_edge_cases_and_empty_input(spark, model):
    docs = create_edge_case_docs(spark, "a▁b")
    reference = SentencePieceProcessor(model_proto=model)
    expected = [
        (doc_id, ids := reference.encode(text or ""), len(ids), text != "a▁b")
        for doc_id, text, _ in edge_case_rows("a▁b")
    ]
    assert collect_rows(pieces.encode(docs, model, verify=True)) == expected
    assert pieces.decode(pieces.encode(docs.limit(0), model), model).isEmpty()


def test_query_encodes_and_round_trips_every_document(spark, data_dir, tables, model):
    reference = SentencePieceProcessor(model_proto=model)
    expected = [
        (doc["doc_id"], ids := reference.encode(doc["text"] or ""), len(ids), True)
        for doc in tables["documents"]
    ]
    assert sorted(collect_rows(queries.encode_pieces(spark, data_dir))) == sorted(
        expected
    )
