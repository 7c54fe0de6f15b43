"""Tests for subword learning against a reference trainer that merges one pair at a time."""

import heapq
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests import plain
from tests.compare import collect_rows
from tests.made_up import append_parquet_file, frame, generate_fuzz_strings
from tonemill.models.vocabulary import SPECIAL_TOKENS, Vocabulary
from tonemill.operators import subwords
from tonemill.operators.encoding import token_ids
from tonemill.plans.datasets import learn_vocabulary
from tonemill.queries import text


def train_reference_vocabulary(word_counts, vocab_size):
    characters = sorted({character for word in word_counts for character in word})
    tokens = dict.fromkeys(
        [*SPECIAL_TOKENS, *characters, *(f"##{c}" for c in characters)]
    )
    segmentations = {}
    pair_counts = Counter()
    words_by_pair = defaultdict(set)
    heap = []

    def update_segmentation(word, pieces):
        for sign, segmentation in ((-1, segmentations.get(word, ())), (1, pieces)):
            for pair in pairwise(segmentation):
                pair_counts[pair] += sign * word_counts[word]
                words_by_pair[pair].add(word)
                heapq.heappush(heap, (-pair_counts[pair], pair))
        segmentations[word] = pieces

    for word in filter(lambda word: len(word) <= 100, word_counts):
        update_segmentation(word, [word[0], *(f"##{c}" for c in word[1:])])
    while heap and len(tokens) < vocab_size:
        negated_count, pair = heapq.heappop(heap)
        if 0 < pair_counts[pair] == -negated_count:
            tokens[merged_token := pair[0] + pair[1][2:]] = None
            for word in words_by_pair.pop(pair):
                pieces = []
                for piece in segmentations[word]:
                    pieces.append(piece)
                    if tuple(pieces[-2:]) == pair:
                        pieces[-2:] = [merged_token]
                update_segmentation(word, pieces)
    return list(tokens)


def count_pieces(word_counts, tokens):
    ids = {token: token for token in tokens}
    piece_counts = Counter()
    for word, occurrences in word_counts.items():
        for piece in plain.word_pieces(word, ids):
            piece_counts[piece] += occurrences
    return piece_counts


def count_words(texts):
    return Counter(word for document in texts for word in plain.words(document or ""))


def test_zero_growth_matches_sequential_trainer(spark):
    texts = [
        "Low lower lowest, NEWEST wider",
        "aaaaa aaa banana bandana",
        "é" * 101,
        "",
        None,
    ]
    vocabulary_df = subwords.learn_subwords(
        frame(spark, "text string", zip(texts)), size=42, growth=0
    )
    assert sorted(collect_rows(vocabulary_df)) == list(
        enumerate(train_reference_vocabulary(count_words(texts), 42))
    )


def test_overlapping_pairs_merge_by_rank_then_left_to_right(spark):
    words_df = frame(
        spark,
        "pieces array<string>",
        [(list(w),) for w in ("aaaaa", "abcd", "ab", "c")],
    )
    merged_df = words_df.select(
        subwords._joined("pieces", [tuple(p) for p in ("bc", "aa", "ab", "cd")])
    )
    assert collect_rows(merged_df) == [
        (["aa", "aa", "a"],),
        (["a", "bc", "d"],),
        (["ab"],),
        (["c"],),
    ]


def test_rerun_overwrites_stored_vocabulary_and_tokenizes_corpus(spark, tmp_path):
    texts = generate_fuzz_strings(["ab", "c", "Dé", " "], 60)
    corpus_path = append_parquet_file(
        tmp_path / "in", "reviews", [(i, 0, "train", t) for i, t in enumerate(texts)]
    )
    with pytest.raises(ValueError, match="too few"):
        learn_vocabulary(spark, corpus_path, f"{tmp_path}/out", size=13)
    for size in (14, 5000):
        learn_vocabulary(spark, corpus_path, f"{tmp_path}/out", size=size, growth=1)
    vocabulary = Vocabulary.from_table(spark.read.parquet(f"{tmp_path}/out/vocabulary"))
    tokenized_rows = collect_rows(
        spark.read.parquet(corpus_path).select(token_ids("text", vocabulary))
    )
    assert [len(ids) for (ids,) in tokenized_rows] == [
        len(plain.words(document)) for document in texts
    ]


def test_empty_corpus_yields_only_special_tokens(spark):
    vocabulary_df = subwords.learn_subwords(frame(spark, "text string", []))
    assert collect_rows(vocabulary_df) == list(enumerate(SPECIAL_TOKENS))


def test_token_count_is_within_one_percent_of_sequential_trainer_in_few_passes(
    spark, data_dir, tables, monkeypatch
):
    original_merge, passes = subwords._joined, []
    monkeypatch.setattr(
        subwords, "_joined", lambda *args: passes.append(1) or original_merge(*args)
    )
    ids, tokens, occurrences = zip(
        *sorted(collect_rows(text.learn_subword_vocabulary(spark, data_dir)))
    )
    word_counts = count_words(
        review["text"] for review in tables["reviews"] if review["split"] == "train"
    )
    piece_counts = count_pieces(word_counts, tokens)
    assert ids == tuple(range(8000)) and len(set(tokens)) == 8000 and len(passes) <= 20
    assert list(occurrences) == [piece_counts[token] for token in tokens]
    assert (
        piece_counts.total()
        <= 1.01
        * count_pieces(
            word_counts, train_reference_vocabulary(word_counts, 8000)
        ).total()
    )
