from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from tests import made_up, plain
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import frame
from tonemill.functions.text import split_words
from tonemill.models.vocabulary import SPECIAL_TOKENS, Vocabulary
from tonemill.operators import encoding, word_counts

EDGE_CASE_CHARS = "abAB  \t\n\r\x0b\x00\x1f\x85\xa0\xad\u200b\u2028\u3000\ufffdéÉ\u0301İΣςß#$¿—€½好\uf900영😀"
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)


def make_vocabulary(token_to_id):
    return Vocabulary(
        pa.table({"token": list(token_to_id), "token_id": list(token_to_id.values())})
    )


def tokenize_to_ids(vocabulary, texts):
    pieces = vocabulary.pieces(pa.array(texts, pa.string()))
    return [vocabulary.ids[indexes].tolist() for indexes in pieces.to_pylist()]


@deterministic_settings
@given(st.lists(st.none() | st.text(EDGE_CASE_CHARS, max_size=20)))
def test_split_words_matches_reference(texts):
    actual = split_words(pa.array(texts, pa.string())).to_pylist()
    assert actual == [plain.words(text or "") for text in texts]


def test_split_words_ignores_whitespace_at_end_of_batch():
    for text in made_up.generate_fuzz_strings(EDGE_CASE_CHARS, 500, longest=60):
        assert split_words(pa.array([text, "$ "]))[1].as_py() == ["$"]


@deterministic_settings
@given(
    st.sets(
        st.tuples(st.sampled_from(["", "##"]), st.text("abя", min_size=1, max_size=4))
    ),
    st.lists(st.text("abя !", max_size=12)),
)
def test_tokenization_is_greedy_for_any_vocabulary(token_parts, texts):
    tokens = [*sorted(map("".join, token_parts)), *SPECIAL_TOKENS]
    token_to_id = {token: 2**40 - 5 * i for i, token in enumerate(tokens)}
    expected = [
        [i for w in plain.words(text) for i in plain.word_pieces(w, token_to_id)]
        for text in texts
    ]
    assert tokenize_to_ids(make_vocabulary(token_to_id), texts) == expected


def test_word_over_100_characters_maps_to_unknown_token():
    token_to_id = {token: i for i, token in enumerate([*SPECIAL_TOKENS, "я", "##я"])}
    assert tokenize_to_ids(make_vocabulary(token_to_id), ["я" * 100, "я" * 101]) == [
        [4] + [5] * 99,
        [1],
    ]


def test_token_ids_match_tokenizers_library(tables):
    reference_tokenizer = Tokenizer(models.WordPiece(tables.ids, unk_token="[UNK]"))
    reference_tokenizer.normalizer = normalizers.BertNormalizer()
    reference_tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = list(tables.texts().values())
    expected = [reference_tokenizer.encode(text).ids for text in texts]
    assert tokenize_to_ids(make_vocabulary(tables.ids), texts) == expected


def test_rejects_invalid_vocabulary():
    with pytest.raises(ValueError, match=r"lacks \[SEP\]"):
        make_vocabulary({"[PAD]": 0, "[UNK]": 1, "[CLS]": 2})
    with pytest.raises(ValueError, match="twice"):
        make_vocabulary(dict.fromkeys(SPECIAL_TOKENS, 0))


def test_pads_and_truncates_to_fixed_length(spark):
    cases = {
        "this movie sucks": [2, 4, 5, 8, 9, 3, 0, 0],
        "This movie is OK": [2, 4, 5, 6, 7, 3, 0, 0],
        "Café!": [2, 10, 11, 3, 0, 0, 0, 0],
        "sucky movie": [2, 1, 5, 3, 0, 0, 0, 0],
        "": [2, 3, 0, 0, 0, 0, 0, 0],
        "[SEP]": [2, 1, 1, 1, 3, 0, 0, 0],
        "ok ok ok ok ok ok": [2, 7, 7, 7, 7, 7, 7, 3],
        "this movie is ok this movie is ok": [2, 4, 5, 6, 7, 4, 5, 3],
    }
    vocabulary = made_up.encoder().vocabulary
    texts_df = frame(spark, "id int, text string", enumerate(cases))
    padded_df = encoding.pad_fixed(
        encoding.encode(texts_df, vocabulary, 8), vocabulary, 8
    )
    expected = [
        (i, ids, [int(x > 0) for x in ids], i == 7)
        for i, ids in enumerate(cases.values())
    ]
    assert_same_rows(
        padded_df.select("id", "input_ids", "attention_mask", "truncated"), expected
    )


def test_each_batch_is_padded_to_its_longest_sequence(spark):
    rows = [(1, ["ok", "ok " * 9]), (2, [""]), (3, []), (4, None)]
    batches_df = frame(spark, "id int, texts array<string>", rows)
    encoded_df = encoding.encode_batches(
        batches_df, made_up.encoder().vocabulary, max_length=4
    )
    expected = [(1, 0, [2, 7, 3, 0]), (1, 1, [2, 7, 7, 3]), (2, 0, [2, 3])]
    assert_same_rows(encoded_df.select("id", "pos", "input_ids"), expected)


def test_padding_does_not_change_embedding(spark):
    encoder = made_up.encoder()
    rows = [
        ([2, 12, 3], None),
        ([2, 12, 3, 0], [1, 1, 1, 0]),
        ([0, 2, 12, 3], [0, 1, 1, 1]),
    ]
    encoded_df = frame(
        spark, "input_ids array<bigint>, attention_mask array<int>", rows
    )
    texts_df = frame(spark, "text string", [("good",), (None,)])
    text_result, null_result = collect_rows(
        texts_df.select(encoding.text_vector("text", encoder))
    )
    assert (
        collect_rows(encoded_df.select(encoding.token_vector(encoder)))
        == [text_result] * 3
    )
    assert null_result == (None,)


def test_supports_custom_sequence_encoder(spark):
    def stub_encoder(input_ids, mask):
        sums = np.stack([(input_ids * mask).sum(axis=1), mask.sum(axis=1)], axis=1)
        return np.repeat(sums[:, None], mask.shape[1], axis=1)

    vocabulary = made_up.encoder().vocabulary
    texts_df = frame(
        spark, "text string", [("ok ok ok",), (None,), ("",), ("bad",)]
    ).coalesce(1)
    state_col = encoding.first_token_state(
        "text", vocabulary, lambda: stub_encoder, batch_size=3
    )
    assert collect_rows(texts_df.select(state_col)) == [
        ([26, 5],),
        (None,),
        ([5, 2],),
        ([18, 3],),
    ]
    with pytest.raises(Exception, match="one state per text and position"):
        texts_df.select(
            encoding.first_token_state("text", vocabulary, lambda: np.add)
        ).collect()


def test_built_vocabulary_covers_entire_corpus(spark):
    texts = ["b b a, Zoë 😀x", None, "", "b cd"]
    vocabulary_df = word_counts.build_vocabulary(
        frame(spark, "text string", zip(texts)), size=2
    )
    chars = [",", "a", "b", "c", "d", "e", "o", "x", "z", "😀"]
    remaining_chars = [char for char in chars if char not in "b,"]
    vocabulary = Vocabulary.from_table(vocabulary_df)
    expected = [
        *SPECIAL_TOKENS,
        "b",
        ",",
        *remaining_chars,
        *(f"##{char}" for char in chars),
    ]
    assert vocabulary.tokens.to_pylist() == expected
    assert vocabulary.unknown_id not in sum(tokenize_to_ids(vocabulary, texts), [])


def test_approx_word_counts_stay_within_error_bound(spark, like_a_cluster):
    samples = np.random.default_rng(0).zipf(1.3, size=(2000, 10))
    texts = [" ".join(f"w{n}" for n in row) for row in samples]
    exact_counts = Counter(word for text in texts for word in text.split())
    corpus_df = frame(spark, "text string", zip(texts)).repartition(3)
    estimates = dict(
        collect_rows(word_counts.approx_word_counts(corpus_df, counters=100))
    )
    assert 100 <= len(estimates) <= 300 < len(exact_counts)
    assert all(
        0 <= n - estimates.get(word, 0) <= samples.size / 100
        for word, n in exact_counts.items()
    )


def test_rows_are_padded_to_longest_sequence(spark):
    vocabulary = made_up.encoder().vocabulary
    encoded_df = encoding.encode(
        frame(spark, "text string", zip(["", "good bad"])), vocabulary
    )
    padded_df = encoding.pad_longest(encoded_df, vocabulary).select(
        "input_ids", "attention_mask"
    )
    assert collect_rows(padded_df) == [
        ([2, 3, 0, 0], [1, 1, 0, 0]),
        ([2, 12, 13, 3], [1, 1, 1, 1]),
    ]
