import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    create_docs_df,
    create_edge_case_docs,
    get_executed_plan,
    generate_prose,
)
from tests.made_up import append_parquet_file, frame, generate_fuzz_strings
from tonemill.llm import queries
from tonemill.llm.quality_rules import (
    PROFILES,
    assess_documents,
    fit_profiles,
    filter_by_quality,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def reference_counts(text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def reference_js_distance(p, q):
    mixture = {key: (p.get(key, 0) + q.get(key, 0)) / 2 for key in {*p, *q}}
    kl_terms = (
        x * math.log2(x / mixture[key])
        for dist in (p, q)
        for key, x in dist.items()
        if x
    )
    return math.sqrt(sum(kl_terms) / 2)


def test_counts_match_reference_on_fuzzed_and_long_texts(spark):
    fragments = [
        "a b c d ",
        "a b c d ",
        "x ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "😀",
        "#<",
        "É",
    ]
    long_text = generate_prose(0, 150_000) + " " + generate_prose(0, 60_000)
    texts = [
        None,
        long_text,
        "a " * 100_000,
        *generate_fuzz_strings(fragments, 500, longest=25),
    ]
    actual = assess_documents(create_docs_df(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        actual, [(i, *reference_counts(text)) for i, text in enumerate(texts)]
    )


def test_keeps_prose_in_supported_languages_and_reports_rejection_reasons(spark):
    words = generate_prose(1, 400).split()
    cases = {generate_prose(2, 300, lang): None for lang in PROFILES} | {
        " ".join(generate_prose(i, 600, lang) for i, lang in enumerate(PROFILES)): None,
        generate_prose(3, 19): "too_short",
        generate_prose(3, 20): None,
        generate_prose(4, 40) + " " + generate_prose(4, 40): "repetitive",
        "!! ".join(words).upper(): "odd_characters",
        " | ".join(words): "odd_characters",
        " ".join(word for word in words if len(word) > 5): "odd_words",
        " ".join([word for word in words if len(word) > 5][:49]): None,
    }
    rows = assess_documents(create_docs_df(spark, cases)).collect()
    assert [(row.reason, row.kept) for row in rows] == [
        (r, r is None) for r in cases.values()
    ]
    assert [row.language for row in rows[: len(PROFILES)]] == list(PROFILES)


def test_character_and_word_distances_match_jensen_shannon(spark):
    row = assess_documents(create_docs_df(spark, ["The cat of the 7 seas, ©"])).first()
    counts = {
        "small": 14,
        "space": 6,
        "capital": 1,
        "digit": 1,
        "punctuation": 1,
        "symbol": 1,
    }
    char_freqs = {name: count / 24 for name, count in counts.items()}
    word_freqs = {"the": 2 / 7, "of": 1 / 7, "": 4 / 7}
    profile = PROFILES["en"]
    assert row.character_distance == pytest.approx(
        reference_js_distance(char_freqs, profile.characters)
    )
    assert row.word_distance == pytest.approx(
        reference_js_distance(word_freqs, {**profile.common_words, "": 0.7})
    )


def test_fitted_profile_accepts_new_language(spark):
    to_cyrillic = str.maketrans(
        "abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопярстувшжыз"
    )
    texts = [generate_prose(seed, 400).translate(to_cyrillic) for seed in range(6)]
    training_rows = [("xx", text) for text in texts[1:]] + [(None, "a"), ("yy", None)]
    profiles = fit_profiles(frame(spark, "lang string, text string", training_rows))
    unseen_docs = create_docs_df(spark, texts[:1])
    assert list(profiles) == ["xx"] and sum(
        profiles["xx"].characters.values()
    ) == pytest.approx(1)
    assert (
        filter_by_quality(unseen_docs).count(),
        filter_by_quality(unseen_docs, profiles=profiles).count(),
    ) == (0, 1)


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_docs(spark, generate_prose(5))
    expected = [
        (1, True),
        (1, True),
        (1, False),
        (None, True),
        (2, False),
        (3, False),
        (-4, False),
    ]
    assert_same_rows(assess_documents(docs).select("doc_id", "kept"), expected)
    assert_same_rows(
        filter_by_quality(docs),
        collect_rows(docs.filter(col("text") == generate_prose(5))),
    )
    assert assess_documents(docs.limit(0)).isEmpty()


def test_quality_filter_is_not_pushed_below_repartition(spark):
    filtered = filter_by_quality(
        spark.range(9).selectExpr("string(id) AS text").repartition(3, "text")
    )
    post_shuffle, _, pre_shuffle = get_executed_plan(filtered).partition("Exchange")
    assert "Filter" in post_shuffle and pre_shuffle and "Filter" not in pre_shuffle


def test_query_matches_reference_counts_and_labels(spark, data_dir, tables):
    result = queries.assess_quality(spark, data_dir)
    assert "Python" not in get_executed_plan(result)
    rows = {row.doc_id: row for row in result.collect()}
    for doc in tables["documents"]:
        assert tuple(
            rows[doc["doc_id"]][name] for name in COUNT_COLUMNS
        ) == reference_counts(doc["text"])
    labeled_rows = [
        (rows[label["doc_id"]], label["quality"]) for label in tables["labels"]
    ]
    assert all(
        row.kept or row.base_failed for row, quality in labeled_rows if quality == 1
    )
    false_positive_flags = [row.kept for row, quality in labeled_rows if quality == 0]
    assert sum(false_positive_flags) < 0.1 * len(false_positive_flags)


def test_query_fits_language_profiles_on_high_quality_training_documents(
    spark, tmp_path
):
    alphabets = {"xx": "абцдефгхийклмнопярстувшжыз", "yy": "αβψδεφγηιξκλμνοπϙρστθωϝχυζ"}
    held_out_ids = [i for i in range(60) if zlib.crc32(str(i).encode()) % 5 == 0]
    docs = []
    for i in range(60):
        lang = "yy" if i in held_out_ids[3:] else "xx"
        translation_table = str.maketrans("abcdefghijklmnopqrstuvwxyz", alphabets[lang])
        docs.append((i, generate_prose(i, 400).translate(translation_table), lang))
    append_parquet_file(tmp_path / "documents.parquet", "documents", docs)
    append_parquet_file(
        tmp_path / "labels.parquet", "labels", [(i, 1) for i in range(60)]
    )
    result = queries.assess_quality(spark, str(tmp_path)).select("doc_id", "kept")
    assert_same_rows(result, [(i, lang == "xx") for i, _, lang in docs])
