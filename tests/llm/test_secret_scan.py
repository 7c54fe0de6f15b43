"""All credentials in these tests are fake."""

import argparse
import ast
import hashlib
import inspect
import random
import re
import socket
import ssl
import string
import unittest
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    create_docs_df,
    create_edge_case_docs,
    get_executed_plan,
    generate_prose,
)
from tests.made_up import frame, generate_fuzz_strings
from tonemill.llm import queries, spans
from tonemill.llm.markov import ALPHABET, fit_randomness_model, generate_default_samples
from tonemill.llm.secret_scan import MIN_BITS, PATTERNS, scan_secrets

SAMPLES_SCHEMA = "token string, is_random boolean, style string"


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(generate_default_samples(spark))


def plain_spans(text):
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {
        "assign": (assign_pattern, 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    matches = [
        (kind, *match.span())
        for kind, (pattern, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(matches, key=lambda span: span[1])


def test_pattern_spans_match_reference(spark, model):
    fragments = [
        *"=:\"' \n😀éx",
        "Token",
        "token=",
        "API_KEY:",
        "ſecret=",
        "AKIA",
        "A1" * 8,
        "0f" * 6,
    ]
    texts = [
        *generate_fuzz_strings(fragments, 3000, longest=12),
        "😀 token=abcdef " * 20_000,
    ]
    rows = (
        scan_secrets(create_docs_df(spark, texts), model, min_bits=1e9)
        .orderBy("doc_id")
        .collect()
    )
    assert [[tuple(span) for span in row.spans] for row in rows] == list(
        map(plain_spans, texts)
    )


def test_log_ratio_matches_smoothed_markov_chains(spark):
    samples = [
        ("aab", True, "x"),
        ("ab", False, None),
        (None, True, "x"),
        ("ba", None, "x"),
    ]
    model = fit_randomness_model(frame(spark, SAMPLES_SCHEMA, samples))
    tokens = frame(spark, "token string", zip(["aab", "zz", "a", "", None]))
    smoothing = 0.05 / 67
    expected_bits = np.log2((0.475 + smoothing) / smoothing) + np.log2(
        (0.475 + smoothing) / (0.95 + smoothing)
    )
    actual = [row[0] for row in tokens.select(model.log_ratio(tokens.token)).collect()]
    assert actual == [pytest.approx(expected_bits, abs=0.01), 0, 0, 0, None]


def test_model_separates_held_out_identifiers_from_random_strings(spark, model):
    namespaces = [argparse, ast, inspect, socket, ssl, unittest.TestCase, F]
    identifiers = sorted(
        {name for namespace in namespaces for name in dir(namespace) if len(name) >= 16}
    )
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        "0123456789abcdef",
        string.ascii_uppercase,
    ]
    keys = [
        "".join(rng.choices(alphabets[i % 3], k=rng.randint(20, 40)))
        for i in range(600)
    ]
    tokens = frame(spark, "token string", zip(identifiers + keys))
    flagged = np.array(
        collect_rows(tokens.select(model.log_ratio(tokens.token) >= MIN_BITS))
    )
    assert len(identifiers) > 200
    assert (
        flagged[: len(identifiers)].mean() < 0.02
        and flagged[len(identifiers) :].mean() > 0.93
    )


def test_reports_random_tokens_once_and_ignores_long_words(spark):
    key = "q7Zk2VxP9mWb4JrT6yHd8LcN"
    texts = [
        f"é Bearer {key} and more",
        f"secret = '{key}'",
        "Donaudampfschifffahrt internationalization getElementsByTagName MAX_CONNECTION_RETRIES",
    ]
    actual = scan_secrets(create_docs_df(spark, texts)).select(
        "doc_id", spans.format_spans(col("spans"))
    )
    assert_same_rows(actual, [(0, "random:9:33"), (1, "assign:0:34"), (2, "")])


def test_detects_single_case_keys_even_when_common_in_corpus(spark, model):
    def reference_log_ratio(token):
        states = [ALPHABET.index(character) + 1 for character in token]
        return sum(
            model.log_ratios[a * (len(ALPHABET) + 1) + b] for a, b in pairwise(states)
        )

    rng = random.Random(0)
    alphabets = (string.ascii_lowercase, string.ascii_uppercase)
    keys = ["".join(rng.choices(alphabets[i % 2], k=24)) for i in range(400)]
    actual = scan_secrets(
        create_docs_df(
            spark, [f"use {key} {generate_prose(i)}" for i, key in enumerate(keys)]
        )
    )
    expected = ["random:4:28" * (reference_log_ratio(key) >= MIN_BITS) for key in keys]
    assert_same_rows(
        actual.select("doc_id", spans.format_spans(col("spans"))), enumerate(expected)
    )
    assert expected.count("") <= 20


def test_overlapping_spans_are_masked(spark):
    rows = [
        ("é😀cdefg", [("b", 5, 6), ("a", 1, 3), ("c", 2, 4)]),
        ("plain", []),
        (None, None),
    ]
    annotated = frame(
        spark, "text string, spans array<struct<kind string, start int, end int>>", rows
    )
    masked = annotated.select(spans.redact(annotated.text, annotated.spans))
    assert collect_rows(masked) == [("é***e*g",), ("plain",), (None,)]


def test_handles_edge_cases_long_token_and_empty_input(spark):
    docs = create_edge_case_docs(spark, "q7Zk2VxP" * 50_000)
    expected = [(1, 1), (1, 1), (1, 0), (None, 1), (2, 0), (3, 0), (-4, 0)]
    assert_same_rows(scan_secrets(docs).selectExpr("doc_id", "size(spans)"), expected)
    assert scan_secrets(docs.limit(0)).isEmpty()


def test_query_reports_pattern_spans_and_ignores_synthetic_words(
    spark, data_dir, tables
):
    expected = []
    for doc in tables["documents"]:
        doc_spans = plain_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in doc_spans)
        counts = [sum(span[0] == kind for span in doc_spans) for kind in PATTERNS]
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, serialized))
    result = queries.scan_secrets(spark, data_dir)
    assert "Python" not in get_executed_plan(result)
    assert_same_rows(result, expected)


def test_random_token_min_length_is_configurable(spark):
    # The key is fake.
    docs = spark.sql("SELECT 1L AS doc_id, 'use q7Zk2Xw9Rv4Jp8 now' AS text")
    actual = [scan_secrets(docs, min_length=n).first().spans for n in (15, 14)]
    assert actual == [[], [("random", 4, 18)]]
