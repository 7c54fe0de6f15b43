"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import re

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import create_docs_df, create_edge_case_docs, generate_prose
from tests.made_up import generate_fuzz_strings
from tonemill.llm import queries
from tonemill.llm.label_model import estimate_reliabilities
from tonemill.llm.personal_data import (
    find_candidate_spans,
    find_personal_data,
    fit_span_classifier,
)
from tonemill.llm.personal_patterns import HIGH_CONFIDENCE_KINDS, candidate_spans


def reference_spans(text):
    def digits(value):
        return [int(character) for character in value if character in "0123456789"]

    def is_valid_card(value):
        weighted = "".join(
            str(d * (1 + i % 2)) for i, d in enumerate(reversed(digits(value)))
        )
        return 13 <= len(digits(value)) <= 19 and sum(digits(weighted)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_high_confidence_spans_match_reference():
    fragments = [
        *"@@..  -+(\n_é😀",
        "a",
        "a.b",
        "1.2.",
        "0255",
        "256",
        "4111",
        "41111111",
        "+49",
        "0",
    ]
    seen_kinds = set()
    for text in generate_fuzz_strings(fragments, 30_000, longest=16):
        actual = [
            span for span in candidate_spans(text) if span.kind in HIGH_CONFIDENCE_KINDS
        ]
        assert sorted(actual) == sorted(reference_spans(text)), text
        seen_kinds |= {span.kind for span in actual}
    assert seen_kinds == set(HIGH_CONFIDENCE_KINDS)


@pytest.mark.parametrize(
    "part", ["a", "1", "1 ", "a@", "+1 ", "(", "A", "1.", "a(at)", "ab:1"]
)
def test_repetitive_input_is_scanned_in_linear_time(part):
    text = part * 100_000 + "\nx@example.com"
    assert ("email", len(text) - 13, len(text)) in candidate_spans(text)


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    expected = np.array([0.92, 0.8, 0.7, 0.6])
    labels = np.where(rng.random((40_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((40_000, 4)) < expected, labels, -labels)
    votes *= rng.random(votes.shape) < 0.6
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    actual = estimate_reliabilities(patterns, np.full(len(counts), 0.3), counts)
    assert actual == pytest.approx(expected, abs=0.02)


def test_labeler_votes_detect_pii_and_reject_false_positives(spark):
    cases = {
        "Signed by {} today": ("name", "Laura Schmidt"),
        "Ask Dr. {} about it": ("name", "Zork Miller"),
        "Please call {} soon": ("local_phone", "(415) 555-0134"),
        "My SSN is {}.": ("national_id", "078-05-1120"),
        "Bank account: {}": ("iban", "DE89 3704 0044 0532 0130 00"),
        "She was born on {}.": ("birth_date", "14.03.1980"),
        "He lives at {} now": ("address", "12 Madeup Lane"),
        "Write to {} please": ("spelled_email", "kim [at] example [dot] com"),
        "Login from {}": ("ipv6", "2001:db8::8a2e:370:7334"),
        "Order {} has shipped": (None, "415-555-0134"),
        "Released on {}": (None, "2021-03-14"),
        "In {} it rains": (None, "New York"),
        "The {} is red": (None, "Golden Gate"),
        "Code {} failed": (None, "DE00 3704 0044 0532 0130 00"),
        "It took {} in all": (None, "12:30:45"),
    }
    texts = [template.format(value) for template, (_, value) in cases.items()]
    rows = find_personal_data(create_docs_df(spark, texts)).orderBy("doc_id").collect()
    actual = [
        [(s.kind, text[s.start : s.end]) for s in row.spans]
        for text, row in zip(texts, rows)
    ]
    assert actual == [[case] if case[0] else [] for case in cases.values()]


def test_names_missing_from_gazetteer_are_detected_by_context(spark):
    people = [
        "Priya Raghavan",
        "Olga Ivanova",
        "Kevin Murphy",
        "Tomoko Ann Sato",
        "Kofi B. Mensah",
    ]
    non_people = [
        "Golden Gate",
        "Silver Lining",
        "Black Friday",
        "Cloud Storage",
        "Lake Tahoe",
    ]
    with_cues = [
        "My name is {}.",
        "Ask Dr. {} first",
        "Sincerely,\n{}",
        "It was signed by {} today",
    ]
    neutral = ["They talked about {} for hours"]
    cases = [(s, name) for s in with_cues + neutral for name in people]
    cases += [
        (s, name)
        for s in [*neutral, "The customer liked {} a lot"]
        for name in non_people
    ]
    texts = [template.format(name) for template, name in cases]
    rows = find_personal_data(create_docs_df(spark, texts)).collect()
    detected = {
        (r.doc_id, texts[r.doc_id][s.start : s.end]) for r in rows for s in r.spans
    }
    expected = {(i, name) for i, (_, name) in enumerate(cases) if name in people}
    assert detected <= expected and len(detected) / len(expected) >= 0.8


def test_contradicted_labeler_is_downweighted(spark):
    texts = ["We met at Mark Street by George Park. Mail ana@example.com"] * 300
    candidates_df = create_docs_df(spark, texts).select(
        find_candidate_spans("text").alias("candidates")
    )
    classifier = fit_span_classifier(candidates_df)
    reliabilities = classifier.reliabilities
    assert (
        reliabilities["gazetteer: beginning"] < 0.6
        and reliabilities["gazetteer: no name"] > 0.9
    )
    (row,) = find_personal_data(create_docs_df(spark, texts[:1]), classifier).collect()
    assert [span.kind for span in row.spans] == ["email"]


def test_handles_edge_cases_long_text_and_empty_input(spark):
    docs = create_edge_case_docs(spark, generate_prose(0, 120_000) + " x@example.com")
    expected = [(1, 1), (1, 1), (1, 0), (None, 1), (2, 0), (3, 0), (-4, 0)]
    assert_same_rows(
        find_personal_data(docs).selectExpr("doc_id", "size(spans)"), expected
    )
    assert find_personal_data(docs.limit(0)).isEmpty()


def test_query_reports_high_confidence_spans_and_ignores_synthetic_words(
    spark, data_dir, tables
):
    expected = []
    for doc in tables["documents"]:
        spans = reference_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_KINDS
        ]
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, serialized))
    assert_same_rows(queries.find_personal_data(spark, data_dir), expected)
