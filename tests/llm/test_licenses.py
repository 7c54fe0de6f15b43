import re

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    create_docs_df,
    apply_random_edits,
    create_edge_case_docs,
    generate_prose,
)
from tonemill.llm import licenses, queries
from tonemill.llm.alignment import align_locally
from tonemill.llm.hashed_words import hash_words
from tonemill.llm.license_templates import TEMPLATES, LicenseTemplate
from tonemill.llm.licenses import scan_licenses, winnow

MIT = TEMPLATES[0].text


def find_license_matches(spark, texts, **options):
    rows = (
        scan_licenses(create_docs_df(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [row.matches for row in rows]


def test_full_band_alignment_matches_smith_waterman_score():
    rng = np.random.default_rng(0)
    for _ in range(300):
        pattern, text = (rng.integers(0, 4, rng.integers(1, 16)) for _ in range(2))
        scores = np.zeros((len(pattern) + 1, len(text) + 1), int)
        for i, j in np.ndindex(len(pattern), len(text)):
            diagonal = scores[i, j] + (2 if pattern[i] == text[j] else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
        score, matched_pairs = align_locally(pattern, text, -len(pattern), len(text))
        assert score == scores.max()
        assert all(pattern[i] == text[j] for i, j in matched_pairs)
        assert not matched_pairs or (np.diff(matched_pairs, axis=0) > 0).all()


def test_winnowing_selects_fingerprint_in_every_window():
    hashes = np.random.default_rng(0).integers(0, 50, 1000)
    positions = winnow(hashes, 4)
    assert np.diff([-1, *positions, 1000]).max() <= 4 and len(positions) < 450


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_prose(i, 30)} 😀\n{t.text}\n{generate_prose(i)}"
        for i, t in enumerate(TEMPLATES)
    ]
    for template, text, (match,) in zip(
        TEMPLATES, texts, find_license_matches(spark, texts), strict=True
    ):
        assert (match.license, match.coverage) == (template.license, 1.0)
        assert text[match.start : match.end] == template.text.rstrip("./")


def test_coverage_of_rewrapped_edited_and_truncated_notices(spark):
    n_words = len(re.findall(r"\w+", MIT))
    commented = "\n * ".join(MIT.upper().split())
    edited = MIT.replace("free of charge,", "").replace(
        "any person", "any kind and nice person"
    )
    texts = [
        commented,
        edited,
        MIT[: len(MIT) // 2],
        "Released under the Madeup License.",
    ]
    actual = [
        [match.matched_words for match in matches]
        for matches in find_license_matches(spark, texts)
    ]
    assert actual == [[n_words], [n_words - 3], [], []]
    (partial_match,) = find_license_matches(spark, texts, min_coverage=0.3)[2]
    assert partial_match.coverage == pytest.approx(0.5, abs=0.05)


def test_finds_all_notices_in_long_text_and_none_across_documents(spark):
    long_text = (
        f"{generate_prose(0, 150_000)} {'All rights reserved. ' * 500}{MIT} {MIT}"
    )
    actual = find_license_matches(spark, ["All rights", "reserved", long_text])
    assert actual[:2] == [[], []]
    assert [m.license[-3:] for m in actual[2]] == ["ved"] * 500 + ["MIT"] * 2


def test_distinguishes_license_names_that_differ_by_one_word(spark):
    cases = {
        "Attribution-NoDerivs 3.0 Unported": ["CC-BY-ND-3.0"],
        "Attribution-NonCommercial-NoDerivs 3.0 Unported": ["CC-BY-NC-ND-3.0"],
        "Attribution Non-Commercial 4.0 International": ["CC-BY-NC-4.0"],
        "Attribution-Madeup 4.0 International": [],
    }
    texts = {
        f"Licensed under a Creative Commons {name} License": cases[name]
        for name in cases
    }
    texts |= {
        "either the GNU General Public License, Version 2.0, or the GNU Affero General Public "
        "License, Version 3.0": [],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        MIT.replace("sublicense,", f"sublicense, {generate_prose(0, 40)}"): ["MIT"],
    }
    actual = [
        [match.license for match in matches]
        for matches in find_license_matches(spark, texts)
    ]
    assert actual == list(texts.values())


def test_scan_matches_brute_force_alignment(spark):
    notices = [
        apply_random_edits(template.text, 4, seed)
        for seed, template in enumerate(TEMPLATES[:12])
    ]
    texts = [
        f"{generate_prose(i, 20)} {text} {TEMPLATES[-9 * i].text}"
        for i, text in enumerate(notices)
    ]
    index = licenses._FingerprintIndex(TEMPLATES)
    expected = []
    for words in hash_words(texts).per_text():
        candidates = (
            index._matches_in(words, n, -200, len(words), 0.8)
            for n in range(len(TEMPLATES))
        )
        selected = licenses._select_non_overlapping(
            (match for matches in candidates for match in matches), len(words)
        )
        expected.append(
            [(TEMPLATES[match.template].license, match.n_words) for match in selected]
        )
    actual = [
        [(m.license, m.matched_words) for m in matches]
        for matches in find_license_matches(spark, texts)
    ]
    assert actual == expected
    assert sum(map(len, expected)) > 20


def test_custom_templates(spark):
    templates = [
        LicenseTemplate("Tea", "Whoever uses this owes the author a pot of tea", "tea")
    ]
    texts = [
        f"Whoever uses this owes the author a pot of {drink}"
        for drink in ("tea", "soup")
    ]
    assert [
        len(matches)
        for matches in find_license_matches(spark, texts, templates=templates)
    ] == [1, 0]
    with pytest.raises(ValueError, match="needs 3 words"):
        find_license_matches(
            spark, texts, templates=[LicenseTemplate("Short", "no way")]
        )


def test_edge_case_rows_and_empty_input(spark):
    docs = create_edge_case_docs(spark, MIT)
    expected = [(1, 1), (1, 1), (1, 0), (None, 1), (2, 0), (3, 0), (-4, 0)]
    assert_same_rows(
        scan_licenses(docs).selectExpr("doc_id", "size(matches)"), expected
    )
    assert scan_licenses(docs.limit(0)).isEmpty()


def test_query_matches_license_keyword_search(spark, data_dir, tables):
    counts_df = (
        queries.scan_licenses(spark, data_dir)
        .groupBy("doc_id")
        .agg({"license": "count"})
    )
    pattern = re.compile("(?i)(licensed|released) under|rights reserved")
    expected = [
        (d["doc_id"], len(pattern.findall(d["text"] or "")))
        for d in tables["documents"]
    ]
    assert_same_rows(counts_df, expected)
