"""Tests for parsing CSV, JSON, object keys and raw bytes. All malformed input is synthetic."""

import json

import pytest
from pyspark.sql.functions import col, lit

from tests import plain
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import timestamp_at, frame, generate_fuzz_strings
from tonemill.functions import keys
from tonemill.operators import corpus, notices, requests

CSV_FRAGMENTS = [
    '"',
    '"',
    ",",
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "a",
    "😀",
    "\u2028",
    "label,text\n",
]


def assert_decoding_matches_reference(spark, content_type, bodies):
    rows = [
        (i, timestamp_at(0), None, content_type, body) for i, body in enumerate(bodies)
    ]
    decoded_df = requests.decode_requests(
        frame(spark, "endpoint_requests", rows + rows[:5])
    )
    expected = [
        (i, pos, text)
        for i, body in enumerate(bodies)
        for pos, text in enumerate(plain.request_texts(content_type, body))
    ]
    assert expected
    assert_same_rows(decoded_df, expected)


def test_random_csv_bodies(spark):
    assert_decoding_matches_reference(
        spark, "text/csv", [None, *generate_fuzz_strings(CSV_FRAGMENTS, 20_000)]
    )


def test_random_json_bodies(spark):
    fragments = [
        "[",
        "]",
        ",",
        '"a"',
        '""',
        '"',
        r"\"",
        r"\u00e9",
        r"\x",
        " ",
        "\n",
        "1",
        "null",
        "'",
    ]
    edge_cases = [
        None,
        r'"\ud83d\ude00"',
        r'"[\"a\"]"',
        '["a",1]',
        '["a",null]',
        '[["a"]]',
        '["a",]',
    ]
    bodies = edge_cases + generate_fuzz_strings(fragments, 20_000, longest=5)
    assert_decoding_matches_reference(spark, "application/json", bodies)


@pytest.mark.parametrize(
    ("content_type", "body"),
    [
        ("text/csv", '1,"' + 'a""\n' * 100_000 + '"'),
        ("text/csv", "1,a\n" * 50_000),
        ("application/json", json.dumps('a"\n' * 100_000)),
        ("application/json", json.dumps(["a"] * 50_000)),
    ],
    ids=["long field", "many records", "long string", "many strings"],
)
def test_large_bodies_are_not_truncated(spark, content_type, body):
    assert_decoding_matches_reference(spark, content_type, [body])


def test_rejected_requests_include_reason(spark):
    cases = [
        ("application/json", ' "fine" ', "accepted"),
        ("application/json", "[]", "bad_json"),
        ("application/json", None, "bad_json"),
        ("text/csv", "label,text", "accepted"),
        ("text/csv", "\n\n", "bad_csv"),
        ("text/csv", "1,a,b", "bad_csv"),
        ("text/csv; charset=utf-8", "1,a", "unsupported_type"),
        (None, '"fine"', "unsupported_type"),
    ]
    routed_df = requests.route_requests(
        frame(spark, "content_type string, body string", cases)
    )
    assert_same_rows(routed_df.drop("texts"), cases)


def test_random_csv_files_match_reference_parser(spark):
    contents = [
        text.encode()
        for text in generate_fuzz_strings([*CSV_FRAGMENTS, "\ufeff"], 10_000)
    ]
    records_df = corpus.parse_csv_files(
        frame(spark, "id int, content binary", enumerate(contents))
    )
    expected = []
    for i, content in enumerate(contents):
        parsed = plain.file_records(content)
        rows = [(i, False, pos, *fields) for pos, fields in enumerate(parsed or [])]
        expected += rows or [(i, parsed is None, None, None, None)]
    actual_df = records_df.select(
        "id", col("problem").isNotNull(), "pos", "label", "text"
    )
    assert_same_rows(actual_df, expected)


def test_invalid_files_report_error_codes(spark):
    cases = [
        (b'\n"label","text"\r\n', None),
        (b"1,a\n", "no_header"),
        (b"", "no_header"),
        (b"label,text\n1\n", "wrong_field_count"),
        (b'label,text\n1,"a', "bad_quote_or_line_end"),
        (None, "missing_object"),
    ]
    files_df = frame(spark, "content binary, expected string", cases)
    actual_df = corpus.parse_csv_files(files_df, require_header=True).select(
        "expected", "problem"
    )
    assert collect_rows(actual_df) == [
        (error_code, error_code) for _, error_code in cases
    ]


def test_label_parser_accepts_only_plain_integers(spark):
    cases = {
        "1": 1,
        "-07": -7,
        " 1": None,
        "1\n": None,
        "+1": None,
        "1.0": None,
        "9" * 19: None,
    }
    fields_df = frame(spark, "field string", zip(cases))
    assert (
        dict(
            collect_rows(
                fields_df.select("field", corpus.parse_integer_label(fields_df.field))
            )
        )
        == cases
    )


def test_invalid_utf8_is_replaced_per_unicode_recommendation(spark):
    fragments = [bytes([b]) for b in b"A\x80\x90\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xff"]
    fragments.append(b"\xef\xbb\xbf")
    contents = generate_fuzz_strings(fragments, 5000, longest=5)
    repaired_df = corpus.ensure_utf8(
        frame(spark, "id int, content binary", enumerate(contents))
    )
    expected = [
        (
            i,
            content.decode("utf-8", "ignore").encode() == content,
            plain.file_text(content),
        )
        for i, content in enumerate(contents)
    ]
    assert_same_rows(repaired_df, expected)


def test_object_keys_are_url_decoded_once(spark):
    fragments = [
        "%",
        "%2",
        "%2B",
        "%25",
        "%c3",
        "%A9",
        "%ED%A0%80",
        "+",
        "é",
        "41",
        "/",
        "\n",
    ]
    encoded_keys = sorted(
        {"a+b%2Bc", *generate_fuzz_strings(fragments, 3000, longest=5)}
    )
    decoded_df = frame(spark, "key string", zip(encoded_keys)).select(
        "key", keys.decoded_key(col("key"))
    )
    assert_same_rows(
        decoded_df, [(key, plain.decode_object_key(key)) for key in encoded_keys]
    )


def test_input_key_for_result_strips_only_final_suffix(spark):
    input_key = keys.input_key_for_result(lit("batch/output/late/my.output.csv.out"))
    assert collect_rows(spark.range(1).select(input_key)) == [
        ("batch/input/my.output.csv",)
    ]


def test_message_entries_preserve_position_and_report_errors(spark):
    def make_entry(bucket, key):
        return {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}

    valid_json = json.dumps(
        {"Records": [None, 7, make_entry("b", 7), {"s3": []}, make_entry("b", "a+b")]}
    )
    payloads = [
        valid_json,
        valid_json + " x",
        valid_json + "]",
        valid_json[:-1],
        None,
        '{"Records": {}}',
        "[]",
    ]
    events_df = frame(
        spark,
        "storage_events",
        [(i, timestamp_at(0), text) for i, text in enumerate(payloads)],
    )
    assert_same_rows(
        notices.explode_message_entries(events_df).select("event_id", "pos", "problem"),
        [(0, pos, "incomplete_notice") for pos in range(4)]
        + [(0, 4, None), (5, None, "no_records"), (6, None, "no_records")]
        + [(i, None, "unreadable_message") for i in (1, 2, 3, 4)],
    )
    assert collect_rows(
        notices.extract_notifications(events_df).select("bucket", "object_key")
    ) == [("b", "a b")]
