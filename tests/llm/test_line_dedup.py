import string
from collections import Counter

import duckdb
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.event_log import measured
from tests.llm.corpora import (
    create_docs_df,
    create_edge_case_docs,
    get_executed_plan,
    generate_prose,
)
from tests.made_up import generate_fuzz_strings
from tonemill.llm import queries, queries_sql, tables
from tonemill.llm.line_dedup import dedup_lines, remove_common_lines


def reference_dedup(texts, min_documents):
    def normalize(line):
        to_lowercase = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        return line.strip(" \t\n\v\f\r").translate(to_lowercase)

    doc_counts = Counter(
        k for text in texts for k in set(map(normalize, text.split("\n"))) if k
    )
    for i, text in enumerate(texts):
        lines = text.split("\n")
        retained_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_documents
        ]
        yield i, "\n".join(retained_lines), len(lines), len(lines) - len(retained_lines)


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_fuzzed_lines_match_python_reference(
    spark, like_a_cluster, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", broadcast_rows)
    alphabet = ["\n", "\n", "\n", " ", "\r", "\v", "\xa0", *"aAéÉkKKİΣǅⅧ😀"]
    texts = [*generate_fuzz_strings(alphabet, 600, longest=14), "a\nown\n" * 60_000]
    assert_same_rows(
        dedup_lines(create_docs_df(spark, texts), 5), reference_dedup(texts, 5)
    )


def test_threshold_counts_documents_and_is_inclusive(spark):
    texts = [f" Menu\t\nbody {i}\n\nfooter" for i in range(9)] + ["MENU\nlast\nlast"]
    actual = [
        row.text
        for row in dedup_lines(create_docs_df(spark, texts)).orderBy("doc_id").collect()
    ]
    assert actual == [f"body {i}\n\nfooter" for i in range(9)] + ["last\nlast"]


def test_edge_case_rows_and_empty_input(spark):
    docs = create_edge_case_docs(spark, "own\nAnother text")
    deduped_rows = [
        (1, "own", 2, 1),
        (1, "own", 2, 1),
        (1, "", 1, 1),
        (None, "own", 2, 1),
    ]
    unchanged_rows = [(2, None, 1, 0), (3, "", 1, 0), (-4, " \n\t", 2, 0)]
    assert_same_rows(dedup_lines(docs, min_documents=3), deduped_rows + unchanged_rows)
    assert_same_rows(remove_common_lines(docs, min_documents=4), collect_rows(docs))
    assert dedup_lines(docs.limit(0)).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    result_df = queries.dedup_lines(spark, data_dir)
    assert "Python" not in get_executed_plan(result_df)
    assert_same_rows(result_df, conn.sql(queries_sql.DEDUP_LINES).fetchall())


def test_removing_few_lines_does_not_shuffle_full_texts(
    spark, tmp_path, like_a_cluster
):
    texts = [f"menu\n{generate_prose(seed, 1_000)}" for seed in range(40)]
    with measured(spark, tmp_path) as metrics:
        assert_same_rows(
            dedup_lines(create_docs_df(spark, texts)), reference_dedup(texts, 10)
        )
    assert metrics.bytes_shuffled < sum(map(len, texts)) / 5


def test_long_position_arrays_count_toward_broadcast_limit(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 20)
    assert "Broadcast" not in get_executed_plan(
        dedup_lines(create_docs_df(spark, ["menu\n" * 100] * 10))
    )
