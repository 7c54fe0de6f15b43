"""Tests that large CSV files are parsed in parallel with the same results as a single-task read."""

import csv
import gzip

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows
from tests.made_up import frame, generate_fuzz_strings
from tonemill.sources.datasets import (
    read_labeled_csv,
    read_unkeyed_csv,
    write_labeled_csv,
)
from tonemill.sources.split_csv import SplitConfig

TINY_SPLIT_CONFIG = SplitConfig(above_bytes=30, block_bytes=7)
HEADER = b"id,label,text\n"
FILLER = b'1,0,"a\nb"\n' * 8


def test_single_file_is_parsed_in_parallel_without_data_loss(spark, tmp_path):
    fragments = [
        *'"",\\\n\r \ta\x00\x1a\x85\ufeff#😀',
        "\r\n",
        "NA",
        "null",
        "\n7,1,like a record\n",
    ]
    texts = [None, "", "long\n" * 900, *generate_fuzz_strings(fragments, 3_000, 5)]
    rows = [(i, i % 2, text) for i, text in enumerate(texts)]
    examples_df = frame(spark, "id bigint, label bigint, text string", rows)
    write_labeled_csv(examples_df.coalesce(1), str(tmp_path))
    actual_df = read_labeled_csv(
        spark, str(tmp_path), SplitConfig(above_bytes=0, block_bytes=101)
    )
    assert_same_rows(actual_df, rows)
    partition_counts = actual_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 0.4 * len(rows)


@pytest.mark.parametrize(
    "content",
    [
        b'\xef\xbb\xbfID,"label",text\r\n1,1,"a,\nb"\r\n\r\n2,yes,NA\r\n3,0,\r\n4,0,5" disk',
        b'id,label,text\r\n1,1,"one\r\ntwo\rthree"\r\n2,0,""\r\n',
        HEADER + FILLER + b'2,1,"stray"quote\n',
        HEADER + FILLER + b"2,1,caf\xe9\n",
        HEADER + b"\n" * 40,
    ],
    ids=["other_tools", "crlf_inside", "loose_quotes", "not_utf8", "no_records"],
)
def test_split_read_matches_unsplit_read(spark, tmp_path, content):
    (tmp_path / "a.csv").write_bytes(content)
    unsplit_rows = [
        tuple(row) for row in read_labeled_csv(spark, str(tmp_path)).collect()
    ]
    split_rows = [
        tuple(row)
        for row in read_labeled_csv(spark, str(tmp_path), TINY_SPLIT_CONFIG).collect()
    ]
    assert sorted(split_rows, key=repr) == sorted(unsplit_rows, key=repr)


@pytest.mark.parametrize(
    "content", [b"id,text,label\n" + FILLER, HEADER + FILLER + b"2,1,a,b\n"]
)
def test_split_read_raises_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "a.csv").write_bytes(content)
    with pytest.raises(Exception, match="a.csv does not fit"):
        read_labeled_csv(spark, str(tmp_path), TINY_SPLIT_CONFIG).count()


def test_row_order_is_preserved_across_large_small_and_compressed_files(
    spark, tmp_path
):
    expected = []
    for name, n_records in [
        ("a.csv", 1),
        ("b c.csv", 90),
        ("c.csv.gz", 90),
        ("d.csv", 2),
    ]:
        records = [(i, f"{name}\n{i}", "x", i % 2) for i in range(n_records)]
        expected += [(label, text) for _, text, _, label in records]
        with (gzip.open if name.endswith(".gz") else open)(
            tmp_path / name, "wt"
        ) as file:
            csv.writer(file).writerows(
                [("order", "the.review", "file", "stars"), *records]
            )
    (tmp_path / "_notes").write_text("no data\n" * 50)
    actual_df = read_unkeyed_csv(
        spark, str(tmp_path), "the.review", "stars", SplitConfig(100, 64)
    )
    assert [
        (row.label, row.text) for row in actual_df.orderBy("file", "order").collect()
    ] == expected


def test_file_names_are_not_treated_as_glob_patterns(spark, tmp_path):
    (tmp_path / "large [1].csv").write_bytes(HEADER + FILLER)
    (tmp_path / "small [1].csv").write_bytes(HEADER + b"2,1,c\n")
    actual_df = read_labeled_csv(spark, f"{tmp_path}/*.csv", TINY_SPLIT_CONFIG)
    assert_same_rows(actual_df, [(1, 0, "a\nb")] * 8 + [(2, 1, "c")])
