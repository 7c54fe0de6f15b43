"""Tests for parallel file I/O and lookups that must avoid full table scans, on synthetic data."""

import os
import random

import pytest
from pyspark import TaskContext

from tests import made_up
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import timestamp_at, append_parquet_file, frame
from tonemill.models.model import save_model
from tonemill.operators.corpus import parse_csv_files
from tonemill.sources import parts, shelves
from tonemill.sources.parts import MultipartStore
from tonemill.sources.shelves import ShardedObjectTable
from tonemill.streaming.uploads import stream_score_files

LISTING_SCHEMA = "bucket string, object_key string"


@pytest.fixture
def inputs(tmp_path):
    (tmp_path / "store/b/batch/input").mkdir(parents=True)
    return tmp_path / "store/b/batch/input"


@pytest.fixture
def model(spark, tmp_path):
    save_model(spark, made_up.model(), f"{tmp_path}/model")
    return f"{tmp_path}/model"


class TestParts:

    def test_task_retries_add_no_duplicates_and_uncommitted_writes_are_invisible(
        self, spark, tmp_path, monkeypatch
    ):
        def crash_on_first_attempt(batches):
            for batch in batches:
                if TaskContext.get().attemptNumber() == 0:
                    os._exit(1)
                yield batch

        def materialize_with_retries(df):
            materialized_df = materialize(
                df.mapInArrow(crash_on_first_attempt, df.schema)
            )
            assert len(materialized_df.inputFiles()) > 1
            return materialized_df

        def create_lines_df(prefix):
            content_expr = f"binary(format_string('{prefix} %d\\n', id)) AS content"
            return spark.range(3000).selectExpr(
                "'b' bucket", "'k' object_key", "id pos", content_expr
            )

        store = MultipartStore(spark, str(tmp_path), lines_per_part=100)
        materialize = parts.materialize
        monkeypatch.setattr(parts, "materialize", materialize_with_retries)
        assert store.write(create_lines_df("committed")).count() == 1
        store.write(create_lines_df("never committed"))
        actual_df = store.read_lines(frame(spark, LISTING_SCHEMA, [("b", "k")])).select(
            "pos", "line"
        )
        assert_same_rows(actual_df, [(i, f"committed {i}") for i in range(3000)])


class TestShelves:

    @pytest.mark.parametrize("pushed", [0, 512])
    def test_reads_new_uploads_and_reshards_as_table_grows(
        self, spark, tmp_path, monkeypatch, pushed
    ):
        monkeypatch.setattr(shelves, "_MAX_HASHES_PUSHED", pushed)
        table_path, rows, layouts = tmp_path / "my table", [], []
        table = ShardedObjectTable(
            spark, str(table_path), f"{tmp_path}/shelves", shelf_bytes=20_000
        )
        for n_rows in (50, 53, 200):
            new_rows = [
                ("b", str(i), random.Random(i).randbytes(1000))
                for i in range(len(rows), n_rows)
            ]
            append_parquet_file(
                table_path,
                "batch_files",
                [(0, *row[:2], timestamp_at(0), row[2]) for row in new_rows],
            )
            rows += new_rows
            expected = [rows[3], rows[-1], ("c", "3", None)]
            assert_same_rows(
                table.read(frame(spark, LISTING_SCHEMA, expected)), expected
            )
            layouts.append(table.refresh())
        assert [
            (layout["n_shelves"], len(layout["parts"])) for layout in layouts[:2]
        ] == [(3, 1), (3, 2)]
        assert layouts[2]["n_shelves"] > 9 and len(layouts[2]["parts"]) == 1
        assert collect_rows(table.read(frame(spark, LISTING_SCHEMA, []))) == []
