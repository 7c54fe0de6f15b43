"""Tests for datasets, objects, ledgers, the registry and scratch space. Corrupt data is synthetic."""

import os
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import rand

from tests import made_up
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import (
    timestamp_at,
    append_parquet_file,
    frame,
    generate_fuzz_strings,
)
from tonemill.operators import registry as versions
from tonemill.operators.corpus import parse_csv_files
from tonemill.operators.registry import Registry
from tonemill.session import run_concurrently
from tonemill.sources import datasets, files, scratch, tables
from tonemill.sources.buckets import Buckets
from tonemill.sources.ledger import CommitConflict, Ledger

EXAMPLES_SCHEMA = "id bigint, label bigint, text string"
CANDIDATES_SCHEMA = (
    "model_group string, created_at timestamp, model_name string, job_id bigint"
)


class TestDatasets:
    def test_csv_round_trip_preserves_text(self, spark, tmp_path):
        fragments = [*'"",\\\n\r \ta\x00\x1a\x85\ufeff#😀', "\r\n", "NA", "null"]
        rows = [
            (i, i % 2, text)
            for i, text in enumerate(
                [None, *generate_fuzz_strings(fragments, 20_000, 5)]
            )
        ]
        datasets.write_labeled_csv(frame(spark, EXAMPLES_SCHEMA, rows), str(tmp_path))
        assert_same_rows(datasets.read_labeled_csv(spark, str(tmp_path)), rows)

    def test_reads_csv_from_other_tools(self, spark, tmp_path):
        (tmp_path / "a.csv").write_bytes(
            b'id,label,text\r\n1,1,"a,b"\r\n2,yes,NA\r\n3,0,\r\n'
        )
        actual_df = datasets.read_labeled_csv(spark, str(tmp_path))
        assert_same_rows(actual_df, [(1, 1, "a,b"), (2, None, "NA"), (3, 0, None)])

    @pytest.mark.parametrize(
        "content", ["id,text,label\n1,a,1\n", "id,label,text\n1,1,a,b\n"]
    )
    def test_csv_schema_mismatch_raises(self, spark, tmp_path, content):
        (tmp_path / "a.csv").write_text(content)
        with pytest.raises(Exception, match="a.csv"):
            datasets.read_labeled_csv(spark, str(tmp_path)).collect()

    def test_load_splits_reads_only_requested_partitions(self, spark, tmp_path):
        schema = "id int, split string"
        datasets.write_partitioned_by_split(
            frame(spark, schema, enumerate(["01", "1", "a/b"])), str(tmp_path)
        )
        next((tmp_path / "split=1").glob("*.parquet")).write_bytes(b"damaged")
        loaded_df = datasets.load_splits(
            spark, str(tmp_path), ["01", "a/b", "01"], schema
        )
        assert_same_rows(loaded_df, [(0, "01"), (2, "a/b")])

    @pytest.mark.parametrize(
        ("label", "mask", "complaint"),
        [
            (2, [1, 1], "label"),
            (None, [1, 1], "label"),
            (1, [1], "mask"),
            (1, [0, 0], "mask"),
        ],
    )
    def test_read_encoded_rejects_invalid_examples(
        self, spark, tmp_path, label, mask, complaint
    ):
        example_df = frame(
            spark, datasets.ENCODED_SCHEMA, [(7, label, 2, [2, 3], mask)]
        )
        datasets.write_encoded(example_df, str(tmp_path))
        with pytest.raises(Exception, match=f"example 7 has a {complaint}"):
            datasets.read_encoded(spark, str(tmp_path)).collect()

    def test_overwrite_rejects_path_with_unrelated_files(self, spark, tmp_path):
        (tmp_path / "notes.txt").write_text("mine")
        for target in (tmp_path, tmp_path / "notes.txt"):
            with pytest.raises(FileExistsError, match="notes.txt"):
                tables.overwrite_table(spark.range(1), str(target))
        assert (tmp_path / "notes.txt").read_text() == "mine"

    def test_collect_bounded_raises_above_row_limit(self, spark):
        with pytest.raises(ValueError, match="more than 3 things"):
            tables.collect_bounded(spark.range(4), 3, "things")


class TestObjects:

    def test_object_store_keys_are_not_normalized(self):
        for key in ("a//b.csv", "n" * 300, "batch/output/a.out/x.csv.out"):
            assert Buckets("s3://").location("b", key) == f"s3://b/{key}"

    def test_unshared_local_root_raises(self, tmp_path):
        with pytest.raises(FileNotFoundError, match="not shared"):
            Buckets(f"file:{tmp_path}/elsewhere/", root_exists=True).has("b", "key")


class TestLedger:
    @pytest.fixture
    def ledger(self, spark, tmp_path):
        table = Ledger(spark, str(tmp_path), "k int, v string", ["k"])
        assert table.read().isEmpty()
        table.commit(frame(spark, table.schema, [(1, "a"), (2, "b"), (None, "n")]))
        return table

    def test_commits_upsert_before_and_after_compaction(self, spark, ledger):
        ledger.commit(frame(spark, ledger.schema, [(2, None), (None, "m")]))
        file_count_before = len(ledger.read().inputFiles())
        Ledger.open(spark, ledger.path).compact()
        assert len(ledger.read().inputFiles()) < file_count_before
        ledger.commit(frame(spark, ledger.schema, [(1, "z")]))
        assert_same_rows(ledger.read(True), [(1, "z", 2), (2, None, 1), (None, "m", 1)])

    def test_read_scans_few_directories_after_many_commits(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr("tonemill.sources.ledger._MERGE_EVERY", 3)
        table = Ledger(spark, str(tmp_path), "k int, v int", ["k"])
        for commit_number in range(22):
            table.commit(
                frame(spark, table.schema, [(commit_number % 12, commit_number)])
            )
        assert (
            len({Path(file).parent for file in table.read().inputFiles()}) == 2 + 1 + 1
        )
        assert_same_rows(table.read(True), [(n % 12, n, n) for n in range(10, 22)])
        assert collect_rows(table.changes(8)) == [(8, 8)]

    def test_failed_commit_is_not_visible(self, spark, ledger):
        failing_expr = "if(id < 49, 'x', raise_error('lost')) AS v"
        failing_df = spark.range(50).selectExpr("int(id) AS k", failing_expr)
        with pytest.raises(Exception, match="lost"):
            ledger.commit(failing_df)
        assert (ledger.next_number(), ledger.read().count()) == (1, 3)

    def test_stale_writer_raises_commit_conflict(self, spark, ledger):
        with pytest.raises(CommitConflict):
            ledger.commit(frame(spark, ledger.schema, [(9, "late")]), number=0)
        assert ledger.read().count() == 3


class TestRegistry:
    def test_versions_continue_from_max_in_skewed_group(self, spark, like_a_cluster):
        existing_df = frame(
            spark, "model_versions", [(1, "hot", 40, timestamp_at(999), None, "m", 0)]
        )
        candidates = [("hot", timestamp_at(-(i // 2)), "m", i) for i in range(500)]
        candidates += [
            ("Hot", timestamp_at(0), "m", 900),
            (None, timestamp_at(0), "m", 901),
            candidates[7],
        ]
        assigned_df = versions.assign_versions(
            frame(spark, CANDIDATES_SCHEMA, candidates), existing_df
        )
        sorted_job_ids = sorted(range(1, 500), key=lambda i: (-(i // 2), i))
        expected = [
            (job_id, version) for version, job_id in enumerate(sorted_job_ids, start=41)
        ] + [(900, 1)]
        assert_same_rows(assigned_df.select("job_id", "version"), expected)

    def test_register_approve_and_serve(self, spark, tmp_path):
        registry = Registry(spark, str(tmp_path))
        candidates_df = frame(
            spark,
            CANDIDATES_SCHEMA,
            [("g", timestamp_at(i // 2), f"m{i}", i) for i in range(3)],
        )
        assert [registry.register(candidates_df).count() for _ in range(2)] == [3, 0]
        with pytest.raises(LookupError, match="'g' has no approved version"):
            registry.serving_version("g")
        for version in (2, 1):
            registry.set_status("g", version, versions.APPROVED)
        assert registry.serving_version("g").version == 2
        registry.add_heads({"m0": made_up.head()})
        with pytest.raises(LookupError, match="'g' cannot be served"):
            registry.serving_model("g")
        registry.add_heads({"m1": made_up.head(2)})
        wordpieces = append_parquet_file(
            tmp_path / "wordpieces", "wordpieces", made_up.wordpieces()
        )
        _, served_model = registry.serving_model("g", wordpieces)
        assert served_model.head.to_record() == made_up.head(2).to_record()

    def test_plain_parquet_registry_is_read_only(self, spark, tmp_path):
        append_parquet_file(tmp_path / "model_versions.parquet", "model_versions", [])
        with pytest.raises(PermissionError):
            Registry(spark, str(tmp_path)).register(frame(spark, CANDIDATES_SCHEMA, []))

    def test_as_of_lookup_returns_latest_approved_version(self, spark, like_a_cluster):
        rows = [
            (
                i,
                "g",
                1000 - i,
                timestamp_at(10 + 7 * (i // 2)),
                "Rejected" if i % 5 == 4 else "Approved",
                "m",
            )
            for i in range(60)
        ]
        timestamps_df = frame(
            spark,
            "id int, time timestamp",
            [(i, timestamp_at(i // 2)) for i in range(600)],
        )
        actual_df = versions.approved_as_of(
            timestamps_df, frame(spark, "model_versions", rows), "id", "time"
        )
        approved = [(row[3], row[2]) for row in rows if row[4] == "Approved"]
        expected = [
            (
                i,
                max(
                    (a for a in approved if a[0] <= timestamp_at(i // 2)),
                    default=(None, None),
                )[1],
            )
            for i in range(600)
        ]
        assert_same_rows(actual_df.select("id", "version"), expected)


class TestScratch:
    def test_uses_shared_directory_and_cleans_up_temporary_data(self, spark):
        shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        retained_df = scratch.materialize(spark.range(3).withColumn("x", rand()))
        entries_before = set(shared_dir.iterdir())
        with scratch.temporary_scratch(spark):
            run_concurrently(spark, lambda: scratch.materialize(spark.range(3)))
            assert len(list(shared_dir.glob("temporary-*/rows-*"))) == 1
        assert set(shared_dir.iterdir()) == entries_before
        assert retained_df.count() == 3 and all(
            str(shared_dir) in path for path in retained_df.inputFiles()
        )

    def test_cluster_requires_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))

    def test_atomic_write_preserves_bytes_and_rejects_overwrite(self, spark, tmp_path):
        path = str(tmp_path / "all")
        content = bytes(range(256)) + b"\\n\\\\r\r\n"
        files.write_bytes_atomic(spark, path, content)
        with pytest.raises(FileExistsError):
            files.write_bytes_atomic(spark, path, b"other")
        assert files.read_bytes(spark, path) == content
        assert files.list_names(spark, str(tmp_path)) == ["all"]
