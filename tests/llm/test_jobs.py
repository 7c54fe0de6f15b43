"""CLI tests for the corpus jobs. The email address and credential used here are fake."""

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import generate_prose
from tests.made_up import append_parquet_file
from tonemill.cli import main
from tonemill.llm.jobs import JOBS


def test_every_job_has_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([job.__name__.replace("_", "-"), "--help"], JOBS)
        assert "--output" in capsys.readouterr().out


def test_filter_redact_mix_encode_and_decode(spark, tmp_path):
    texts = [
        f"{generate_prose(0)} Mail x@example.com, token=abcdef12",
        "too short",
        generate_prose(1),
    ]
    rows = [
        (i, text, "en", source) for i, (text, source) in enumerate(zip(texts, "aab"))
    ]
    append_parquet_file(tmp_path / "0", "documents", rows)
    steps = [
        "keep-prose --documents",
        "redact --documents",
        'mix-sources --weights {"a":1} --scale 9 --max-epochs 2 --documents',
        "encode --documents",
        "decode --encoded",
    ]
    for i, step in enumerate(steps):
        main(
            [*step.split(), f"{tmp_path}/{i}", "--output", f"{tmp_path}/{i + 1}"], JOBS
        )
    redacted_text = f"{generate_prose(0)} Mail {'*' * 13}, {'*' * 14}"
    assert_same_rows(spark.read.parquet(f"{tmp_path}/5"), [(0, redacted_text)] * 2)
