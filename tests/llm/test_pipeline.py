import random
from collections import Counter

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpora import apply_random_edits, generate_prose, with_colliding_columns
from tests.made_up import append_parquet_file, frame
from tonemill.llm import pieces
from tonemill.sources.scratch import materialize

BANNER = "Subscribe to the newsletter."
FOOTER = generate_prose(77, 45)
CLEAN_DOCS = {i: generate_prose(i, 200) for i in range(24)}


def build_corpus():
    """Return clean documents with a banner, plus duplicates, low-quality text and edge cases."""
    texts = {i: f"{BANNER}\n{text}" for i, text in CLEAN_DOCS.items()}
    texts |= {
        100: CLEAN_DOCS[0],
        101: apply_random_edits(CLEAN_DOCS[1], 2, 0),
        None: CLEAN_DOCS[2],
    }
    texts |= {
        102: "$$$ ".join(CLEAN_DOCS[3].split()),
        103: "too short",
        104: "",
        105: None,
    }
    rows = [
        (i, text, None, ["a", "b", None][(i or 0) % 3], None)
        for i, text in texts.items()
    ]
    return rows + rows[:1]


def test_each_stage_processes_previous_stage_output(spark):
    docs = with_colliding_columns(frame(spark, "documents", build_corpus()))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1] if results else docs, "")))
    filtered, trimmed, deduplicated, mixed, encoded = results
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    id_counts = Counter(row.doc_id for row in filtered.collect())
    assert id_counts == Counter([*CLEAN_DOCS, 0, 100, 101, None])
    assert all(
        BANNER not in row.text and row.n_chars == len(row.text)
        for row in trimmed.collect()
    )
    assert sorted(collect_rows(deduplicated.select("doc_id", "text"))) == list(
        CLEAN_DOCS.items()
    )
    assert Counter(row.source for row in mixed.collect()) == {"a": 16, "b": 7, None: 13}
    decoded = pieces.decode(encoded, pieces.read_model(spark))
    assert sorted(collect_rows(decoded)) == sorted(
        collect_rows(mixed.select("doc_id", "text"))
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    append_parquet_file(tmp_path / "documents.parquet", "documents", [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "round_trips"]
        and result.isEmpty()
    )


def test_keeps_one_intact_document_per_exact_or_near_duplicate_cluster(spark, tmp_path):
    texts, originals = [], {}
    for cluster_id, (n_copies, n_edited) in enumerate(
        [(10, 0), (1000, 0), (10, 2), (1000, 7)], 1
    ):
        lines = [
            generate_prose(1000 * cluster_id + line_idx, 27) for line_idx in range(10)
        ]
        originals[len(texts)] = "\n".join(lines)
        for copy_idx in range(n_copies):
            to_edit = random.Random(copy_idx).sample(
                range(10), n_edited if copy_idx else 0
            )
            copy_lines = (
                apply_random_edits(line, int(i in to_edit), 10 * copy_idx + i)
                for i, line in enumerate(lines)
            )
            texts.append("\n".join([BANNER, *copy_lines]))
    for text in [*CLEAN_DOCS.values(), generate_prose(99, 100_000)]:
        originals[len(texts)] = text
        texts.append(f"{BANNER}\n{text}\n{FOOTER}")
    append_parquet_file(
        tmp_path / "documents.parquet", "documents", enumerate([*texts, FOOTER])
    )

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        dict(collect_rows(pieces.decode(encoded, pieces.read_model(spark))))
        == originals
    )
