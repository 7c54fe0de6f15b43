import re
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import SCHEMA, create_edge_case_docs
from tests.made_up import frame
from tonemill.llm import queries
from tonemill.llm.mixing import (
    MixConfig,
    mix_corpus,
    plan_mix,
    water_fill,
    assign_weights_round_robin,
)

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, config):
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        budget = config.scale * sum(sizes.values()) - sum(capped.values())
        shares = {
            s: budget * weights[s] / sum(weights[s] for s in uncapped) for s in uncapped
        }
        over_cap = [s for s in uncapped if shares[s] > config.max_epochs * sizes[s]]
        if not over_cap:
            return capped | shares
        capped |= {s: float(config.max_epochs * sizes[s]) for s in over_cap}
    return capped


def assert_near_targets(rows, weights, config):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in reference_targets(sizes, weights, config).items():
        group = by_source[source]
        assert (group[0].source_size, group[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )
        copies = {row.copies for row in group}
        assert max(copies) <= min(min(copies) + 1, config.max_epochs)


@pytest.mark.parametrize("scale", [0.3, 1.8, 5])
def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(spark, scale):
    sizes = {"a": 0, "b": 10, "c": 100, "d": 260, "e": 1000}
    weights = dict(zip(sizes, [5.0, 3.0, 1.0, 0.5, 1.0]))
    config = MixConfig(scale, max_epochs=2)
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    sources_df = frame(spark, "source string, source_size long, weight double", rows)
    targets_df = water_fill(sources_df, config).select("source", "target")
    assert_same_rows(targets_df, reference_targets(sizes, weights, config).items())


def test_skewed_source_mix_is_independent_of_partitioning(
    spark, like_a_cluster, monkeypatch
):
    sources = ["hot"] * 6 + ["rare", None, "mid", "mid"]
    docs = frame(
        spark, SCHEMA, [(i, "w " * (i % 37), sources[i % 10]) for i in range(3000)]
    )
    weights = {"hot": 1.0, "rare": 4.0, None: 0.7, "mid": 1.5}
    config = MixConfig(1.0, max_epochs=3)
    weights_df = frame(spark, WEIGHTS_SCHEMA, weights.items())
    plan = plan_mix(docs, weights_df, config).collect()
    assert_near_targets(plan, weights, config)
    monkeypatch.setattr("tonemill.llm.tables.MAX_BROADCAST_ROWS", 0)
    copy_counts = Counter(
        row.doc_id
        for row in mix_corpus(docs.repartition(5), weights_df, config).collect()
    )
    assert copy_counts == Counter({row.doc_id: row.copies for row in plan})


def test_edge_case_rows_long_text_and_empty_input(spark):
    docs = create_edge_case_docs(spark, "word " * 200_000)
    weights_df = assign_weights_round_robin(docs, [3, 1])
    assert_same_rows(weights_df, [("mail", 3.0), ("web", 1.0), (None, 3.0)])
    upsampled_df = mix_corpus(docs, weights_df, MixConfig(scale=2, max_epochs=2))
    assert_same_rows(
        upsampled_df, collect_rows(docs.filter("doc_id is distinct from -4")) * 2
    )
    invalid_weights_df = frame(
        spark, WEIGHTS_SCHEMA, [("web", None), (None, float("nan"))]
    )
    assert [row.taken for row in plan_mix(docs, invalid_weights_df).collect()] == [
        0
    ] * 7
    assert plan_mix(docs.limit(0), weights_df).isEmpty()


def test_query_meets_all_source_targets(spark, data_dir, tables):
    rows = queries.mix_sources(spark, data_dir).collect()
    assert Counter((row.doc_id, row.source, row.size) for row in rows) == Counter(
        (
            doc["doc_id"],
            doc["source"],
            len(re.findall(r"[^ \t-\r]+", doc["text"] or "")),
        )
        for doc in tables["documents"]
    )
    sources = sorted({row.source for row in rows})
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    assert_near_targets(rows, weights, MixConfig(1.5, max_epochs=2))
