"""Resample sources to target mixture weights, with a cap on the epochs per source."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tonemill.llm.expressions import count_words
from tonemill.llm.tables import left_join_skewed, materialize_with_cleanup
from tonemill.operators.ordering import Stripes, with_row_number, running_sum
from tonemill.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: a word budget of ``scale`` times the corpus, and ``max_epochs`` per source."""

    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 42

    def __post_init__(self) -> None:
        if not (self.scale >= 0 and self.max_epochs > 0):
            raise ValueError(
                "scale must not be negative, and max_epochs must be positive"
            )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many times each row of ``doc_id``, ``text`` and ``source`` appears in the mix.

    ``weights`` has ``source`` and ``weight``. The budget is allocated by weight, and whatever a
    source cannot supply within ``max_epochs`` is redistributed to the others, also by weight. If
    all sources hit their cap, the mix stays under budget. Each source contributes as many full
    epochs as fit in its target, plus a partial epoch in seeded order that stops at the document
    closest to the target.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the words
    ``taken``, ``copies`` and ``source``. The result doesn't depend on partitioning.

    A null source is treated as a separate source, and a null text has size 0. A source with no
    words or no positive weight contributes nothing; multiple weights for a source are summed.
    Duplicate rows all count and share one sampling hash, and rows with a null id are sampled by
    their text. Other columns are ignored, and empty input returns no rows.
    """
    return _with_copy_counts(docs, weights, config).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        "row.source",
    )


def mix_corpus(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row, with all its columns, by its copy count from :func:`plan_mix`."""
    explode_copies = explode(array_repeat(lit(True), col("copies")))
    return (
        _with_copy_counts(docs, weights, config)
        .select("row", explode_copies)
        .select("row.*")
    )


def assign_weights_round_robin(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_row_number(sources, [], [col("source").isNull(), "source"], "rank")
    weight = lit([float(weight) for weight in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def water_fill(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` column to a materialized table of ``source_size`` and ``weight``.

    Each water-filling iteration clamps the sources that exceed their cap at the current level,
    then raises the level to redistribute the excess. Only three sums are collected to the driver
    per iteration.
    """
    cap = config.max_epochs * col("source_size").cast("double")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = level * weight > cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (config.scale * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(level * weight, cap))
        level = next_level


def _with_copy_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    rows = docs.select(
        struct("*").alias("row"),
        struct("source").alias("origin"),
        count_words("text").alias("size"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
    )
    quotas = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _compute_source_quotas(rows.drop("row"), weights, config),
    )
    in_partial_epoch = coalesce(col("draw") <= col("last_draw"), lit(False))
    with_quotas = left_join_skewed(rows, quotas, "origin", spread_by="draw")
    return with_quotas.withColumn(
        "copies", col("whole_epochs") + in_partial_epoch.cast("int")
    )


def _compute_source_quotas(
    rows: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target, full epoch count and hash cutoff for the partial epoch."""
    doc_sizes = materialize(rows)
    valid_weights = (
        weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
        .groupBy(struct("source").alias("origin"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    totals = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        totals.join(valid_weights, "origin", "left").fillna({"weight": 0.0})
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = water_fill(sources, config).withColumn("whole_epochs", epochs.cast("int"))

    ordered = Stripes.cut(doc_sizes, ["origin"], ["draw"])
    running_totals = ordered.with_columns(so_far=running_sum(col("size"))).rows
    remaining_words = col("target") - col("whole_epochs") * col("source_size")
    cutoffs = (
        left_join_skewed(running_totals, targets, "origin", spread_by="draw")
        .filter(col("so_far") - col("size") / 2 < remaining_words)
        .groupBy("origin")
        .agg(F.max("draw").alias("last_draw"))
    )
    return targets.join(cutoffs, "origin", "left")
