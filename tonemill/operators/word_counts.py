"""Exact and bounded-memory approximate word counts, and vocabulary construction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    create_map,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
)

from tonemill.functions.text import split_words
from tonemill.models.vocabulary import CONTINUATION, MAX_WORDS, SPECIAL_TOKENS
from tonemill.operators.ordering import with_row_number
from tonemill.sources.scratch import materialize
from tonemill.sources.tables import records_to_dataframe

_COUNTS_SCHEMA = "word string, occurrences bigint"


def word_counts(texts: DataFrame) -> DataFrame:
    """Return exact ``word, occurrences`` counts, pre-aggregating each batch before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _sum_counts(_count_batch_words(batch)).to_batches()

    return _merged(texts.select("text").mapInArrow(count_partition, _COUNTS_SCHEMA))


def approx_word_counts(texts: DataFrame, counters: int = 100_000) -> DataFrame:
    """Approximate ``word_counts``, retaining and shuffling at most ``counters`` words per task.

    Uses mergeable Misra-Gries summaries (Agarwal et al., 2012). Counts are never overestimated,
    and are underestimated by at most the total number of occurrences divided by ``counters``.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = []
        for batch in batches:
            summary = [
                _prune_counts(
                    _sum_counts(
                        pa.concat_tables([*summary, _count_batch_words(batch)])
                    ),
                    counters,
                )
            ]
        for table in summary:
            yield from table.to_batches()

    return _merged(texts.select("text").mapInArrow(summarize_partition, _COUNTS_SCHEMA))


def most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` most frequent words with their 1-based rank in ``place``.

    Ties are broken by code point order.
    """
    if not 0 <= size <= MAX_WORDS:
        raise ValueError(
            f"a vocabulary holds between 0 and {MAX_WORDS:,} words, not {size}"
        )
    top = counts.orderBy(desc("occurrences"), "word").limit(size)
    entries = sort_array(
        collect_list(struct(-col("occurrences"), "word", "occurrences"))
    )
    ranked = top.agg(entries.alias("words")).select(
        posexplode("words").alias("index", "entry")
    )
    return ranked.select(expr("index + 1 AS place"), "entry.word", "entry.occurrences")


def build_vocabulary(texts: DataFrame, size: int = 2000) -> DataFrame:
    """Build a ``token_id, token, occurrences`` vocabulary that covers every word in the corpus.

    IDs are assigned in order to the special tokens, the ``size`` most frequent words, the
    remaining characters, and the continuation form of every character.
    """
    counts = materialize(word_counts(texts))
    special_rows = [
        {"section": 0, "place": i, "token": t} for i, t in enumerate(SPECIAL_TOKENS)
    ]
    words = most_frequent(counts, size).select(
        lit(1).alias("section"), "place", col("word").alias("token"), "occurrences"
    )
    char = col("letter")
    char_forms = create_map(lit(2), char, lit(3), concat(lit(CONTINUATION), char))
    characters = (
        counts.select(
            explode(regexp_extract_all("word", lit("(?s)."), 0)).alias("letter")
        )
        .distinct()
        .select(explode(char_forms).alias("section", "token"))
    )
    unique_tokens = (
        records_to_dataframe(
            texts.sparkSession, special_rows, "section int, place int, token string"
        )
        .unionByName(words, allowMissingColumns=True)
        .unionByName(characters, allowMissingColumns=True)
        .groupBy("token")
        .agg(*(F.min(name).alias(name) for name in ("section", "place", "occurrences")))
    )
    tokens = with_row_number(
        unique_tokens, [], ["section", "place", "token"], "token_id"
    )
    return tokens.select("token_id", "token", "occurrences")


def _merged(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def _count_batch_words(batch: pa.RecordBatch) -> pa.Table:
    """Return partial counts for a batch, splitting each distinct space-delimited chunk once."""
    chunks, chunk_counts = (
        pc.split_pattern(batch["text"], " ").flatten().value_counts().flatten()
    )
    words = split_words(chunks)
    occurrences = chunk_counts.take(words.value_parent_indices())
    return pa.table({"word": words.flatten(), "occurrences": occurrences})


def _sum_counts(counts: pa.Table) -> pa.Table:
    sums = counts.group_by("word", use_threads=False).aggregate(
        [("occurrences", "sum")]
    )
    return pa.table({"word": sums["word"], "occurrences": sums["occurrences_sum"]})


def _prune_counts(counts: pa.Table, counters: int) -> pa.Table:
    """Keep the top ``counters`` counts and subtract the largest evicted count from each."""
    if len(counts) <= counters:
        return counts
    occurrences = counts["occurrences"].to_numpy()
    order = np.argpartition(-occurrences, counters)
    top_indices = order[:counters]
    cutoff = occurrences[order[counters]]
    return pa.table(
        {
            "word": counts["word"].take(top_indices),
            "occurrences": occurrences[top_indices] - cutoff,
        }
    )
