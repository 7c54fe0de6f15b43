"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. Its output is materialized
as Parquet before the next stage reads it, so losing an executor only reruns that executor's tasks.
Every stage processes texts of any length without truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tonemill.llm import line_dedup, mixing, near_dedup, pieces, quality_rules
from tonemill.llm.queries import RECIPE, SOURCE_WEIGHTS
from tonemill.llm.tables import materialize_with_cleanup
from tonemill.sources.scratch import materialize
from tonemill.sources.tables import read_table, repartition_small_scan


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null, empty and short texts.

    Each row is evaluated independently on its full text, so duplicate rows get the same result.
    """
    return quality_rules.filter_by_quality(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten distinct texts, and recompute ``n_chars``.

    Duplicate rows and texts count once, so a heavily duplicated text reaches the next stage
    intact. Documents whose text is null or ends up blank are dropped.
    """
    cleaned_df = line_dedup.remove_common_lines(docs, fold_copies=True)
    non_blank_df = cleaned_df.filter(col("text").rlike(r"\S"))
    return non_blank_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of exact and near duplicates.

    Null and empty texts form a single cluster. Identical rows are deduplicated to one.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size. Upsampled rows keep their id.

    A null source is treated as a separate source, a null text has size zero, and every duplicate
    row counts.
    """
    return mixing.mix_corpus(
        docs, mixing.assign_weights_round_robin(docs, SOURCE_WEIGHTS), RECIPE
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids and verify that they decode back to its text.

    Copies of a document are adjacent and share one encoding. Null and empty texts have no ids.
    """
    return pieces.encode(docs, pieces.read_model(spark), verify=True)


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``round_trips`` for each row of the mix. Null,
    empty and very short texts are dropped in the first stage, and duplicate rows in the third.
    Null ids, sources and languages are passed through, as are extra columns up to the last stage.
    Empty input produces an empty result.
    """

    def run_stages() -> DataFrame:
        docs = read_table(spark, data_dir, "documents")
        *upstream_stages, (_, final_stage) = STAGES
        for _, stage in upstream_stages:
            docs = materialize(
                stage(spark, repartition_small_scan(docs, "doc_id"), data_dir)
            )
        return final_stage(spark, repartition_small_scan(docs, "doc_id"), data_dir)

    return materialize_with_cleanup(spark, run_stages)
