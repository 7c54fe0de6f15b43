"""Line-level deduplication: remove boilerplate lines that occur in many documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tonemill.functions.binding import computed_once
from tonemill.llm.expressions import (
    digest,
    expand_struct,
    pipe,
    or_empty,
    record,
    words,
)
from tonemill.llm.tables import (
    left_join_skewed,
    broadcast_arrays_if_small,
    materialize_with_cleanup,
)
from tonemill.sources.scratch import materialize

# If no character matches, lower() changes only A to Z and is much faster than translate().
_MAY_HAVE_OTHER_CASE = r"[^\x00-\x7F\p{Ll}\p{Lo}\p{P}]"
# Each text is sketched by its smallest word bigram hashes. The documents containing a line form a
# near-duplicate group if ten hashes each occur in most of them. A document with four of those
# hashes belongs to the group.
_SAMPLED_PAIRS = 16
_PAIRS_IN_COMMON = 10
_PAIRS_OF_A_COPY = 4


def dedup_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove from every text the lines whose key occurs in at least ``min_documents`` documents.

    Texts are split on line feeds. A line's key is the line trimmed of ASCII whitespace, with A to Z
    lowercased. Blank lines and lines with keys under ``min_length`` code points are always kept.

    Returns one row per input row: ``doc_id``, the cleaned ``text``, ``n_lines`` before removal, and
    ``n_dropped``. A null text stays null and counts as one empty line; a text with all lines
    removed becomes empty. A document is a distinct (id, text) pair, so duplicate rows count once
    and get the same result. Null ids are treated like any other id. Other columns are ignored, and
    empty input returns no rows.

    Lines are counted by digest. The texts are not shuffled if the positions of the lines to drop
    are small enough to broadcast; otherwise they are shuffled once for the join.
    """
    return _rebuild_texts(docs, min_documents, min_length).select(
        "row.doc_id", "text", "n_lines", "n_dropped"
    )


def remove_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    fold_copies: bool = False,
) -> DataFrame:
    """Remove common lines from ``text`` as in :func:`dedup_lines`, keeping all rows and columns.

    Every line of a heavily duplicated text is common, so all its copies would become empty. With
    ``fold_copies``, if most documents containing a line are exact or near duplicates of one text,
    they count as a single document.
    """
    updated_row = col("row").withField("text", col("text")).alias("row")
    return (
        _rebuild_texts(docs, min_documents, min_length, fold_copies)
        .select(updated_row)
        .select("row.*")
    )


def _rebuild_texts(
    docs: DataFrame, min_documents: int, min_length: int, fold_copies: bool = False
) -> DataFrame:
    positions = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_common_line_positions(
            docs, min_documents, min_length, fold_copies
        ),
    )
    rows = docs.select(struct("*").alias("row"), _document_key().alias("document"))
    return rows.join(
        broadcast_arrays_if_small(positions, "positions"), "document", "left"
    ).select("row", expand_struct(_remove_lines_at(col("row.text"), col("positions"))))


def _document_key() -> Column:
    return record(doc_id=col("doc_id"), text_hash=xxhash64("text"))


def _find_common_line_positions(
    docs: DataFrame, min_documents: int, min_length: int, fold_copies: bool
) -> DataFrame:
    """Return the positions of the common lines in each document that has any."""
    lines = materialize(_explode_keyed_lines(docs, min_length))
    common_keys = materialize(
        lines.groupBy("key")
        .agg(count_distinct("document").alias("n_documents"))
        .filter(col("n_documents") >= min_documents)
    )
    matches = left_join_skewed(lines, common_keys, "key", spread_by="document").dropna(
        subset=["n_documents"]
    )
    if fold_copies:
        matches = materialize(matches)
        counts = _count_deduplicated_texts(matches, docs).filter(
            col("n_texts") >= min_documents
        )
        matches = left_join_skewed(
            matches, materialize(counts), "key", "document"
        ).dropna(subset=["n_texts"])
    return matches.groupBy("document").agg(collect_set("position").alias("positions"))


def _count_deduplicated_texts(common_lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Count documents per common key as ``n_texts``, counting a near-duplicate majority once."""
    sketch = pipe(
        words(or_empty("text")),
        lambda tokens: transform(
            tokens, lambda word, i: F.hash(word, get(tokens, i + 1))
        ),
        lambda bigram_hashes: F.slice(
            sort_array(array_distinct(bigram_hashes)), 1, _SAMPLED_PAIRS
        ),
    )
    sketches = docs.select(
        _document_key().alias("document"), sketch.alias("sample")
    ).distinct()
    keyed_sketches = materialize(
        common_lines.drop("position").join(sketches, "document").distinct()
    )
    majority_bigrams = materialize(
        keyed_sketches.select("key", "n_documents", explode("sample").alias("pair"))
        .groupBy("key", "n_documents", "pair")
        .count()
        .filter("2 * count > n_documents")
        .groupBy("key")
        .agg(collect_list("pair").alias("in_common"))
        .filter(size("in_common") >= _PAIRS_IN_COMMON)
    )
    n_duplicates = count_if(
        size(array_intersect("sample", "in_common")) >= _PAIRS_OF_A_COPY
    )
    n_texts = count("*") - greatest(n_duplicates - 1, lit(0))
    joined = left_join_skewed(
        keyed_sketches, majority_bigrams, "key", spread_by="document"
    )
    return joined.groupBy("key").agg(n_texts.alias("n_texts"))


def _explode_keyed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    line = col("line")
    lowercased = when(
        line.rlike(_MAY_HAVE_OTHER_CASE),
        translate(line, string.ascii_uppercase, string.ascii_lowercase),
    ).otherwise(lower(line))
    stripped = transform(
        split("text", "\n"), lambda x: btrim(x, lit(string.whitespace))
    )
    return (
        docs.select(_document_key().alias("document"), "text")
        .select("document", posexplode(stripped).alias("position", "line"))
        .filter(length(line) >= max(min_length, 1))
        .select("document", "position", digest(lowercased).alias("key"))
    )


def _remove_lines_at(text: Column, positions: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        retained_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        cleaned_text = array_join(
            transform(retained_positions, lambda position: lines[position]), "\n"
        )
        return record(
            text=coalesce(cleaned_text, text),
            n_lines=size(lines).cast("long"),
            n_dropped=coalesce(array_size(positions), lit(0)).cast("long"),
        )

    return computed_once(split(or_empty(text), "\n"), rebuild_text)
