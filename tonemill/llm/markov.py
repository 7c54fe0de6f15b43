"""Distinguish random strings from ordinary identifiers with two character-level Markov chains.

Training is an aggregation and scoring is a column expression, so neither needs a Python UDF.
"""

import math
import string
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    initcap,
    inline,
    instr,
    lit,
    lower,
    pmod,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from tonemill.llm.common_words import ALL_COMMON_WORDS
from tonemill.llm.expressions import pipe, numeric_array_literal, record, total

ALPHABET = string.ascii_letters + string.digits + "+/_-"
# State 0 represents every character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
# Fraction of each state's probability mass that is spread uniformly to cover unseen transitions.
_SMOOTHING = 0.05

# Words commonly used in identifiers, followed by abbreviations.
_IDENTIFIER_WORDS = """
abstract access account adapter add address allow application args array async attribute auth
backend base batch block body buffer build button byte cache callback change check child class
client close code column command compile config connection content context convert copy count
create current custom data debug default delete device dialog directory display document dump
element empty enable encoding engine error event exception execute export factory field file
filter find first flag format frame function generic get global group handler header helper http
image index info init input instance invalid item job join json key label layout length level
library line link list load local lock log manager map max message method mode module name
network next node number object offset open option output package page parser path pool prefix
process property proxy public query queue read record remove request resource response result
return row run save schema select server service session set size socket source stack start
state stream string support switch system table task template test text thread time type unique
update url user util value version view warning widget window with worker wrapper write zone
api cfg cmd cpu csv ctx db dns html id io ipv4 ipv6 msg pkg ptr sha256 sql src ssl tcp tls udp
utf8 xml
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random versus ordinary strings, in bits."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio: 0 if under two characters, and null for null."""
        lookup_table = numeric_array_literal(self.log_ratios, "double")
        return pipe(
            record(table=lookup_table, steps=_transition_indexes(token)),
            lambda inputs: total(
                transform(inputs.steps, lambda index: inputs.table[index])
            ),
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on all rows of ``token``, ``is_random`` and ``style``.

    Styles are weighted equally within a label, so prose cannot dominate a corpus with few
    identifiers. Rows without a token or label are skipped; a label without samples falls back to
    uniform transition probabilities.
    """
    group_cols = ["is_random", struct("style").alias("style")]
    counts = (
        samples.filter(col("is_random").isNotNull())
        .select(*group_cols, explode(_transition_indexes(col("token"))).alias("step"))
        .groupBy("is_random", "style", "step")
        .count()
    )
    totals = counts.groupBy("is_random", "style").agg(F.sum("count").alias("total"))
    # Safe to collect: at most two rows per state pair, regardless of the sample count.
    frequencies = (
        counts.join(totals, ["is_random", "style"])
        .groupBy("is_random", "step")
        .agg(F.sum(col("count") / col("total")))
    )
    by_label: dict[bool, dict[int, float]] = defaultdict(dict)
    for is_random, transition, frequency in frequencies.collect():
        by_label[is_random][transition] = frequency
    pairs = zip(
        _transition_probabilities(by_label[True]),
        _transition_probabilities(by_label[False]),
    )
    return RandomnessModel(tuple(round(math.log2(p / q), 2) for p, q in pairs))


def generate_default_samples(
    spark: SparkSession, samples_per_style: int = 2_000
) -> DataFrame:
    """Generate synthetic labelled samples: hashes in common encodings, identifiers and words."""
    row_id = col("id")
    hexadecimal = sha2(row_id.cast("string"), 256)
    base64 = F.base64(unhex(substring(hexadecimal, 1, 60)))
    alphanumeric = translate(base64, "+/", "")
    random_styles = {
        "hex": when(row_id % 4 == 0, upper(hexadecimal)).otherwise(hexadecimal),
        "base64": base64,
        "url_base64": translate(base64, "+/", "-_"),
        "upper": upper(alphanumeric),
        "lower": lower(alphanumeric),
    }
    vocabulary = split(lit(" ".join(_IDENTIFIER_WORDS)), " ")
    parts = [
        vocabulary[pmod(F.hash(row_id, lit(i)), size(vocabulary))] for i in range(3)
    ]
    suffix = when(row_id % 8 == 0, pmod(F.hash(row_id), lit(2_100)).cast("string"))
    # Simulate long prose words by concatenating common words with stems of other words.
    common_words = split(
        lit(" ".join(word for word in ALL_COMMON_WORDS if word.isascii())), " "
    )
    prefixes = [
        common_words[pmod(F.hash(row_id, lit(-i)), size(common_words))]
        for i in (1, 2, 3)
    ]
    pseudoword = concat(
        *(concat(a, substring(b, 2, 4)) for a, b in zip(prefixes, parts))
    )
    ordinary_styles = {
        "camel": concat_ws("", parts[0], *map(initcap, parts[1:]), suffix),
        "pascal": concat_ws("", *map(initcap, parts)),
        "snake": concat_ws("_", parts[0], suffix, *parts[1:]),
        "constant": upper(concat_ws("_", *parts, suffix)),
        "path": concat_ws(
            "/", parts[0], suffix, concat_ws("-", parts[1], suffix, parts[2])
        ),
        "word": when(row_id % 2 == 0, initcap(pseudoword)).otherwise(pseudoword),
        "shouted": upper(pseudoword),
    }
    samples = [
        record(token=token, is_random=lit(style in random_styles), style=lit(style))
        for style, token in (random_styles | ordinary_styles).items()
    ]
    return spark.range(samples_per_style).select(inline(array(*samples)))


def _transition_indexes(token: Column) -> Column:
    """Return the flat transition-matrix index of each pair of adjacent characters."""

    def encode_transitions(states: Column) -> Column:
        next_states = F.slice(states, 2, greatest(size(states) - 1, lit(0)))
        return transform(next_states, lambda state, i: states[i] * _NUM_STATES + state)

    states = transform(
        split(token, ""), lambda character: instr(lit(ALPHABET), character)
    )
    return pipe(states, encode_transitions)


def _transition_probabilities(frequencies: dict[int, float]) -> list[float]:
    """Return the smoothed probability of each transition, conditional on its source state."""
    probabilities = []
    for state in range(_NUM_STATES):
        row = [
            frequencies.get(state * _NUM_STATES + target, 0.0)
            for target in range(_NUM_STATES)
        ]
        row_sum = sum(row)
        observed = [
            frequency / row_sum if row_sum else 1 / _NUM_STATES for frequency in row
        ]
        probabilities += [
            (1 - _SMOOTHING) * p + _SMOOTHING / _NUM_STATES for p in observed
        ]
    return probabilities
