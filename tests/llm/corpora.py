"""Small test corpora and brute-force reference results. All text is synthetic."""

import random
from itertools import combinations

from pyspark.sql.functions import lit

from tests.made_up import frame
from tonemill.llm.common_words import COMMON_WORDS

SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally.
COLLIDING_COLUMNS = """row document key positions n_lines n_dropped size draw origin copies target weight
node digest sketch root first n_rows stays kept n_words spans known tokens candidates matches
merit score label features ids class_id bucket""".split()

_SYLLABLES = "ba ce di fo gu ha ji ko lu ma ne pi ro su ta ve wi xo yu zen".split()


def generate_prose(seed, n_words=120, lang="en"):
    """Generate sentences of synthetic words mixed with a language's Zipf-distributed stop words."""
    rng = random.Random(seed)
    common_words = COMMON_WORDS[lang]
    words = []
    for position in range(n_words):
        if rng.random() < 0.3:
            (word,) = rng.choices(
                common_words, [1 / rank for rank in range(1, len(common_words) + 1)]
            )
        else:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = word.capitalize() if position % 9 == 0 else word
        words.append(word + "." * (position % 9 == 8))
    return " ".join(words)


def apply_random_edits(text, n_edits, seed):
    """Return the text after ``n_edits`` random word substitutions, deletions or duplications."""
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[f"new{seed}x{edit}"], [], [words[position]] * 2]
        )
    return " ".join(words)


def create_docs_df(spark, texts):
    return frame(spark, SCHEMA, [(i, text, "web") for i, text in enumerate(texts)])


def edge_case_rows(text):
    """Return rows covering nulls in each column, empty and blank texts, and duplicate rows and ids."""
    return [
        (1, text, "web"),
        (1, text, "web"),
        (1, "another text", None),
        (None, text, None),
        (2, None, "web"),
        (3, "", "web"),
        (-4, " \n\t", "mail"),
    ]


def with_colliding_columns(docs):
    return docs.withColumns({name: lit("extra") for name in COLLIDING_COLUMNS})


def create_edge_case_docs(spark, text):
    return with_colliding_columns(frame(spark, SCHEMA, edge_case_rows(text)))


def brute_force_clusters(items, are_linked):
    """Compare all pairs and return ``(doc_id, class_id, class_size)`` rows, using indices as ids."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and are_linked(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [(i, label, labels.count(label)) for i, label in enumerate(labels)]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
