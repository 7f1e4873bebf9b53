"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random
import re
from itertools import accumulate

from pyspark.sql import functions as F

from stayrank.operators.frames import create_small_df
from tests.support import get_executed_plan

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One TWO",
    " a  b\tc\r\nd\x0be\x0cf ",
    "no\u00a0break\u2003em\x85next\x1cfile \u00a0 \u3000 end",
    "ÉCOLE école E\u0301COLE İi ΟΔΟΣ ß ǅ \u212a",
    "\U0001f3e0 住所 \x00 \ufeff \U0001f3e0",
    "#*$%&|<> a a a a\nline\n\nline\n \n \nline\r\n",
    "x" * 20_000,
]

# Column names that collide with the operators' temporary and output columns.
CONFLICTING_COLUMN_NAMES = "key _key __key _part spans _removed _text_hash _copy _features _grams features document pool draw"
CONFLICTING_COLUMN_NAMES += " count words rank place hash node content tie a.b"

_FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from",
    "de": "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als",
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return [word.encode().lower().decode() for word in words(text)]


def generate_prose(seed, length=200, lang="en", line_words=12):
    """Generate sentences of function words and synthetic words with Zipf-distributed frequencies."""
    rng = random.Random(f"{lang} {seed}")
    vocabulary_rng = random.Random(lang)
    synthetic_words = [
        "".join(
            vocabulary_rng.choices("aeioubdgklmnprst", k=vocabulary_rng.randint(4, 9))
        )
        for _ in range(500)
    ]
    vocabulary = _FUNCTION_WORDS[lang].split() + synthetic_words
    cum_weights = list(accumulate(1 / (rank + 2) for rank in range(len(vocabulary))))
    tokens = rng.choices(vocabulary, cum_weights=cum_weights, k=length)
    return "\n".join(
        " ".join(tokens[i : i + line_words]).capitalize() + "."
        for i in range(0, length, line_words)
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) tuples, optionally extended with lang and source."""
    complete_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_small_df(spark, complete_rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows():
    """Return rows covering unusual and very long texts, nulls in each column, boundary IDs and a duplicate."""
    rows = [
        (1000 + i, text, "en", "web")
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose("long", 30_000)])
    ]
    rows += [
        (None, generate_prose("no id"), "en", "web"),
        (-(2**63), generate_prose("least"), None, "web"),
    ]
    return [
        *rows,
        (2**63 - 1, generate_prose("greatest"), "en", None),
        *[(2000, generate_prose("twice"), "en", "books")] * 2,
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES.split()}
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES.split()
    )


def get_final_plan(df):
    """Return the final physical plan executed when ``df`` was collected."""
    return get_executed_plan(df).split("Initial Plan")[0]


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
