"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words; null gives an empty array. Splitting on one literal character bypasses the regex engine."""
    return F.array_remove(
        F.split(F.regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def has_word(text: Column) -> Column:
    return text.rlike(WORD_PATTERN)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Catalyst would otherwise inline the expression into any lambda that uses it and re-evaluate it per element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name = f"_{name}"
    return unique_column_name(df, name) if name in map(str.lower, df.columns) else name


def literal_array(values: Sequence[int | str], element_type: str) -> Column:
    """Build a constant array, sent as one string to avoid a JVM call per value. Values must not contain commas."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )
