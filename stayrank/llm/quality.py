"""Quality filtering by how far a document's character and word distributions deviate from those of its language.

A *reference profile* holds the typical frequencies of seven character classes and of a language's most common words.
A document's two histograms are compared with it by Jensen-Shannon distance. Everything runs on Spark's built-in
functions, and no text is shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.llm.columns import has_word, let, null_to_empty, split_words
from stayrank.operators.ordering import top_k
from stayrank.operators.skew import lookup_join
from stayrank.sources.scratch import materialize

# Each character is counted in the first matching class. Unmatched characters form a final catch-all class.
CHARACTER_CLASSES = {
    "lower-case and caseless letters": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "white space": r"[\x20\x09-\x0D]",
    "capitals": r"[\p{Lu}\p{Lt}]",
    "digits": r"\p{N}",
    "markup symbols": r"[#*$%&|<>]",
    "punctuation": r"\p{P}",
}
REPEAT_WINDOW = 3

_SPACES, _SYMBOLS = map(
    list(CHARACTER_CLASSES).index, ("white space", "markup symbols")
)
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 to 1; their limits are widened for length-dependent sampling noise."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.25
    common_words: int = 24
    min_reference_documents: int = 10


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute quality metrics and a pass/fail flag for each row from its ``text`` and ``lang``.

    If ``references`` from ``fit_reference_profiles`` are not given, they are fitted on the input. The result nests
    the ``carry`` columns in the ``document`` struct to avoid name collisions, and adds:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (markup symbols);
    - ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by
      trigrams that occur more than once in the text);
    - ``base_failed``: the text is too short for reliable histograms, or too repetitive;
    - ``character_distance``, ``word_distance`` and the pass/fail flag ``kept``.

    Null and empty texts have no words and fail. A document whose language is null or too rare for a reference falls
    back to the corpus-wide character profile, and its word distance is null. A null distance never rejects a row.
    Duplicate rows get the same result and count once in the reference frequencies.
    """
    common_words = (
        _find_common_words(documents, rules)
        if references is None
        else references.select("lang", "common_words")
    )
    profiles = _profile_documents(documents, common_words, rules, carry)
    if references is None:
        references = _build_reference_profiles(profiles, common_words, rules)
    corpus_profile = references.filter("lang IS NULL").first()
    fallback = F.lit(corpus_profile.character_shares if corpus_profile else None).cast(
        "array<double>"
    )
    character_counts = F.col("characters")
    word_counts = F.col("words")
    distances = {
        "character_distance": _jensen_shannon_distance(
            character_counts, F.coalesce("character_shares", fallback)
        ),
        "word_distance": _jensen_shannon_distance(word_counts, F.col("word_shares")),
    }
    scored = lookup_join(
        profiles, references.drop("common_words"), ["lang"], "left"
    ).withColumns(distances)
    is_rejected = (
        F.col("base_failed")
        | _exceeds_limit(
            "character_distance", rules.max_character_distance, character_counts
        )
        | _exceeds_limit("word_distance", rules.max_word_distance, word_counts)
    )
    return scored.select(
        "document",
        *_COUNT_COLUMNS,
        "base_failed",
        *distances,
        (~is_rejected).alias("kept"),
    )


def filter_by_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns unchanged."""
    return (
        evaluate_quality(documents, rules, references)
        .filter("kept")
        .select("document.*")
    )


def fit_reference_profiles(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per ``lang`` with ``common_words``, ``character_shares`` and ``word_shares``.

    The row with a null language holds the corpus-wide character frequencies.
    """
    common_words = _find_common_words(documents, rules)
    return _build_reference_profiles(
        _profile_documents(documents, common_words, rules, ["lang"]),
        common_words,
        rules,
    )


def _find_common_words(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the lower-cased alphabetic words with the highest document frequency in each language."""
    document_words = documents.select(
        "lang", F.explode(F.array_distinct(split_words(F.lower("text")))).alias("word")
    )
    frequencies = (
        document_words.filter("lang IS NOT NULL").groupBy("lang", "word").count()
    )
    # Referencing the count prevents predicate pushdown, so the regex runs per distinct word, not per occurrence.
    alphabetic_count = F.col("count") * F.col("word").rlike(
        r"^[\p{L}\p{M}]{1,40}\z"
    ).cast("int")
    ranked = top_k(
        frequencies.filter(alphabetic_count > 1),
        ["lang"],
        [F.desc("count"), "word"],
        rules.common_words,
    )
    words_by_rank = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return materialize(
        ranked.groupBy("lang").agg(words_by_rank.alias("common_words")), "common-words"
    )


def _profile_documents(
    documents: DataFrame,
    common_words: DataFrame,
    rules: QualityRules,
    carry: Sequence[str],
) -> DataFrame:
    rows = documents.select(
        F.struct(*carry).alias("document"), "lang", null_to_empty("text").alias("text")
    )
    text = F.col("text")
    vocabulary = F.coalesce("common_words", F.array())
    word_stats = let(
        split_words(text),
        lambda words: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            _count_repeated_words(words).cast("bigint").alias("n_repeat_words"),
            _word_histogram(text, F.size(words), vocabulary).alias("words"),
        ),
    )
    profiles = lookup_join(rows, common_words, ["lang"], "left").select(
        "document",
        "lang",
        word_stats.alias("about_words"),
        _character_histogram(text, list(CHARACTER_CLASSES.values())).alias(
            "characters"
        ),
        _count_duplicate_lines(text).cast("bigint").alias("n_dup_lines"),
    )
    character_counts = F.col("characters")
    base_failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return (
        materialize(profiles, "profiles")
        .select("document", "lang", "characters", "n_dup_lines", "about_words.*")
        .withColumns(
            {
                "word_chars": _array_sum(character_counts) - character_counts[_SPACES],
                "n_symbols": character_counts[_SYMBOLS].cast("bigint"),
                "base_failed": F.expr(base_failed_expr),
            }
        )
    )


def _build_reference_profiles(
    profiles: DataFrame, common_words: DataFrame, rules: QualityRules
) -> DataFrame:
    """Aggregate profiles by language. Character shares use outlier-robust medians, with rounding to bound memory."""
    valid_profiles = (
        profiles.filter("NOT base_failed AND n_words > 0")
        .select("lang", "characters", "words")
        .distinct()
    )
    shares = valid_profiles.select(
        "lang",
        *[
            _normalize_histogram(F.col(name)).alias(name)
            for name in ("characters", "words")
        ],
    )
    medians = [
        F.median(F.round(F.col("characters")[index], 3))
        for index in range(len(CHARACTER_CLASSES) + 1)
    ]
    means = [
        F.round(F.avg(F.get("words", index)), 9)
        for index in range(rules.common_words + 1)
    ]
    aggregated = shares.rollup("lang").agg(
        F.array(*medians).alias("character_shares"),
        F.array_compact(F.array(*means)).alias("word_shares"),
        F.count("*").alias("documents"),
        F.grouping("lang").alias("overall"),
    )
    eligible = aggregated.filter(
        f"documents >= {rules.min_reference_documents} AND (lang IS NOT NULL OR overall = 1)"
    )
    references = eligible.join(common_words, "lang", "left").selectExpr(
        "lang",
        "common_words",
        "character_shares",
        "IF(overall = 0, word_shares, NULL) AS word_shares",
    )
    return materialize(references, "language-references")


def _character_histogram(text: Column, patterns: Sequence[str]) -> Column:
    """Count characters per class, removing each class's matches before counting the next."""
    if not patterns:
        return F.array(F.length(text))
    return let(
        F.regexp_replace(text, f"{patterns[0]}+", ""),
        lambda rest: F.concat(
            F.array(F.length(text) - F.length(rest)),
            _character_histogram(rest, patterns[1:]),
        ),
    )


def _word_histogram(text: Column, word_count: Column, common_words: Column) -> Column:
    """Count the occurrences of each common word, with a final bin for all other words."""

    def count_matches(matches: Column) -> Column:
        return F.transform(
            common_words,
            lambda word: F.size(matches) - F.size(F.array_remove(matches, word)),
        )

    pattern = F.format_string(r"\s(\Q%s\E)(?!\S)", F.array_join(common_words, r"\E|\Q"))
    matches = F.regexp_extract_all(F.concat(F.lit(" "), F.lower(text)), pattern, 1)
    return let(
        let(matches, count_matches),
        lambda counts: F.concat(counts, F.array(word_count - _array_sum(counts))),
    )


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        F.filter(F.split(text, "\n"), has_word),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, in O(n log n).

    Sorting truncated hashes, with each n-gram's position in the low bits, rules out nearly all n-grams in ordinary
    prose. The remaining candidates are sorted and compared by their words.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(REPEAT_WINDOW)]

    def decode_key(key: Column) -> Column:
        position = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(position)).alias("window"),
            position.alias("place"),
        )

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda position, i: F.least(
                position - F.get(positions, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return _array_sum(increments)

    keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
        lambda position: F.shiftleft(
            F.xxhash64(*get_ngram(position)), _POSITION_BITS
        ).bitwiseOR(position),
    )
    candidates = F.transform(
        _filter_repeated_prefixes(keys, lambda key: F.shiftright(key, _POSITION_BITS)),
        decode_key,
    )
    positions = F.sort_array(
        _filter_repeated_prefixes(candidates, lambda candidate: candidate["window"])[
            "place"
        ]
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(positions, count_covered_words)
    ).otherwise(0)


def _filter_repeated_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the values that share their prefix with another value."""

    def filter_adjacent_matches(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (
                get_prefix(value) == get_prefix(F.get(sorted_values, i - 1))
            )
            | (get_prefix(value) == get_prefix(F.get(sorted_values, i + 1))),
        )

    return let(F.sort_array(values), filter_adjacent_matches)


def _array_sum(values: Column, data_type: str = "bigint") -> Column:
    return F.aggregate(
        values, F.lit(0).cast(data_type), lambda total, value: total + value
    )


def _normalize_histogram(values: Column) -> Column:
    return let(
        _array_sum(values, "double"),
        lambda total: F.transform(values, lambda value: F.try_divide(value, total)),
    )


def _jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance, or null if either histogram is null or empty."""

    def compute_kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, q * 0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        _normalize_histogram(counts),
        _normalize_histogram(reference),
        lambda p, q: (compute_kl_term(p, q) + compute_kl_term(q, p)) / 2,
    )
    return F.sqrt(F.abs(_array_sum(terms, "double")))


def _exceeds_limit(distance_column: str, limit: float, counts: Column) -> Column:
    """Check whether the distance exceeds ``limit`` after allowing for sampling noise.

    A sample of n from k bins has a squared distance of about 0.18 k / n by chance. Twice that is allowed.
    """
    noise_allowance = F.try_divide(0.36 * F.size(counts), _array_sum(counts))
    return F.coalesce(
        F.col(distance_column) > F.sqrt(limit**2 + noise_allowance), F.lit(False)
    )
