"""Strict parsing and formatting of CSV records and LIBSVM tokens.

Spark's built-in readers are either permissive about numbers and quotes or fail on the first bad line. These
expressions validate each line so that malformed records can be quarantined.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so matching takes linear time and constant stack space on any line.
_INTEGER = r"-?[0-9]++"
_DECIMAL = _INTEGER + r"(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LIBSVM_TOKEN = rf"[0-9]++:{_DECIMAL}"

# Arrow does not support possessive quantifiers, but matches in linear time without them.
_ARROW_TOKEN = r"\A[0-9]+:-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?\z"

_INFINITY = float("inf")


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV record into unquoted fields, with empty fields as null. Return null if quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"))
    return F.when(
        _full_match(line, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"),
        F.transform(fields, unquote),
    )


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast text to a string, int, bigint or finite double, returning null for invalid input."""
    if data_type == "string":
        return text
    value = text.try_cast(data_type)
    if data_type == "double":
        return F.when(_full_match(text, _DECIMAL) & (F.abs(value) < _INFINITY), value)
    return F.when(_full_match(text, _INTEGER), value)


def parse_libsvm_tokens(text: Column) -> Column:
    """Parse LIBSVM tokens into a struct of ``indexes`` and ``values``, or null if the text is malformed."""
    tokens = F.struct(
        F.regexp_extract_all(text, F.lit("(?<![^ ])([0-9]++):"))
        .try_cast("array<int>")
        .alias("indexes"),
        F.regexp_extract_all(text, F.lit(":([^ ]++)"))
        .try_cast("array<double>")
        .alias("values"),
    )
    return F.when(
        _full_match(text, f" *+{_LIBSVM_TOKEN}(?: ++{_LIBSVM_TOKEN})*+ *+"), tokens
    )


def are_valid_tokens(tokens: Column) -> Column:
    """Check that indexes are positive, strictly increasing and fit in an int, and that all values are finite."""
    indexes = tokens["indexes"]
    values = tokens["values"]
    # An index that overflowed is null and sorts first, so it fails one of the next two checks.
    is_increasing = indexes == F.array_distinct(F.sort_array(indexes))
    is_positive = F.get(indexes, 0) >= 1
    is_finite = (F.array_min(values) > -_INFINITY) & (F.array_max(values) < _INFINITY)
    return F.coalesce(is_increasing & is_positive & is_finite, F.lit(False))


def parse_libsvm_vector(text: Column) -> Column:
    """Parse LIBSVM tokens into a struct of ``last_index``, ``feature_indexes`` and ``feature_values``.

    Zero-valued features are omitted from the arrays. All fields are null unless the text contains only tokens, the
    indexes are positive, strictly increasing and fit in an int, and all values are finite. Parsing is vectorised,
    and each distinct token is parsed once per batch.
    """

    # Nested so it is pickled by value and executors do not need this package installed.
    @F.arrow_udf(
        "struct<last_index: int, feature_indexes: array<int>, feature_values: array<double>>"
    )
    def parse_tokens(texts: pa.Array) -> pa.Array:
        # Replace blank texts and malformed tokens with a sentinel that fails index validation.
        trimmed = pc.ascii_trim(texts.fill_null(""), " ")
        lines = pc.split_pattern(pc.if_else(pc.equal(trimmed, ""), "0:0", trimmed), " ")
        encoded = pc.dictionary_encode(lines.flatten())
        tokens = pc.if_else(
            pc.match_substring_regex(encoded.dictionary, _ARROW_TOKEN),
            encoded.dictionary,
            "0:0",
        )
        numbers = np.asarray(pc.split_pattern(tokens, ":").flatten().cast(pa.float64()))
        # Skip the empty strings produced by consecutive spaces.
        codes = np.asarray(encoded.indices)
        non_empty = np.flatnonzero(codes != pc.index(encoded.dictionary, "").as_py())
        indexes, values = numbers.reshape(-1, 2).T.take(codes[non_empty], axis=1)
        offsets = np.searchsorted(non_empty, np.asarray(lines.offsets))
        prev_indexes = np.roll(indexes, 1)
        prev_indexes[offsets[:-1]] = 0
        is_invalid_token = (
            (indexes <= prev_indexes) | (indexes >= 2**31) | ~np.isfinite(values)
        )
        is_invalid_row = np.logical_or.reduceat(is_invalid_token, offsets[:-1])
        indexes = np.where(is_invalid_token, 0, indexes).astype(np.int32)
        selected = np.flatnonzero(
            (values != 0) & ~np.repeat(is_invalid_row, np.diff(offsets))
        )
        list_offsets = np.searchsorted(selected, offsets)
        null_mask = pa.array(is_invalid_row)
        lists = [
            pa.ListArray.from_arrays(list_offsets, flat[selected], mask=null_mask)
            for flat in (indexes, values)
        ]
        last_index = pa.array(indexes[offsets[1:] - 1], mask=is_invalid_row)
        return pa.StructArray.from_arrays(
            [last_index, *lists], ["last_index", "feature_indexes", "feature_values"]
        )

    return parse_tokens(text)


def format_libsvm_line(
    prefix: Column, indexes: Column, values: Column, vector_size: int
) -> Column:
    """Format a LIBSVM line, appending a zero at index ``vector_size`` so readers can infer the dimension.

    Formatting is vectorised, and each distinct number is formatted once per batch, in Spark's notation.
    """

    def format_scientific(value: float) -> str:
        text = np.format_float_scientific(value, min_digits=1, exp_digits=1)
        return (
            text.replace("e", "E")
            .replace("+", "")
            .replace("inf", "Infinity")
            .replace("nan", "NaN")
        )

    def format_values(unique_values: pa.Array) -> pa.Array:
        strings = unique_values.cast(pa.string())
        magnitudes = np.abs(unique_values)
        strings = pc.if_else(
            magnitudes == np.floor(magnitudes),
            pc.binary_join_element_wise(strings, "0", "."),
            strings,
        )
        use_scientific = ~(
            (magnitudes == 0) | ((magnitudes >= 1e-3) & (magnitudes < 1e7))
        )
        scientific_strings = pa.array(
            map(format_scientific, np.asarray(unique_values)[use_scientific]),
            pa.string(),
        )
        return pc.replace_with_mask(strings, use_scientific, scientific_strings)

    @F.arrow_udf("string")
    def format_tokens(index_lists: pa.Array, value_lists: pa.Array) -> pa.Array:
        idxs, vals = (
            pc.dictionary_encode(lists.flatten())
            for lists in (index_lists, value_lists)
        )
        index_strings = idxs.dictionary.cast(pa.string()).take(idxs.indices)
        tokens = pc.binary_join_element_wise(
            index_strings, format_values(vals.dictionary).take(vals.indices), ":"
        )
        lengths = np.asarray(pc.list_value_length(index_lists).fill_null(0))
        lists = pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(lengths)], tokens, mask=pa.array(lengths == 0)
        )
        return pc.binary_join(lists, " ")

    return F.concat_ws(
        " ", prefix, format_tokens(indexes, values), F.lit(f"{vector_size}:0.0")
    )
