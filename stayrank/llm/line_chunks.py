"""Deduplicate repeated runs of lines across a corpus using content-defined chunking.

A rolling hash over a *window* of consecutive line hashes defines two kinds of chunk boundary. A chunk ends at a
local minimum of the hash (Bjørner, Blass and Gurevich, 2010), so a shared passage is split the same way wherever it
appears. It also ends where the hash is unique in the corpus (following Lu, Jin and Du, 2010), which separates a
passage from the surrounding text. Chunks are then compared byte by byte.

Only lines that contain a word are hashed, indexed and compared. The other, *blank* lines are kept or removed with
the surrounding chunk, so line spacing does not affect duplicate detection.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.llm.columns import has_word, let
from stayrank.operators.frames import summarise
from stayrank.operators.skew import lookup_join
from stayrank.sources.scratch import materialize


@dataclass(frozen=True)
class Chunking:
    """Chunking settings. The hash covers ``window`` lines; chunks have at least ``min_lines``, typically twice that."""

    window: int = 2
    min_lines: int = 2

    def __post_init__(self):
        if not 1 <= self.window <= self.min_lines or self.min_lines < 2:
            raise ValueError(
                "Needs chunks of at least two lines, and a window that fits into them."
            )

    def windows(self, lines: Column) -> Column:
        """Return each window's zero-based ``start`` and its ``hash``, a cyclic polynomial of its line hashes."""

        def compute_rolling_hashes(hashes: Column) -> Column:
            def hash_window(start: Column) -> Column:
                rotated = [
                    _rotate_left(hashes[start + self.window - 1 - lag], lag)
                    for lag in range(self.window)
                ]
                window_hash = reduce(lambda acc, x: acc.bitwiseXOR(x), rotated)
                return F.struct(start.alias("start"), window_hash.alias("hash"))

            last_start = F.size(hashes) - self.window
            return F.when(
                last_start >= 0,
                F.transform(F.sequence(F.lit(0), last_start), hash_window),
            )

        return let(F.transform(lines, _hash), compute_rolling_hashes)

    def chunks(self, windows: Column) -> Column:
        """Split the lines of consecutive windows into chunks: ``start``, ``stop`` and the first window's ``hash``."""
        num_lines = F.size(windows) + self.window - 1
        offsets = [
            sign * distance for distance in range(1, self.min_lines) for sign in (-1, 1)
        ]

        def is_chunk_end(index: Column) -> Column:
            current, *neighbours = (
                F.get(windows, index + offset)["hash"] for offset in (0, *offsets)
            )
            # A run of identical lines has no strict local minimum, so split it at regular intervals.
            is_min = F.when(
                (index + 1) % self.min_lines == 0, current <= F.least(*neighbours)
            ).otherwise(current < F.least(*neighbours))
            return (
                index.between(self.min_lines - 1, num_lines - self.min_lines - 1)
                & is_min
            )

        def to_chunk(span: Column) -> Column:
            return windows[span["start"]].withField(
                "stop", windows[0]["start"] + span["stop"]
            )

        return F.transform(_split_into_spans(num_lines, is_chunk_end), to_chunk)


def remove_repeated_chunks(
    documents: DataFrame,
    chunking: Chunking = Chunking(),
    count_as: str = "n_removed_lines",
) -> DataFrame:
    """Remove from ``text`` every chunk that occurs earlier in the corpus, and count the removed lines.

    The first occurrence by ``doc_id`` (nulls first) and then line number is kept. Lines are split on line feeds and
    not otherwise modified. Passages with fewer than ``min_lines`` non-blank lines are always kept, as are null, empty
    and single-line texts; a full duplicate of a longer text becomes empty. Blank lines are kept or removed with the
    preceding line, or with the following line at the start of a text. Trailing blank lines are kept if any word
    remains. Duplicate rows are treated as one document and produce identical output. Other columns are preserved,
    except that an existing ``count_as`` column is overwritten.
    """
    candidates_df = _find_candidate_spans(documents, chunking)
    # Both joins read full rows on the same join key, so the second reuses the shuffle from the first.
    keyed_df = documents.select(_document_key(), F.struct("*").alias("document")).hint(
        "merge"
    )
    doc_lines = let(F.col("document"), lambda document: F.split(document["text"], "\n"))

    retained_df = _find_retained_chunks(
        keyed_df.join(candidates_df, "key"),
        F.filter(doc_lines, has_word),
        chunking.min_lines,
    )
    chunks = F.filter("spans", lambda span: ~span["witness"])
    removals_df = candidates_df.join(retained_df, "key", "left").select(
        "key",
        F.array_except(_line_numbers(chunks), _line_numbers(F.col("staying"))).alias(
            "removed"
        ),
    )

    def remove_lines(lines: Column) -> Column:
        def rebuild_document(indices: Column) -> Column:
            text = F.array_join(F.transform(indices, lambda index: lines[index]), "\n")
            num_removed = (F.size(lines) - F.size(indices)).cast("bigint")
            return (
                F.col("document")
                .withField("text", text)
                .withField(count_as, num_removed)
            )

        return let(_remaining_line_indexes(lines, F.col("removed")), rebuild_document)

    unchanged = F.col("document").withField(count_as, F.lit(0).cast("bigint"))
    deduplicated = F.when(
        F.array_size("removed") > 0, let(doc_lines, remove_lines)
    ).otherwise(unchanged)
    return keyed_df.join(removals_df, "key", "left").select(
        F.inline(F.array(deduplicated))
    )


def _remaining_line_indexes(lines: Column, removed: Column) -> Column:
    """Return the indices of the ``lines`` to keep, including blank ones. ``removed`` indexes non-blank lines only."""
    indices = F.sequence(F.lit(0), F.size(lines) - 1)

    def exclude_removed(non_blank: Column) -> Column:
        def include_blanks(index: Column) -> Column:
            start = F.when(index > 0, non_blank[index]).otherwise(0)
            return F.sequence(
                start, F.coalesce(F.get(non_blank, index + 1) - 1, non_blank[index])
            )

        to_drop = F.when(
            F.size(removed) < F.size(non_blank),
            F.flatten(F.transform(removed, include_blanks)),
        ).otherwise(indices)
        return F.array_except(indices, to_drop)

    return let(F.filter(indices, lambda index: has_word(lines[index])), exclude_removed)


def _find_candidate_spans(documents: DataFrame, chunking: Chunking) -> DataFrame:
    """Return, per document ``key``, the line ``spans`` that need a byte comparison. Shuffles hashes only, not text.

    Candidates are the chunks made up of repeated windows. A passage's first occurrence may have different chunk
    boundaries from its copies, so a reference span (``witness``) is also added at the earliest occurrence of each
    chunk's first window.
    """
    windows_df = documents.select(
        _document_key(),
        F.inline(chunking.windows(F.filter(F.split("text", "\n"), has_word))),
    )
    windows_df = materialize(windows_df, "line-windows")
    # A plain count would treat a duplicate row as a second occurrence.
    bounds_df = summarise(
        windows_df,
        ["hash"],
        one="min(xxhash64(key, start))",
        other="max(xxhash64(key, start))",
    )
    repeated_hashes_df = materialize(
        bounds_df.filter("one <> other").select("hash"), "repeated-hashes"
    )
    repeated_windows_df = lookup_join(
        windows_df, repeated_hashes_df, ["hash"], "left_semi"
    )

    doc_windows_df = summarise(
        repeated_windows_df,
        ["key"],
        windows="sort_array(collect_set(struct(start, hash)))",
    )
    runs_df = doc_windows_df.select(
        "key", F.explode(_consecutive_runs(F.col("windows"))).alias("run")
    )
    chunks_df = materialize(
        runs_df.select("key", F.inline(chunking.chunks(F.col("run")))), "chunks"
    )

    first_seen_df = summarise(
        repeated_windows_df, ["hash"], origin="min(struct(key, start))"
    )
    references_df = (
        chunks_df.selectExpr("hash", "stop - start AS lines")
        .distinct()
        .join(first_seen_df, "hash")
    )
    spans_df = chunks_df.selectExpr("key", "start", "stop", "false AS witness").union(
        references_df.selectExpr(
            "origin.key", "origin.start", "origin.start + lines", "true"
        )
    )
    return materialize(
        summarise(
            spans_df, ["key"], spans="collect_list(struct(start, stop, witness))"
        ),
        "suspect-spans",
    )


def _find_retained_chunks(
    candidates_df: DataFrame, doc_lines: Column, min_lines: int
) -> DataFrame:
    """Return, per ``key``, the chunks to keep (``staying``): first occurrences and those shorter than ``min_lines``."""

    def extract_span_lines(lines: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: F.struct(
                span.alias("span"), _slice(lines, span).alias("lines")
            ),
        )

    spans_df = candidates_df.select("key", F.inline(let(doc_lines, extract_span_lines)))
    content = F.array_join("lines", "\n").cast("binary")
    location = F.struct("key", "span")
    short_span_key = F.when(F.size(F.array_compact("lines")) < min_lines, location)
    first_seen_df = (
        spans_df.groupBy(_hash(content), content, short_span_key)
        .agg(F.min(location).alias("first"))
        .select("first.*")
    )
    return summarise(
        first_seen_df.filter("NOT span.witness"), ["key"], staying="collect_list(span)"
    )


def _consecutive_runs(windows: Column) -> Column:
    def is_run_end(index: Column) -> Column:
        return F.get(windows, index + 1)["start"] > windows[index]["start"] + 1

    return F.transform(
        _split_into_spans(F.size(windows), is_run_end),
        lambda span: _slice(windows, span),
    )


def _split_into_spans(size: Column, is_span_end: Callable[[Column], Column]) -> Column:
    """Split the range [0, ``size``) into (``start``, ``stop``) spans after each index where ``is_span_end`` is true."""

    def build_spans(ends: Column) -> Column:
        def to_span(end: Column, index: Column) -> Column:
            return F.struct(
                F.coalesce(F.get(ends, index - 1) + 1, F.lit(0)).alias("start"),
                (end + 1).alias("stop"),
            )

        return F.transform(ends, to_span)

    return let(
        F.filter(
            F.sequence(F.lit(0), size - 1), lambda i: (i == size - 1) | is_span_end(i)
        ),
        build_spans,
    )


def _rotate_left(bits: Column, shift: int) -> Column:
    return F.shiftleft(bits, shift).bitwiseOR(F.shiftrightunsigned(bits, 64 - shift))


def _document_key() -> Column:
    """Return a non-null join key shared only by duplicate rows of the same document."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def _slice(values: Column, span: Column) -> Column:
    """Slice an array, avoiding the full copy made by the built-in ``slice``. Out-of-range indices yield null."""
    return F.transform(
        F.sequence(span["start"], span["stop"] - 1), lambda index: F.get(values, index)
    )


def _hash(content: Column) -> Column:
    return F.xxhash64(content)


def _line_numbers(spans: Column) -> Column:
    indices = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["stop"] - 1))
    )
    return F.coalesce(indices, F.array())
