"""Byte-pair encoding (BPE) and decoding with the vocabulary of a byte-level ``tokenizer.json`` file.

No shuffle is required. Each task splits its texts into *pieces* on whitespace and encodes each distinct piece once.
Merges are applied by ``merge_tree``. Only the file's normalisation and pre-tokenization rules are delegated to the
``tokenizers`` package, because they depend on its built-in Unicode tables.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayrank.llm.arrays import split_text_batches
from stayrank.llm.columns import null_to_empty
from stayrank.llm.merge_tree import GAP, MergeRules

BLOCK_BYTES = 2 * 2**20
CACHE_BYTES = 32 * 2**20

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_UNSUPPORTED_IN_MODEL = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_IN_ADDED_TOKEN = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer data shipped to tasks. Its size is bounded by the size of the tokenizer file."""

    merges: np.ndarray
    # Single-byte token ids indexed by code point, for non-final and word-final positions.
    inner_ids: np.ndarray
    final_ids: np.ndarray
    added_ids: dict[str, int]
    text_rules: str
    # Decoded bytes indexed by token id, and the separator inserted between tokens.
    spellings: pa.Array
    separator: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file, ignoring its truncation, padding and post-processing settings."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        added_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        if (
            model["type"] != "BPE"
            or decoder not in (None, "ByteLevel")
            or any(model.get(option) for option in _UNSUPPORTED_IN_MODEL)
            or any(
                token[option]
                for token in spec["added_tokens"]
                for option in _UNSUPPORTED_IN_ADDED_TOKEN
            )
            or any(re.search(r"\s", content) for content in added_ids)
            or any(
                char not in vocab or char + suffix not in vocab
                for char in _CHAR_TO_BYTE
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

        token_bytes = [None] * (max((vocab | added_ids).values()) + 1)
        for token, token_id in (vocab | added_ids).items():
            is_byte_level = decoder and all(char in _CHAR_TO_BYTE for char in token)
            token_bytes[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_level
                else token.encode()
            )
        chars = [chr(code_point) for code_point in range(ord(max(_CHAR_TO_BYTE)) + 1)]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        rules = {step: spec[step] for step in ("normalizer", "pre_tokenizer")}
        vocabulary = cls(
            merges=np.array(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ],
                np.int32,
            ),
            inner_ids=np.array([vocab.get(char, GAP) for char in chars], np.int32),
            final_ids=np.array(
                [vocab.get(char + suffix, GAP) for char in chars], np.int32
            ),
            added_ids=added_ids,
            text_rules=json.dumps(
                rules | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
            ),
            spellings=pa.array(token_bytes, pa.binary()),
            separator=b"" if decoder else b" ",
        )
        to_words = _Encoder(vocabulary).words_in
        pieces = ["One", "  two,", "\n\n3", " é"]
        words = to_words("".join(pieces))
        if words != [word for piece in pieces for word in to_words(piece)] or set(
            "".join(words)
        ) - set(_CHAR_TO_BYTE):
            raise ValueError(
                f"{path} doesn't split texts into byte-level words at white space."
            )
        return vocabulary

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to strings, skipping unknown ids. Invalid UTF-8 is replaced with U+FFFD."""
        flat_ids = ids.flatten().fill_null(GAP).to_numpy()
        token_bytes = self.spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings)))
        )
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        )
        if token_bytes.null_count:
            offsets = np.append(
                0, np.cumsum(token_bytes.is_valid().to_numpy(zero_copy_only=False))
            )[offsets]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes.drop_null()), self.separator
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``n_tokens`` and ``token_ids``.

    If ``packed`` is set, ids are serialised as little-endian uint32 bytes, matching the training file format.
    If ``decoded`` is set, ids are also decoded into a ``decoded`` column in the same pass.

    Null text is treated as empty and produces no tokens; text is never truncated. Added tokens are emitted only
    where their string appears in the text. Duplicate rows are preserved. Other columns pass through, including
    nulls, unless overwritten by an output column.
    """
    new_fields = (
        f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
        + ", decoded string" * decoded
    )
    new_fields = StructType.fromDDL(new_fields)
    input_df = docs.drop(*new_fields.names).withColumn(
        "text", null_to_empty("text").cast("binary")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary)
        for block in split_text_batches(batches, BLOCK_BYTES):
            ids = encoder.encode(block["text"])
            block = block.drop_columns("text").append_column(
                "n_tokens", pc.list_value_length(ids).cast(pa.int64())
            )
            block = block.append_column("token_ids", _pack_ids(ids) if packed else ids)
            yield (
                block.append_column("decoded", vocabulary.decode(ids))
                if decoded
                else block
            )

    # Rename pass-through columns to their positions, since not every name survives the Arrow round trip.
    renamed_df = input_df.toDF(
        *[name if name == "text" else str(i) for i, name in enumerate(input_df.columns)]
    )
    encoded_df = renamed_df.mapInArrow(
        encode_batches, StructType([*renamed_df.drop("text").schema, *new_fields])
    )
    return encoded_df.toDF(*input_df.drop("text").columns, *new_fields.names)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from the ``token_ids`` array, skipping null and unknown ids."""
    decode_udf = F.arrow_udf(lambda ids: vocabulary.decode(ids), "string")
    return df.withColumn("decoded", decode_udf("token_ids"))


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    offsets = (ids.offsets.to_numpy() - ids.offsets[0].as_py()) * 4
    data = ids.flatten().to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the start of whitespace runs. Return the pieces and each text's offsets into them."""
    lengths = pc.binary_length(texts).to_numpy()
    text_offsets = np.append(0, np.cumsum(lengths))
    content = b"".join(texts.to_numpy(zero_copy_only=False))
    data = np.frombuffer(content, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    splits = np.flatnonzero(is_space[3:] & ~is_space[2:-1]) + 3
    # Skipping a split is always safe, so don't split after characters in ranges that contain non-ASCII whitespace.
    splits = splits[
        (data[splits - 2] != 0xC2)
        & ((data[splits - 3] < 0xE1) | (data[splits - 3] > 0xE3))
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits] = is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, text_offsets)


class _Encoder:
    """Per-task BPE encoder that caches encoded pieces up to ``CACHE_BYTES``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.merges = MergeRules(vocabulary.merges)
        tokenizer = tokenizers.Tokenizer.from_str(vocabulary.text_rules)
        self.normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.split = (
            tokenizer.pre_tokenizer.pre_tokenize_str
            if tokenizer.pre_tokenizer
            else lambda s: [(s, None)]
        )
        longest_first = sorted(vocabulary.added_ids, key=len, reverse=True)
        self.added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.known = pa.array([], pa.large_binary())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def words_in(self, text: str) -> list[str]:
        return [word for word, _ in self.split(self.normalise(text))]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces, text_offsets = _pretokenize(texts)
        # Put cached pieces first so their dictionary indices stay stable.
        dict_array = pa.concat_arrays([self.known, pieces]).dictionary_encode()
        ids = pa.concat_arrays(
            [
                self.known_ids,
                self._encode_pieces(dict_array.dictionary[len(self.known) :]),
            ]
        )
        ids_by_piece = ids.take(dict_array.indices[len(self.known) :])
        if dict_array.dictionary.nbytes + ids.nbytes <= CACHE_BYTES:
            self.known, self.known_ids = dict_array.dictionary, ids
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(text_offsets), ids_by_piece.values
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        words = []
        piece_offsets = [0]
        added_ids_by_index = {}
        for piece in pieces.to_numpy(zero_copy_only=False):
            for part in self.added.split(piece.decode(errors="replace")):
                if part in self.vocabulary.added_ids:
                    # Represent an added token as a one-symbol placeholder word; its id is filled in below.
                    added_ids_by_index[len(words)] = self.vocabulary.added_ids[part]
                    words.append("\0")
                else:
                    words += self.words_in(part)
            piece_offsets.append(len(words))

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_offsets = np.append(0, np.cumsum(lengths))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbols = self.vocabulary.inner_ids[code_points]
        symbols[word_offsets[1:] - 1] = self.vocabulary.final_ids[
            code_points[word_offsets[1:] - 1]
        ]
        symbols[word_offsets[list(added_ids_by_index)]] = list(
            added_ids_by_index.values()
        )
        merged = self.merges.apply(symbols, lengths)
        token_offsets = np.append(0, np.cumsum(merged != GAP))
        return pa.ListArray.from_arrays(
            token_offsets[word_offsets[piece_offsets]], merged[merged != GAP]
        )
