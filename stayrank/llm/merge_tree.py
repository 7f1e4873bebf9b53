"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores the rank of the pair starting at symbol ``i``, with ``i`` packed into its low bits. Each internal
node stores the minimum of its children, so the root identifies the leftmost pair with the lowest rank. Merging that
pair updates three leaves, each in O(log n) time for a word of length n. Merging stops when the root is ``NO_MERGE``.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from stayrank.llm.arrays import ragged_indices

GAP = -1
NO_MERGE = 2**63 - 1

# Words shorter than the threshold are merged in vectorised batches sized to fit the CPU cache.
SHORT_WORD_THRESHOLD = 256
SYMBOLS_PER_BATCH = 2**16

_LOW_BITS = 32


class MergeRules:
    """BPE merge rules as (left id, right id, merged id) triples, in ascending rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]] | np.ndarray):
        left, right, self._merged = np.asarray(rules, np.int64).reshape(-1, 3).T
        self._rank_of = {
            pair: rank for rank, pair in enumerate((left << _LOW_BITS | right).tolist())
        }
        self._pairs = pd.Index(list(self._rank_of), dtype=np.int64)
        self._leaves = np.array(
            [*(rank << _LOW_BITS for rank in self._rank_of.values()), NO_MERGE]
        )

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply the merges to concatenated words of given ``lengths``. A merged pair's right symbol becomes ``GAP``."""
        merged = symbols.copy()
        starts = np.cumsum(lengths) - lengths
        # The leaf count is a power of two, with at least one padding leaf after the end of the word.
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            bucket = np.flatnonzero(widths == width)
            batch_size = max(SYMBOLS_PER_BATCH // width, 1)
            for batch in (
                bucket[offset : offset + batch_size]
                for offset in range(0, len(bucket), batch_size)
            ):
                row, pos = ragged_indices(lengths[batch])
                padded = np.full((len(batch), width), GAP, np.int64)
                padded[row, pos] = symbols[starts[batch][row] + pos]
                trees = self._build_trees(padded)
                if width <= SHORT_WORD_THRESHOLD:
                    self._merge_in_step(padded, trees)
                else:
                    padded = np.array(
                        list(map(self._merge_alone, padded.tolist(), trees.tolist()))
                    )
                merged[starts[batch][row] + pos] = padded[row, pos]
        return merged

    def _leaf(self, left: np.ndarray, right: np.ndarray, pos: np.ndarray) -> np.ndarray:
        pairs = left << _LOW_BITS | right
        return (
            self._leaves[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)
            | pos
        )

    def _build_trees(self, symbols: np.ndarray) -> np.ndarray:
        """Build one segment tree per row. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``."""
        level = width = symbols.shape[1]
        trees = np.zeros((len(symbols), 2 * width), np.int64)
        trees[:, width:] = self._leaf(
            symbols, np.roll(symbols, -1, axis=1), np.arange(width)
        )
        while level := level // 2:
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return trees

    def _merge_in_step(self, symbols: np.ndarray, trees: np.ndarray) -> None:
        """Merge a batch of words in place, applying each word's lowest-ranked merge per iteration until none remain."""
        num_words, width = symbols.shape
        prev_pos, next_pos = (
            np.tile(np.roll(np.arange(width), shift), (num_words, 1))
            for shift in (1, -1)
        )
        rows = np.arange(num_words)
        nodes = trees.reshape(-1)
        while len(rows := rows[trees[rows, 1] != NO_MERGE]):
            rank, pos = np.divmod(trees[rows, 1], 1 << _LOW_BITS)
            left = prev_pos[rows, pos]
            removed_pos = next_pos[rows, pos]
            right = next_pos[rows, removed_pos]
            symbol = self._merged[rank]
            symbols[rows, pos], symbols[rows, removed_pos] = symbol, GAP
            next_pos[rows, pos], prev_pos[rows, right] = right, pos

            base = rows * 2 * width
            changed = np.stack([left, pos, removed_pos]) + width
            nodes[base + changed[0]] = self._leaf(symbols[rows, left], symbol, left)
            nodes[base + changed[1]] = self._leaf(symbol, symbols[rows, right], pos)
            nodes[base + changed[2]] = NO_MERGE
            for _ in range(width.bit_length() - 1):
                changed >>= 1
                child = base + 2 * changed
                nodes[base + changed] = np.minimum(nodes[child], nodes[child + 1])

    def _merge_alone(self, symbols: list[int], tree: list[int]) -> list[int]:
        """Merge one long word in pure Python, avoiding the overhead of single-element array operations."""
        width = len(symbols)
        prev_pos = [width - 1, *range(width - 1)]
        next_pos = [*range(1, width), 0]
        while tree[1] != NO_MERGE:
            rank, pos = divmod(tree[1], 1 << _LOW_BITS)
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = int(self._merged[rank]), GAP
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for changed in (prev_pos[pos], pos, removed_pos):
                rank = self._rank_of.get(
                    symbols[changed] << _LOW_BITS | symbols[next_pos[changed]]
                )
                node = changed + width
                tree[node] = NO_MERGE if rank is None else rank << _LOW_BITS | changed
                while (node := node >> 1) and tree[node] != (
                    child_min := min(tree[2 * node], tree[2 * node + 1])
                ):
                    tree[node] = child_min
        return symbols
