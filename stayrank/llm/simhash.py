"""Near-duplicate detection with SimHash (Charikar, 2002): texts that share most shingles differ in few bits."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stayrank.llm.columns import null_to_empty, unique_column_name
from stayrank.llm.components import connected_components, build_spanning_edges
from stayrank.llm.pigeonhole import find_hamming_neighbours
from stayrank.operators.skew import lookup_join
from stayrank.sources.scratch import materialize

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_BYTE_OFFSETS = 256 * np.arange(8)


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of ``shingle_words`` words. Fingerprints within ``max_distance`` bits are a match."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint: each bit is set if it is set in over half of the shingles' XXH64 hashes.

        A-Z is lower-cased first, and repeated shingles count each time. A text shorter than ``shingle_words`` is a
        single shingle; a null text or one without words gives 0.
        """
        fingerprint_udf = F.arrow_udf(
            lambda texts: pa.array(map(self._of_text, texts.to_pylist()), pa.int64()),
            "bigint",
        )
        return fingerprint_udf(null_to_empty(text).cast("binary"))

    def _of_text(self, text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8")
        byte_counts = np.bincount(
            (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(),
            minlength=8 * 256,
        )
        bit_counts = byte_counts.reshape(8, 256) @ _BITS_OF_BYTE
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
            "little",
            signed=True,
        )


def assign_simhash_groups(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    No matching pair is missed. Fingerprints are deduplicated before the search. Null and empty texts have
    fingerprint 0 and so form one group. Duplicate rows are preserved, and other columns are ignored. A row with a
    null ``doc_id`` is excluded from matching and has a null component.
    """
    return _assign_components(documents, simhash).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each group, with all its columns. Rows with a null id are kept."""
    hash_column = unique_column_name(documents, "text_hash")
    row_number_column = unique_column_name(documents, "copy")
    canonical_rows = _assign_components(documents, simhash).filter(
        "doc_id = component_id"
    )
    canonical_keys = canonical_rows.groupBy("doc_id").agg(
        F.min("text_hash").alias(hash_column)
    )
    # The window deduplicates rows both before and after its shuffle, and the join reuses its partitioning.
    hashed = documents.filter("doc_id IS NOT NULL").withColumn(
        hash_column, F.xxhash64("text")
    )
    numbered = hashed.withColumn(
        row_number_column,
        F.row_number().over(
            Window.partitionBy(*canonical_keys.columns).orderBy("doc_id")
        ),
    )
    deduplicated = (
        numbered.filter(F.col(row_number_column) == 1)
        .join(canonical_keys, canonical_keys.columns, "left_semi")
        .to(documents.schema)
    )
    return deduplicated.union(documents.filter("doc_id IS NULL"))


def _assign_components(documents: DataFrame, simhash: SimHash) -> DataFrame:
    fingerprints = documents.select(
        "doc_id", F.xxhash64("text"), simhash.fingerprint("text")
    )
    fingerprints = materialize(
        fingerprints.toDF("doc_id", "text_hash", "fingerprint"), "fingerprints"
    )
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").cast("bigint").alias("node")
    )
    nodes = materialize(nodes.filter("node IS NOT NULL"), "distinct-fingerprints")
    components = connected_components(
        build_spanning_edges(find_hamming_neighbours(nodes, simhash.max_distance))
    )
    labels = nodes.join(components, "node", "left").selectExpr(
        "fingerprint", "coalesce(component_id, node) AS least"
    )
    labelled = lookup_join(fingerprints, labels, ["fingerprint"], "left")
    return labelled.selectExpr(
        "doc_id",
        "text_hash",
        "fingerprint",
        "IF(doc_id IS NULL, NULL, least) AS component_id",
    )
