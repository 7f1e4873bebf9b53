"""Near-duplicate embedding detection using sorted random projections (Charikar, 2002; Ravichandran et al., 2005).

Each pass sorts the vectors of each label by a random-hyperplane LSH signature, so that similar vectors tend to be
adjacent, and compares each vector with a window of the following rows. The verified pairs from all passes form
connected components. A window covers only part of a large component, so links are then counted exactly per component.

The passes sort compact bit sketches instead of full vectors. A vector is joined back for verification only if its
window contains a similar sketch it is not yet connected to, so most vectors are not shuffled by any of the passes.

The number of passes assumes that two vectors are compared whenever they share a signature prefix (a bucket). In a
dense cluster, a bucket can exceed the window size. These oversized buckets get a tiled all-pairs comparison, also
prefiltered by sketch.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stayrank.functions.randomness import SEED
from stayrank.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from stayrank.operators.frames import summarise
from stayrank.operators.ordering import with_dense_ids
from stayrank.operators.skew import lookup_join, repartition_evenly
from stayrank.sources.scratch import materialize

SIGNATURE_BITS = 48
SKETCH_BITS = 256
# These passes run first to connect the large components, so later passes can skip pairs within them.
INITIAL_PASSES = 3

# Extra prefix bits to allow for real embeddings being less uniformly distributed than random vectors.
_SPARE_BITS = 2
_PASS_ORDER = ["pass", "dimension", "label", "signature", "node"]
_BUCKET_KEY = ["pass", "dimension", "label", "prefix"]
_L2_NORM_SQL = "sqrt(aggregate({}, 0d, (total, x) -> total + double(x) * x))"


@dataclass(frozen=True)
class ProjectionSearch:
    """Configuration for the random projection search.

    ``miss_rate`` is the approximate false negative rate for pairs exactly at ``min_cosine``; more similar pairs are
    missed far less often. A task holds ``block_size`` vectors of a pass at a time, or twice as many when comparing
    a bucket or a component.
    """

    min_cosine: float = 0.93
    window: int = 64
    miss_rate: float = 0.001
    block_size: int = 2048
    seed: int = SEED

    def __post_init__(self):
        if not (
            0 < self.min_cosine < 1
            and 0 < self.miss_rate < 1
            and 0 < self.window <= self.block_size
        ):
            raise ValueError(
                "Needs a cosine and a miss rate between 0 and 1, and a window that fits into a block."
            )

    def passes(self, num_vectors: int) -> int:
        """Return the number of passes needed to achieve ``miss_rate``.

        Assumes two vectors are compared if they share a prefix long enough to narrow ``num_vectors`` to one window.
        """
        if num_vectors <= self.window:
            return 1
        collision_prob = self._same_bit ** (
            math.log2(num_vectors / self.window) + _SPARE_BITS
        )
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))

    def prefix_bits(self, num_vectors: int) -> int:
        """Return the bucket prefix length. All pairs in a bucket must be compared to achieve ``miss_rate``."""
        return (
            int(math.log2(num_vectors / self.window)) + _SPARE_BITS
            if num_vectors > self.window
            else 0
        )

    @property
    def max_sketch_distance(self) -> int:
        """Hamming distance cutoff, exceeded by a pair at the threshold with probability at most ``miss_rate / 100``."""
        p, n = self._same_bit, SKETCH_BITS
        pmf = (math.comb(n, k) * (1 - p) ** k * p ** (n - k) for k in range(n + 1))
        return bisect_left(list(accumulate(pmf)), 1 - self.miss_rate / 100)

    @property
    def _same_bit(self) -> float:
        """Probability that a pair at the threshold falls on the same side of a random hyperplane."""
        return 1 - math.acos(self.min_cosine) / math.pi


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: ProjectionSearch = ProjectionSearch()
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``search.min_cosine``.

    Returns one row per ``vec_id`` with ``n_links`` (number of other vectors linked directly), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether it has that id). Similarity is computed in double
    precision, and pairs below the threshold are never linked.

    A vector has no links if its label or id is null, or if it is null, empty, all zeros or has a null or non-finite
    element. Vectors of different dimensions aren't compared. Rows are deduplicated by id, keeping the greatest label
    and vector; the null id has a null component and is kept. Other columns are ignored.
    """
    rows = summarise(
        embeddings, ["vec_id"], row="max(struct(label, embedding AS vector))"
    ).select("vec_id", "row.*")
    is_valid = (
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x <> 0) "
        "AND forall(vector, x -> abs(x) < double('inf'))"
    )
    # Deduplicate identical vectors into one node so they are searched once. Two hashes form the join key to that node.
    digest = (
        "struct(xxhash64(1, label, vector) AS one, xxhash64(2, label, vector) AS other)"
    )
    rows = materialize(
        rows.selectExpr("*", f"IF({is_valid}, {digest}, NULL) AS digest"), "vectors"
    )
    distinct_vectors = summarise(
        rows.filter("digest IS NOT NULL"),
        ["digest", "label", "vector"],
        node="bigint(min(vec_id))",
        copies="count(*)",
    )
    nodes = materialize(
        distinct_vectors.withColumn("dimension", F.size("vector")), "distinct-vectors"
    )

    components = _find_components(nodes, search)
    members = components.union(
        components.selectExpr("component_id AS node", "component_id").distinct()
    )
    neighbor_counts = _count_close_vectors(
        nodes.select("node", "copies", "vector").join(members, "node"), search
    )
    assignments = nodes.join(neighbor_counts, "node", "left").selectExpr(
        "digest",
        "coalesce(close_vectors, copies) - 1 AS n_links",
        "coalesce(component_id, node) AS component_id",
    )
    return lookup_join(
        rows.select("vec_id", "digest"), assignments, ["digest"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_components(nodes: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Compute connected components from the verified edges of all passes, omitting each component's minimum node."""
    max_vectors = (
        nodes.groupBy("label", "dimension").count().agg(F.max("count")).first()[0] or 0
    )
    passes = range(search.passes(max_vectors))
    prefix_bits = search.prefix_bits(max_vectors)
    initial_passes = passes[:INITIAL_PASSES]
    later_passes = passes[INITIAL_PASSES:]
    positions = _find_candidate_positions(
        nodes.withColumn("group", F.col("node")), initial_passes, prefix_bits, search
    )
    edges = _find_window_edges(positions.filter("suspect"), nodes, search)
    initial_components = materialize(connected_components(edges), "opening-components")
    if max_vectors <= search.window:
        return initial_components

    def with_group(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, initial_components, ["node"], "left", even_keys=True)
        return joined.withColumn("group", F.coalesce("component_id", "node")).drop(
            "component_id"
        )

    edges = initial_components
    if later_passes:
        later_positions = _find_candidate_positions(
            with_group(nodes), later_passes, prefix_bits, search
        )
        edges = _find_window_edges(
            later_positions.filter("suspect"), nodes, search
        ).union(initial_components)
        positions = positions.union(later_positions)
    return connected_components(
        _find_bucket_edges(with_group(positions), nodes, search).union(edges)
    )


def _sketch_words(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert sketches to a matrix of 64-bit words with one column per sketch."""
    packed = np.frombuffer(b"".join(sketches.to_numpy(zero_copy_only=False)), np.uint64)
    return packed.reshape(-1, SKETCH_BITS // 64).T.copy()


def _find_candidate_positions(
    nodes: DataFrame, passes: range, prefix_bits: int, search: ProjectionSearch
) -> DataFrame:
    """Return the rows of each sorted pass that are flagged ``suspect`` or may belong to an oversized bucket.

    A row is flagged if its window contains a similar sketch from another ``group``.
    """
    max_distance = search.max_sketch_distance

    def project_to_bits(unit_vecs: np.ndarray, bits: int, pass_id: int) -> np.ndarray:
        return (
            unit_vecs
            @ np.random.default_rng([search.seed, bits, pass_id]).normal(
                size=(unit_vecs.shape[1], bits)
            )
            > 0
        )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in batch["dimension"].unique().to_pylist():
                dim_batch = batch.filter(pc.equal(batch["dimension"], dimension))
                unit_vecs = _normalize_rows(dim_batch["vector"])
                sketches = pa.array(
                    map(
                        bytes,
                        np.packbits(project_to_bits(unit_vecs, SKETCH_BITS, 0), axis=1),
                    ),
                    pa.binary(),
                )
                with_sketch = dim_batch.drop_columns("vector").append_column(
                    "sketch", sketches
                )
                for pass_id in passes:
                    signatures = project_to_bits(unit_vecs, SIGNATURE_BITS, pass_id) @ (
                        1 << np.arange(SIGNATURE_BITS)
                    )
                    with_signature = with_sketch.append_column(
                        "signature", pa.array(signatures)
                    )
                    yield with_signature.append_column(
                        "pass", pa.repeat(pass_id, len(with_signature))
                    )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _sketch_words(batch["sketch"])
            groups = batch["group"].to_numpy()
            # Windows at either end cross the batch boundary, so those rows can't be ruled out here.
            is_candidate = np.ones(len(batch), bool)
            is_candidate[search.window : -search.window] = False
            for offset in range(1, min(search.window + 1, len(batch))):
                distances = np.bitwise_count(
                    words[:, :-offset] ^ words[:, offset:]
                ).sum(axis=0, dtype=np.uint16)
                is_similar = (distances <= max_distance) & (
                    groups[:-offset] != groups[offset:]
                )
                is_candidate[:-offset] |= is_similar
                is_candidate[offset:] |= is_similar
            # An oversized bucket's fragment too short to detect here lies at a batch boundary, so is already flagged.
            prefixes = batch["signature"].to_numpy() >> (SIGNATURE_BITS - prefix_bits)
            run_ids = np.cumsum(np.diff(prefixes, prepend=-1) != 0)
            is_oversized = np.bincount(run_ids)[run_ids] > search.window
            with_prefix = batch.select([*_PASS_ORDER, "sketch"]).append_column(
                "prefix", pa.array(prefixes)
            )
            yield with_prefix.append_column("suspect", pa.array(is_candidate)).filter(
                is_candidate | is_oversized
            )

    vectors = nodes.select("node", "group", "label", "dimension", "vector")
    schema = (
        vectors.drop("vector")
        .schema.add("sketch", "binary")
        .add("signature", "long")
        .add("pass", "long")
    )
    sorted_df = vectors.mapInArrow(compute_signatures, schema).orderBy(*_PASS_ORDER)
    candidate_schema = (
        sorted_df.select(*_PASS_ORDER, "sketch")
        .schema.add("prefix", "long")
        .add("suspect", "boolean")
    )
    return materialize(
        sorted_df.mapInArrow(filter_candidates, candidate_schema), "open-places"
    )


def _find_window_edges(
    candidates: DataFrame, nodes: DataFrame, search: ProjectionSearch
) -> DataFrame:
    """Verify candidates by exact cosine similarity, in sorted blocks that overlap by one window.

    Dropping non-candidate rows only moves the candidates closer together, so no pair falls outside its window.
    """

    def verify_pairs(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        ids = block["node"].to_numpy()
        unit_vecs = _normalize_rows(block["vector"])
        labels = block["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        is_match = np.zeros((search.window + 1, len(ids)), bool)
        for offset in range(1, min(search.window + 1, len(ids))):
            cosines = np.einsum("ij,ij->i", unit_vecs[:-offset], unit_vecs[offset:])
            is_match[offset, :-offset] = (cosines >= search.min_cosine) & (
                labels[:-offset] == labels[offset:]
            )
        offsets, positions = np.nonzero(is_match)
        return build_star_edges(ids[positions], ids[positions + offsets])

    indexed = with_dense_ids(
        candidates.select(*_PASS_ORDER), _PASS_ORDER, "position", start=0
    )
    block_ids = f"sequence(position DIV {search.block_size}, (position + {search.window}) DIV {search.block_size})"
    block_rows = indexed.selectExpr(
        "node", "position", f"explode({block_ids}) AS block"
    )
    block_rows = block_rows.join(
        nodes.select("node", "label", "dimension", "vector"), "node"
    )
    return block_rows.groupBy("dimension", "block").applyInArrow(
        verify_pairs, EDGE_SCHEMA
    )


def _find_bucket_edges(
    positions: DataFrame, nodes: DataFrame, search: ProjectionSearch
) -> DataFrame:
    """Find edges between groups in each oversized bucket, regardless of their distance in the sort order."""
    max_distance = search.max_sketch_distance
    member_cols = [*_BUCKET_KEY, "node", "group"]

    def filter_candidates(tile_pair: pa.Table) -> pa.Table:
        left, right, is_cross_group = _cross_group_pairs(tile_pair)
        distances = np.zeros(is_cross_group.shape, np.uint16)
        for word in _sketch_words(tile_pair["sketch"]):
            distances += np.bitwise_count(word[left, None] ^ word[right])
        is_similar = (distances <= max_distance) & is_cross_group
        return tile_pair.select(member_cols).take(
            np.union1d(left[is_similar.any(axis=1)], right[is_similar.any(axis=0)])
        )

    def verify_pairs(tile_pair: pa.Table) -> pa.Table:
        left, right, is_cross_group = _cross_group_pairs(tile_pair)
        groups = tile_pair["group"].to_numpy()
        unit_vecs = _normalize_rows(tile_pair["vector"])
        rows, columns = np.nonzero(
            (unit_vecs[left] @ unit_vecs[right].T >= search.min_cosine) & is_cross_group
        )
        return build_star_edges(groups[left[rows]], groups[right[columns]])

    sketches = materialize(positions.select(*member_cols, "sketch"), "crowds")
    candidates = _tile_buckets(sketches, search.window, search).applyInArrow(
        filter_candidates, sketches.select(*member_cols).schema
    )
    vectors = materialize(
        candidates.distinct().join(nodes.select("node", "vector"), "node"),
        "crowd-suspects",
    )
    return _tile_buckets(vectors, 1, search).applyInArrow(verify_pairs, EDGE_SCHEMA)


def _tile_buckets(
    members: DataFrame, size_threshold: int, search: ProjectionSearch
) -> GroupedData:
    """Split buckets larger than ``size_threshold`` into tiles and group rows by (``low_tile``, ``high_tile``) pair.

    A bucket's largest group gets dedicated tiles that aren't paired with each other, so the cost of a dense group
    is linear in its size.
    """
    group_sizes = summarise(members, [*_BUCKET_KEY, "group"], size="count(*)")
    bucket_sizes = summarise(
        group_sizes,
        _BUCKET_KEY,
        length="sum(size)",
        largest="max(struct(size, `group`))",
    )
    large_buckets = bucket_sizes.filter(
        f"length > greatest({size_threshold}, largest.size)"
    ).selectExpr(
        *_BUCKET_KEY,
        "largest.`group` AS largest_group",
        f"ceil(largest.size / {search.block_size}) AS own_tiles",
        f"ceil((length - largest.size) / {search.block_size}) AS mixed_tiles",
    )
    in_largest = "`group` = largest_group"
    node_hash = "xxhash64(node)"
    tiled = lookup_join(members, large_buckets, _BUCKET_KEY).selectExpr(
        "*",
        f"IF({in_largest}, mixed_tiles + pmod({node_hash}, own_tiles), pmod({node_hash}, mixed_tiles)) AS tile",
        f"explode(sequence(0, mixed_tiles + IF({in_largest}, 0, own_tiles) - 1)) AS other",
    )
    pair_cols = F.least("tile", "other").alias("low_tile"), F.greatest(
        "tile", "other"
    ).alias("high_tile")
    pair_key = [*_BUCKET_KEY, "low_tile", "high_tile"]
    return repartition_evenly(
        tiled.select(*members.columns, "tile", *pair_cols), *pair_key
    ).groupBy(*pair_key)


def _cross_group_pairs(
    tile_pair: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of the low and high tiles, and a mask of the pairs that are in different groups."""
    tiles = tile_pair["tile"].to_numpy()
    groups = tile_pair["group"].to_numpy()
    left, right = (
        np.flatnonzero(tiles == tile_pair[column][0].as_py())
        for column in ("low_tile", "high_tile")
    )
    return left, right, groups[left, None] != groups[right]


def _count_close_vectors(members: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Count each node's neighbors within its component as ``close_vectors``, including its own copies.

    A component's *core* vectors lie within half the threshold angle of its centroid, so they all match each other
    and only need counting. The remaining *fringe* vectors are compared with the whole component tile by tile.
    """
    members = _with_core_flag(materialize(members, "members"), search.min_cosine)
    sizes = summarise(
        members,
        ["component_id"],
        core_vectors="sum(IF(core, copies, 0))",
        core_tiles=f"ceil(count_if(core) / {search.block_size})",
        fringe_tiles=f"ceil(count_if(NOT core) / {search.block_size})",
    )
    tile_id = "IF(core, fringe_tiles + pmod(xxhash64(node), core_tiles), pmod(xxhash64(node), fringe_tiles))"
    tiled = materialize(
        lookup_join(members, sizes, ["component_id"]).selectExpr(
            "*", f"{tile_id} AS tile"
        ),
        "tiles",
    )

    def count_neighbors(tile_pair: pa.Table) -> pa.Table:
        is_query = tile_pair["asks"].to_numpy()
        is_core = tile_pair["core"].to_numpy()
        ids = tile_pair["node"].to_numpy()
        copies = tile_pair["copies"].to_numpy()
        unit_vecs = _normalize_rows(tile_pair["vector"])
        is_match = (
            unit_vecs[is_query] @ unit_vecs[~is_query].T >= search.min_cosine
        ) | (ids[is_query, None] == ids[~is_query])
        counts = np.zeros(len(ids), np.int64)
        counts[is_query], counts[~is_query] = (
            is_match @ copies[~is_query],
            copies[is_query] @ is_match * is_core[~is_query],
        )
        return tile_pair.select(["node", "component_id"]).append_column(
            "found", pa.array(counts)
        )

    member_cols = ["component_id", "node", "copies", "vector", "core"]
    queries = tiled.filter("NOT core").selectExpr(
        *member_cols,
        "true AS asks",
        "tile AS fringe",
        "explode(sequence(0, fringe_tiles + core_tiles - 1)) AS other",
    )
    targets = tiled.filter("fringe_tiles > 0").selectExpr(
        *member_cols,
        "false AS asks",
        "explode(sequence(0, fringe_tiles - 1)) AS fringe",
        "tile AS other",
    )
    pair_key = ["component_id", "fringe", "other"]
    tile_pairs = repartition_evenly(queries.unionByName(targets), *pair_key).groupBy(
        *pair_key
    )
    pairwise_counts = tile_pairs.applyInArrow(
        count_neighbors, "node bigint, component_id bigint, found bigint"
    )
    core_counts = tiled.filter("core").selectExpr(
        "node", "component_id", "core_vectors AS found"
    )
    return summarise(
        pairwise_counts.unionByName(core_counts),
        ["node"],
        component_id="min(component_id)",
        close_vectors="sum(found)",
    )


def _with_core_flag(members: DataFrame, min_cosine: float) -> DataFrame:
    members = members.selectExpr("*", f"{_L2_NORM_SQL.format('vector')} AS length")
    elements = members.selectExpr(
        "component_id", "length", "posexplode(vector) AS (axis, x)"
    )
    axis_sums = summarise(
        elements, ["component_id", "axis"], x="sum(try_divide(x, length))"
    )
    centroids = summarise(
        axis_sums,
        ["component_id"],
        centre="sort_array(collect_list(struct(axis, x))).x",
    )
    dot = "aggregate(zip_with(vector, centre, (x, y) -> x * y), 0d, (total, x) -> total + x)"
    cosine = f"try_divide({dot}, length * {_L2_NORM_SQL.format('centre')})"
    # The epsilon stops rounding errors from marking a vector as core; treating any vector as fringe is always safe.
    threshold = math.cos(math.acos(min_cosine) / 2) + 1e-9
    flagged = lookup_join(members, centroids, ["component_id"]).selectExpr(
        "component_id",
        "node",
        "copies",
        "vector",
        f"coalesce({cosine} BETWEEN {threshold}d AND 1.5, false) AS core",
    )
    return materialize(flagged, "cores")
