"""Hamming distance self-join of 64-bit fingerprints using the general pigeonhole principle (Qin et al., 2018).

Split the bits into groups and assign each an exclusive *search radius*, so that the radii sum to the maximum
distance plus one. Two fingerprints within that distance then differ, in some group, in fewer bits than its radius.
Any such allocation finds every neighbour, so each fingerprint uses its cheapest one: a radius of zero in groups
where its bit pattern is common, and larger radii where it is rare.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.operators.skew import lookup_join
from stayrank.sources.scratch import materialize

BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 16
# Candidate counts are exact for runs of this many bits; runs within a group are assumed to be independent.
RUN_BITS = 16
TILE_SIZE = 512

_PROBES_PER_BATCH = 2**18


def find_hamming_neighbours(
    fingerprints: DataFrame, max_distance: int, num_groups: int | None = None
) -> DataFrame:
    """For each materialized ``node`` and ``fingerprint`` row, list the lower node ids within ``max_distance`` bits.

    A node's ``neighbours`` may span several rows and contain duplicates. ``num_groups`` affects only the cost; by
    default it is chosen from the row count. Skewed buckets are split into tiles that run in separate tasks.
    """
    plan = Plan.learn(fingerprints, max_distance, num_groups)
    masked_bits = F.array(
        *[
            F.col("fingerprint").bitwiseAND(F.lit(int(_bit_mask(bits))))
            for bits in plan.groups
        ]
    )
    index = fingerprints.select(
        "node", "fingerprint", F.posexplode(masked_bits).alias("bit_group", "bits")
    )
    probes = fingerprints.mapInArrow(
        plan.probes, "node bigint, fingerprint bigint, bit_group int, bits bigint"
    )

    bucket_keys = ["bit_group", "bits"]
    tile_counts = index.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / TILE_SIZE).alias("tiles")
    )
    skewed_buckets = materialize(tile_counts.filter("tiles > 1"), "crowded-buckets")
    num_tiles = F.coalesce("tiles", F.lit(1))
    tiled_index = (
        lookup_join(index, skewed_buckets, bucket_keys, "left")
        .groupBy(
            *bucket_keys, F.pmod(F.xxhash64("fingerprint"), num_tiles).alias("tile")
        )
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
    )
    probes = lookup_join(probes, skewed_buckets, bucket_keys, "left").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    matches_expr = f"filter(members, it -> it.node < node AND bit_count(it.fingerprint ^ fingerprint) <= {max_distance})"
    return probes.join(tiled_index, [*bucket_keys, "tile"]).selectExpr(
        "node", f"{matches_expr}.node AS neighbours"
    )


@dataclass(frozen=True)
class Plan:
    """Search plan: the bit groups and, per bit run, the fraction of fingerprints at each distance from each value."""

    count: int
    max_distance: int
    groups: list[list[int]]
    shares: list[list[np.ndarray]]

    @classmethod
    def learn(
        cls, fingerprints: DataFrame, max_distance: int, num_groups: int | None = None
    ) -> "Plan":
        """Fit a plan from two aggregations over all fingerprints. Their size depends only on the number of bits."""
        count = fingerprints.count()
        cooccurrence = _aggregate_counts(
            fingerprints, _count_bit_pairs, BITS * BITS
        ).reshape(BITS, BITS) / max(count, 1)
        bit_groups = group_correlated_bits(
            cooccurrence, num_groups or _choose_group_count(count, max_distance)
        )
        runs = [run for bits in bit_groups for run in _split_bit_runs(bits)]

        def count_run_values(values: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    np.bincount(_extract_bits(values, run), minlength=2**RUN_BITS)
                    for run in runs
                ]
            )

        histograms = iter(
            _aggregate_counts(
                fingerprints, count_run_values, len(runs) << RUN_BITS
            ).reshape(len(runs), -1)
        )
        shares = [
            [
                _shares_by_distance(
                    next(histograms)[: 2 ** len(run)] / max(count, 1), max_distance
                )
                for run in _split_bit_runs(bits)
            ]
            for bits in bit_groups
        ]
        return cls(count, max_distance, bit_groups, shares)

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Estimate the candidate count plus the probe cost, indexed by group, radius and fingerprint."""
        max_radius = self.max_distance + 1
        costs = np.zeros((len(self.groups), max_radius + 1, len(values)))
        for group, bits in enumerate(self.groups):
            distance_pmf, *other_pmfs = (
                table[:, _extract_bits(values, run)]
                for run, table in zip(_split_bit_runs(bits), self.shares[group])
            )
            for run_pmf in other_pmfs:
                distance_pmf = np.array(
                    [
                        (distance_pmf[: distance + 1] * run_pmf[distance::-1]).sum(
                            axis=0
                        )
                        for distance in range(max_radius)
                    ]
                )
            probe_counts = np.array(
                [[math.comb(len(bits), distance)] for distance in range(max_radius)]
            )
            costs[group, 1:] = np.cumsum(
                self.count * distance_pmf + PROBE_COST * probe_counts, axis=0
            )
        return costs

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each fingerprint and group, generate every bit pattern within the allocated search radius."""
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for group, (bits, radii) in enumerate(
                zip(self.groups, allocate_search_radii(self.costs(values)))
            ):
                for distance in range(radii.max(initial=0)):
                    flip_masks = np.array(
                        list(map(_bit_mask, combinations(bits, distance)))
                    )
                    rows = np.flatnonzero(radii > distance)
                    for chunk in np.array_split(
                        rows, 1 + len(rows) * len(flip_masks) // _PROBES_PER_BATCH
                    ):
                        probe_keys = (
                            (values[chunk] & _bit_mask(bits))[:, None] ^ flip_masks
                        ).ravel()
                        probe_batch = batch.select(["node", "fingerprint"]).take(
                            np.repeat(chunk, len(flip_masks))
                        )
                        probe_batch = probe_batch.append_column(
                            "bit_group",
                            pa.array(np.full(len(probe_keys), group, np.int32)),
                        )
                        yield probe_batch.append_column("bits", pa.array(probe_keys))


def allocate_search_radii(costs: np.ndarray) -> np.ndarray:
    """Find the cheapest radii (by group and fingerprint) that sum to the maximum radius, by dynamic programming."""
    _, num_radii, num_rows = costs.shape
    min_costs, choices = costs[0], []
    for group_costs in costs[1:]:
        options = [
            group_costs[: total + 1] + min_costs[total::-1]
            for total in range(num_radii)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        choices.append(np.array([option.argmin(axis=0) for option in options]))
    remaining = np.full(num_rows, num_radii - 1)
    radii = []
    for choice in reversed(choices):
        radii.append(choice[remaining, np.arange(num_rows)])
        remaining = remaining - radii[-1]
    return np.array([remaining, *reversed(radii)])


def group_correlated_bits(cooccurrence: np.ndarray, num_groups: int) -> list[list[int]]:
    """Build equal-width groups greedily, always adding the bit most correlated with the current group.

    ``cooccurrence`` is the fraction of fingerprints with both bits of a pair set. Concentrating correlated bits in
    a few groups keeps the others selective, so the radius allocation can avoid the skewed ones.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(means * (1 - means)) + 1e-12
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(correlation, 0)
    unassigned, bit_groups = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, num_groups)):
        bits = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=0).argmax()
            )
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    correlation[np.ix_(bits, unassigned)].sum(axis=0).argmax()
                )
            )
        bit_groups.append(bits)
    return bit_groups


def _choose_group_count(count: int, max_distance: int) -> int:
    """Choose the cheapest group count. Narrow groups need fewer probes but produce large buckets on large inputs."""

    def estimate_cost(num_groups: int) -> float:
        width = BITS // num_groups
        radii = map(len, np.array_split(range(max_distance + 1), num_groups))
        num_probes = sum(
            math.comb(width, distance) for radius in radii for distance in range(radius)
        )
        return PROBE_COST * (num_groups + num_probes) + num_probes * count / 2**width

    return min(range(1, max_distance + 2), key=estimate_cost)


def _aggregate_counts(
    fingerprints: DataFrame,
    count_cells: Callable[[np.ndarray], np.ndarray],
    num_cells: int,
) -> np.ndarray:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_cells(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(num_cells, np.int64),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        count_batches, "cell bigint, count bigint"
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(num_cells, np.int64)
    totals[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return totals


def _count_bit_pairs(values: np.ndarray) -> np.ndarray:
    bits = (values[:, None] >> np.arange(BITS) & 1).astype(np.float64)
    return (bits.T @ bits).astype(np.int64).ravel()


def _shares_by_distance(shares: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the fraction of fingerprints at each exact Hamming distance from each value."""
    table = np.zeros((max_distance + 1, len(shares)), np.float32)
    table[0] = shares
    for bit in range(len(shares).bit_length() - 1):
        table[1:] += table[:-1, np.arange(len(shares)) ^ (1 << bit)]
    return table


def _split_bit_runs(bits: list[int]) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // RUN_BITS))


def _extract_bits(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return ((values[:, None] >> bits & 1) << np.arange(len(bits))).sum(axis=1)


def _bit_mask(bits) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)
