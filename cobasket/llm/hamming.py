"""Hamming distance self-join on 64-bit values, using the general pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of at least -1, such that the
thresholds sum to ``distance - m + 1``. Any two values within the distance are then within the
threshold on at least one partition (Qin et al., 2018). Thresholds are allocated per value: a
partition where its key has many collisions is skipped (threshold -1) in exchange for a larger
search radius in another. Correlated bits are grouped together, so a value with a hot key in one
partition rarely has hot keys in the others.

A value with hot keys in every partition falls back to exact lookups of its possible neighbours.
This bounds the work per value regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, pmod, posexplode

from cobasket.llm.batches import configure_workers
from cobasket.validation import require_one_of

_NUM_BITS = 64
_ALL_BITS_MASK = -1

# Approximate cost of shuffling one probe row, measured in candidate comparisons in the join.
PROBE_COST = 32

# Thresholds that need more probes than this in one partition are not worth estimating.
_MAX_PROBES = 600

# Histogram buckets per partition: a prime, independent of the number of values.
_NUM_BUCKETS = 65521


@dataclass(frozen=True)
class ProbePlan:
    """Partition bit ``masks`` and a histogram of their keys, bucketed by ``key % _NUM_BUCKETS``."""

    distance: int
    probe_cost: float
    masks: list[int]
    histogram: np.ndarray

    def probes(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield batches of ``(part, key, value)`` rows, one row per lookup key of each value."""
        thresholds, cost = allocate_thresholds(self._costs(values), self.distance)
        # The exact-lookup fallback probes only smaller neighbours, which halves its cost.
        use_fallback = (
            cost > self.probe_cost * _hamming_ball_size(_NUM_BITS, self.distance) / 2
        )
        thresholds[:, use_fallback] = -1
        thresholds = np.vstack([thresholds, np.where(use_fallback, self.distance, -1)])
        for part, mask in enumerate([*self.masks, _ALL_BITS_MASK]):
            for radius in np.unique(thresholds[part][thresholds[part] >= 0]).tolist():
                flips = np.concatenate(
                    [
                        _bit_flip_masks(mask, num_flips)
                        for num_flips in range(radius + 1)
                    ]
                )
                selected = values[thresholds[part] == radius]
                for chunk in np.array_split(
                    selected, 1 + len(selected) * len(flips) // 2**19
                ):
                    keys = (chunk[:, None] & mask ^ flips).ravel()
                    query_values = chunk.repeat(len(flips))
                    if mask == _ALL_BITS_MASK:
                        keys, query_values = (
                            keys[keys < query_values],
                            query_values[keys < query_values],
                        )
                    part_ids = np.full(len(keys), part, np.int32)
                    yield pa.record_batch(
                        {"part": part_ids, "key": keys, "value": query_values}
                    )

    def _costs(self, values: np.ndarray) -> np.ndarray:
        """Return estimated search costs, indexed by ``[partition, threshold + 1, value]``."""
        costs = np.full((len(self.masks), self.distance + 2, len(values)), np.inf)
        costs[:, 0] = 0
        for part, (mask, bucket_counts) in enumerate(
            zip(self.masks, self.histogram, strict=True)
        ):
            width, keys = len(_bit_flip_masks(mask, 1)), values & mask
            # Attribute any bucket count above the mean to the probed key.
            per_probe = (
                np.maximum(bucket_counts - bucket_counts.mean(), 0)
                + bucket_counts.sum() / 2.0**width
            )
            per_probe += self.probe_cost
            for radius in range(self.distance + 1):
                if _hamming_ball_size(width, radius) <= _MAX_PROBES:
                    marginal_cost = sum(
                        per_probe[(keys ^ flip) % _NUM_BUCKETS]
                        for flip in _bit_flip_masks(mask, radius)
                    )
                    costs[part, radius + 1] = costs[part, radius] + marginal_cost
        return costs


def find_hamming_pairs(
    values: DataFrame, distance: int, probe_cost: float = PROBE_COST
) -> DataFrame:
    """Return distinct ``(value, other)`` pairs within ``distance`` bits, with ``other < value``.

    ``values`` must be a materialized table of distinct, non-null longs in the ``value`` column.
    ``probe_cost`` tunes the search plan and does not affect the result.
    """
    require_one_of(range(16), distance=distance)
    configure_workers(values.sparkSession)
    num_values = values.count()
    num_parts = choose_partition_count(num_values, distance, probe_cost)
    masks = group_correlated_bits(
        _count_bit_cooccurrences(values), num_values, num_parts
    )
    keys = array(*(col("value").bitwiseAND(mask) for mask in [*masks, _ALL_BITS_MASK]))
    index_df = values.select(
        posexplode(keys).alias("part", "key"), col("value").alias("other")
    )

    bucket_counts = (
        index_df.filter(col("part") < num_parts)
        .groupBy("part", pmod("key", lit(_NUM_BUCKETS)))
        .count()
    )
    part, bucket, count = (
        column.to_numpy() for column in bucket_counts.toArrow().columns
    )
    histogram = np.zeros((num_parts, _NUM_BUCKETS))
    histogram[part, bucket] = count
    sc = values.sparkSession.sparkContext
    plan = sc.broadcast(ProbePlan(distance, probe_cost, masks, histogram))

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from plan.value.probes(batch["value"].to_numpy())

    return (
        values.select("value")
        .mapInArrow(generate_probes, "part int, key long, value long")
        .join(index_df, ["part", "key"])
        .filter(f"other < value AND bit_count(value ^ other) <= {distance}")
        .select("value", "other")
        .distinct()
    )


def choose_partition_count(
    num_values: int, distance: int, probe_cost: float = PROBE_COST
) -> int:
    """Return the lowest-cost number of bit partitions, assuming uniformly distributed values.

    Larger inputs get fewer, wider partitions.
    """

    def estimate_cost(num_parts: int) -> float:
        width = _NUM_BITS // num_parts
        radii = [
            len(allocation) - 1
            for allocation in np.array_split(range(distance + 1), num_parts)
        ]
        probe_counts = [_hamming_ball_size(width, radius) for radius in radii]
        return (
            sum(probe_counts) * (probe_cost + num_values / 2**width)
            if probe_counts[0] <= _MAX_PROBES
            else np.inf
        )

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrences: np.ndarray, num_values: int, num_parts: int
) -> list[int]:
    """Build masks of near-equal width by greedily adding the bit most correlated with each group.

    ``cooccurrences[i, j]`` is the number of values, out of ``num_values``, with both bits set.
    """
    frequencies = cooccurrences / max(num_values, 1)
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlation = np.abs(covariance / np.outer(stddev, stddev))
    np.fill_diagonal(correlation, 0)

    unassigned, masks = list(range(_NUM_BITS)), []
    for width in map(len, np.array_split(range(_NUM_BITS), num_parts)):
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        masks.append(int(np.bitwise_or.reduce(np.int64(1) << np.array(group))))
    return masks


def allocate_thresholds(
    costs: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each value's optimal per-partition thresholds and their cost by dynamic programming.

    ``costs[part, threshold + 1, value]`` is the cost of a threshold. The sum of ``threshold + 1``
    over all partitions must equal ``distance + 1``.
    """
    num_parts, num_options, num_values = costs.shape
    min_costs = np.full((num_options, num_values), np.inf)
    choices = []
    min_costs[0] = 0
    for part in range(num_parts):
        candidate_costs = np.full((num_options, num_options, num_values), np.inf)
        for allocated in range(num_options):
            candidate_costs[allocated, allocated:] = (
                costs[part, allocated] + min_costs[: num_options - allocated]
            )
        min_costs = candidate_costs.min(axis=0)
        choices.append(candidate_costs.argmin(axis=0))

    thresholds = np.empty((num_parts, num_values), np.int64)
    remaining = np.full(num_values, distance + 1)
    for part in reversed(range(num_parts)):
        allocated = choices[part][remaining, np.arange(num_values)]
        thresholds[part], remaining = allocated - 1, remaining - allocated
    return thresholds, min_costs[distance + 1]


def _count_bit_cooccurrences(values: DataFrame) -> np.ndarray:
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_NUM_BITS, _NUM_BITS))
        for batch in batches:
            bits = (
                batch["value"].to_numpy()[:, None] >> np.arange(_NUM_BITS) & 1
            ).astype(float)
            counts += bits.T @ bits
        yield pa.record_batch({"pair": np.arange(counts.size), "count": counts.ravel()})

    partial_counts = values.select("value").mapInArrow(
        count_pairs, "pair long, count double"
    )
    cooccurrences = np.zeros(_NUM_BITS * _NUM_BITS)
    for pair, count in partial_counts.groupBy("pair").sum("count").collect():
        cooccurrences[pair] = count
    return cooccurrences.reshape(_NUM_BITS, _NUM_BITS)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, num_flips) for num_flips in range(radius + 1))


@cache
def _bit_flip_masks(mask: int, count: int) -> np.ndarray:
    """Return all submasks of ``mask`` with exactly ``count`` bits set."""
    bits = [1 << position for position in range(_NUM_BITS) if mask >> position & 1]
    return np.fromiter(map(sum, combinations(bits, count)), np.uint64).view(np.int64)
