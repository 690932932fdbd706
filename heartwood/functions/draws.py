"""Deterministic random draws that depend only on a seed, a row's key and the name of the draw.

``rand`` can change with the partitioning or after an executor is lost. Hashing the key gives each row the same value
regardless of partitioning or recomputation.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    floor,
    greatest,
    least,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from heartwood.functions.numeric import bucket_label, round_half_even


@dataclass(frozen=True)
class KeyedRandom:
    """Deterministic random generator for rows identified by ``key``. Draws with different names are independent."""

    key: Column
    seed: int

    def uniform(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1), using the top 52 bits of the hash."""
        bits = shiftrightunsigned(xxhash64(self.key, lit(f"{self.seed}:{name}")), 12)
        return (bits + 0.5) / 2.0**52

    def integer(self, name: str, lowest: int, highest: int) -> Column:
        """Sample an integer uniformly from ``lowest`` to ``highest``, inclusive."""
        return floor(self.uniform(name) * (highest - lowest + 1)) + lowest

    def choice(self, name: str, probabilities: Mapping[str, float]) -> Column:
        """Sample a label according to the given probabilities."""
        *labels, last_label = probabilities
        return bucket_label(
            self.uniform(name),
            dict(zip(labels, accumulate(probabilities.values()))),
            last_label,
        )

    def normal(self, name: str, mean: float, deviation: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(-2.0 * log(self.uniform(f"{name}.radius")))
        return radius * cos(math.tau * self.uniform(f"{name}.angle")) * deviation + mean

    def clipped_normal(
        self,
        name: str,
        mean: float,
        deviation: float,
        lowest: float,
        highest: float,
        decimals: int = 1,
    ) -> Column:
        """Sample from a normal distribution, clip to the range without resampling, and round."""
        clipped = least(
            greatest(self.normal(name, mean, deviation), lit(lowest)), lit(highest)
        )
        return round_half_even(clipped, decimals)

    def bernoulli(self, name: str, probability: Column) -> Column:
        """Return 1 with the given probability, else 0."""
        return (self.uniform(name) < probability).cast("bigint")
