"""Deterministic, hash-based bootstrap sampling that is stable across task retries."""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

from branchcast.functions.hours import HOURS_PER_DAY
from branchcast.models.features import FEATURES, HOUR
from branchcast.settings import ForestSettings

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x27D4EB2F165667C5,
)
_LEADING_BITS = 16


def poisson_cdf(rate: float) -> list[float]:
    """Return the Poisson CDF at 0, 1, 2, ... until it stops increasing in double precision."""
    cdf = [pmf := math.exp(-rate)]
    while cdf[-1] + (pmf := pmf * rate / len(cdf)) > cdf[-1]:
        cdf.append(cdf[-1] + pmf)
    return cdf


def bootstrap_uniform(tree: Column | int, settings: ForestSettings) -> Column:
    """Return the uniform value in [0, 1) that determines a training row's draw count for a tree."""
    row_hash = xxhash64(lit(settings.seed), lit(tree), "city", *FEATURES)
    return shiftrightunsigned(row_hash, 11) * 2.0**-53


def is_out_of_bag(tree: Column | int, settings: ForestSettings) -> Column:
    """Return whether a training row is absent from the tree's bootstrap sample."""
    return bootstrap_uniform(tree, settings) < poisson_cdf(settings.sample_fraction)[0]


def draws(tree: Column | int, settings: ForestSettings) -> Column:
    """Return the number of times a training row appears in the tree's bootstrap sample."""
    uniform = bootstrap_uniform(tree, settings)
    cdf = poisson_cdf(settings.sample_fraction)
    count = when(uniform < cdf[0], 0)
    for n_draws, threshold in enumerate(cdf[1:], start=1):
        count = count.when(uniform < threshold, n_draws)
    return count.otherwise(len(cdf))


def day_key(tree: int, settings: ForestSettings) -> Column:
    """Return the partial ``bootstrap_uniform`` hash, covering the features before the hour."""
    return xxhash64(lit(settings.seed), lit(tree), "city", *FEATURES[:HOUR])


def _rotate_left(values: np.ndarray) -> np.ndarray:
    return values << 23 | values >> 41


def _seed_part(seeds: np.ndarray) -> np.ndarray:
    return _rotate_left(seeds + (_XXH64_PRIMES[3] + 4))


def _number_part(values: np.ndarray) -> np.ndarray:
    return _rotate_left(values.astype(np.uint32).astype(np.uint64) * _XXH64_PRIMES[0])


def _xxh64_mix(state: np.ndarray) -> np.ndarray:
    """Compute XXH64 of 32-bit integers in place from their combined seed and number parts.

    Skips the final XOR-shift, which does not affect the high bits.
    """
    _, prime2, prime3, _ = _XXH64_PRIMES
    state *= prime2
    state += prime3
    for shift, prime in (33, prime2), (29, prime3):
        state ^= state >> shift
        state *= prime
    return state


def _xxh64_finalize(state: np.ndarray) -> np.ndarray:
    return state ^ state >> 32


@cache
def _build_draw_count_lookup(rate: float) -> np.ndarray:
    """Build a lookup table from leading hash bits to draw count, with -1 where it is ambiguous."""
    edge_counts = np.searchsorted(
        poisson_cdf(rate), np.linspace(0, 1, 2**_LEADING_BITS + 1), "right"
    )
    return np.where(edge_counts[:-1] == edge_counts[1:], edge_counts[1:], -1).astype(
        np.int8
    )


def compute_day_draws(
    day_keys: np.ndarray, weeks: np.ndarray, settings: ForestSettings
) -> np.ndarray:
    """Compute an (hours, days) ``draws`` matrix from each day's ``day_key`` and ``week_index``."""
    cdf = poisson_cdf(settings.sample_fraction)
    count_lookup = _build_draw_count_lookup(settings.sample_fraction)
    codes, unique_keys = pd.factorize(day_keys)
    hours = _number_part(np.arange(HOURS_PER_DAY))[:, None]
    weeks = _number_part(weeks)
    hour_keys = _xxh64_finalize(
        _xxh64_mix(_seed_part(unique_keys.view(np.uint64)) ^ hours)
    )
    counts = np.empty((HOURS_PER_DAY, len(weeks)), np.int8)
    for hour_counts, seeds in zip(counts, _seed_part(hour_keys)):
        hashes = _xxh64_mix(seeds.take(codes) ^ weeks)
        hour_counts[:] = count_lookup.take(
            (hashes >> 64 - _LEADING_BITS).view(np.int64)
        )
        ambiguous = np.flatnonzero(hour_counts < 0)
        hour_counts[ambiguous] = np.searchsorted(
            cdf, (_xxh64_finalize(hashes[ambiguous]) >> 11) * 2.0**-53, "right"
        )
    return counts
