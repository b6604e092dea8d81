"""Deterministic random sampling keyed on row id, independent of row order, partitioning and other rows."""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    concat,
    conv,
    cos,
    lit,
    ln,
    md5,
    shiftrightunsigned,
    sort_array,
    sqrt,
    substring,
    xxhash64,
)


def percent_bucket(key: str, seed: int | str) -> Column:
    """Hash the key into a bucket from 0 to 99. Uses the MD5 of ``seed:key`` so other systems can reproduce it."""
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def uniform(key: str, seed: str) -> Column:
    """Sample uniformly from the open interval (0, 1). Different seeds give independent samples."""
    return (shiftrightunsigned(xxhash64(lit(seed), key), 12) + 0.5) / 2.0**52


def normal(key: str, seed: str, mean: float, deviation: float) -> Column:
    """Sample from a normal distribution using the Box-Muller transform."""
    radius = sqrt(-2.0 * ln(uniform(key, f"{seed}:radius")))
    return mean + deviation * radius * cos(
        2.0 * math.pi * uniform(key, f"{seed}:angle")
    )


def poisson(key: str, seed: str, mean: float, max_value: int) -> Column:
    """Sample from a Poisson distribution using inverse transform sampling, capped at ``max_value``."""
    pmf = (
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in range(max_value)
    )
    uniform_sample = uniform(key, seed)
    cdf_with_sample = sort_array(
        array_append(lit(list(accumulate(pmf))), uniform_sample)
    )
    return array_position(cdf_with_sample, uniform_sample).cast("int") - 1
