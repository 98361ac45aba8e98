"""Reproducible random draws keyed on data, not on partitioning.

``rand(seed)`` depends on how rows are split into partitions, so a rerun on a
different cluster would draw differently. Here a draw is a pure function of
``(seed, purpose, key)``: the first 13 hex digits (52 bits) of an MD5 digest give a
uniform number in [0, 1), and two such uniforms give a normal by Box-Muller.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(16 ** 13)


def uniform(seed: int, purpose: str, key: Column) -> Column:
    """A uniform draw in [0, 1) determined by ``seed``, ``purpose`` and ``key``."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(_SCALE)


def normal(seed: int, purpose: str, key: Column, sd: float = 1.0) -> Column:
    """A normal draw with mean 0 and deviation ``sd`` (Box-Muller on two keyed uniforms)."""
    u1 = (uniform(seed, f"{purpose}/1", key) * F.lit(_SCALE) + F.lit(0.5)) / F.lit(_SCALE)
    u2 = uniform(seed, f"{purpose}/2", key)
    return F.lit(sd) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def bernoulli(seed: int, purpose: str, key: Column, p: Column) -> Column:
    """True with probability ``p``."""
    return uniform(seed, purpose, key) < p
