"""Seeded random draws as Spark column expressions.

A draw is a pure function of ``(seed, stream, key columns)``: the key is
hashed with ``xxhash64`` and the top 53 bits become a uniform number in the
open interval (0, 1).  The same seed and key give the same value however the
table is partitioned, and a task re-run after an executor loss recomputes
exactly the same numbers.  Independent draws for one row use different
``stream`` numbers.

Distributions are built from uniforms with closed forms (Box-Muller,
inverse CDF, sums of exponentials) so they stay JVM-side expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_53 = float(2 ** 53)


def _keys(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def uniform(seed: int, keys, stream: int = 0) -> Column:
    """Uniform draw in (0, 1) determined by seed, stream and the key columns."""
    h = F.xxhash64(F.lit(int(seed)).cast("long"), F.lit(int(stream)).cast("int"),
                   *_keys(keys))
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(TWO_53)


def standard_normal(seed: int, keys, stream: int = 0) -> Column:
    """Standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = uniform(seed, keys, 2 * stream)
    u2 = uniform(seed, keys, 2 * stream + 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def normal(seed: int, keys, mean: float = 0.0, stddev: float = 1.0,
           stream: int = 0) -> Column:
    return F.lit(float(mean)) + F.lit(float(stddev)) * standard_normal(seed, keys, stream)


def lognormal(seed: int, keys, mu: float = 0.0, sigma: float = 1.0,
              stream: int = 0) -> Column:
    """Value whose logarithm is normal with mean ``mu`` and deviation ``sigma``."""
    return F.exp(normal(seed, keys, mu, sigma, stream))


def exponential(seed: int, keys, mean: float = 1.0, stream: int = 0) -> Column:
    """Exponential draw with the given mean by the inverse CDF."""
    return F.lit(-float(mean)) * F.log(uniform(seed, keys, stream))


def gamma(seed: int, keys, shape: float, scale: float = 1.0,
          stream: int = 0) -> Column:
    """Gamma draw with the given shape and scale.

    A whole-number shape is a sum of ``shape`` unit exponentials, which is
    exact.  Any other shape uses Marsaglia and Tsang's method; each of the
    ``MT_TRIES`` candidates is accepted with probability above 0.95 for
    shape >= 1, so all of them failing has probability below 1e-40, and a
    shape below 1 is boosted by ``U ** (1 / shape)``.
    """
    if shape <= 0:
        raise ValueError("shape must be positive")
    base = stream * 1000
    if float(shape).is_integer() and shape <= 64:
        total = None
        for i in range(int(shape)):
            term = -F.log(uniform(seed, keys, base + i))
            total = term if total is None else total + term
        return total * F.lit(float(scale))
    a = shape if shape >= 1 else shape + 1.0
    d = a - 1.0 / 3.0
    c = 1.0 / math.sqrt(9.0 * d)
    value = None
    for i in reversed(range(MT_TRIES)):
        z = standard_normal(seed, keys, base + 2 * i)
        u = uniform(seed, keys, base + 2 * i + 1 + 500)
        v = F.pow(F.lit(1.0) + F.lit(c) * z, 3)
        ok = (v > 0) & (F.log(u) < F.lit(0.5) * z * z + F.lit(d) - F.lit(d) * v
                        + F.lit(d) * F.log(F.when(v > 0, v)))
        candidate = F.lit(d) * v
        value = F.when(ok, candidate) if value is None else F.when(ok, candidate).otherwise(value)
    if shape < 1:
        boost = F.pow(uniform(seed, keys, base + 999), F.lit(1.0 / shape))
        value = value * boost
    return value * F.lit(float(scale))


MT_TRIES = 32


def _poisson_cdf(lam: float, limit: int) -> list[float]:
    """CDF values P(X <= k), k = 0..limit, by the recurrence p_k = p_(k-1) lam / k."""
    p = cdf = math.exp(-lam)
    out = [cdf]
    for i in range(1, limit + 1):
        p = p * lam / i
        cdf = cdf + p
        out.append(cdf)
    return out


CASE_LIMIT = 30.0


def poisson_of(u: Column, lam: float) -> Column:
    """Poisson count of a uniform draw, for means up to ``CASE_LIMIT``.

    ``u`` is written once per step of the CDF; with many draws a row let it be a
    column of its own, so that it is computed once.
    """
    cdf = _poisson_cdf(lam, int(math.ceil(lam + 14.0 * math.sqrt(lam) + 40.0)))
    k = F.when(u <= F.lit(cdf[0]), F.lit(0))
    for i in range(1, len(cdf)):
        if cdf[i] > cdf[i - 1]:  # no draw lies between equal values
            k = k.when(u <= F.lit(cdf[i]), F.lit(i))
    return k.otherwise(F.lit(len(cdf) - 1))


def poisson(seed: int, keys, mean: float, stream: int = 0) -> Column:
    """Poisson count (as double) with the given mean, by the inverse CDF:
    the smallest k with P(X <= k) >= u.

    The CDF runs to a K far enough in the tail that the uniform (which
    never exceeds 1 - 2**-54) always stops before it.  For means up to 30
    the CDF values are literals in a ``CASE`` chain, which whole-stage code
    generation compiles; larger means accumulate the CDF with a
    higher-order ``aggregate``.  Means above 400 are split into equal parts
    whose counts are added, since a sum of independent Poisson counts is
    Poisson with the summed mean.
    """
    if mean < 0:
        raise ValueError("mean must be non-negative")
    if mean == 0:
        return F.lit(0.0)
    parts = max(1, math.ceil(mean / 400.0))
    lam = mean / parts
    limit = int(math.ceil(lam + 14.0 * math.sqrt(lam) + 40.0))
    total = None
    for p in range(parts):
        u = uniform(seed, keys, stream * 1000 + p)
        if lam <= CASE_LIMIT:
            k = poisson_of(u, lam)
        else:
            start = F.struct(F.lit(0).alias("k"), F.lit(math.exp(-lam)).alias("p"),
                             F.lit(math.exp(-lam)).alias("cdf"))

            def step(acc, i):
                nxt = acc["p"] * F.lit(lam) / i.cast("double")
                return F.when(acc["cdf"] < u,
                              F.struct(i.alias("k"), nxt.alias("p"),
                                       (acc["cdf"] + nxt).alias("cdf"))).otherwise(acc)

            k = F.aggregate(F.sequence(F.lit(1), F.lit(limit)), start, step)["k"]
        total = k if total is None else total + k
    return total.cast("double")
