"""Distribution functions for test statistics.

The statistics themselves are distributed aggregates; these helpers turn a
finished statistic into a p-value, or evaluate a CDF per value inside an
Arrow batch.  They are plain numeric code over scalars or pandas Series.
"""

from __future__ import annotations

import itertools
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Arrow UDFs below ship to Python workers by value, so executors need
# only PySpark, NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _gamma_series(a: float, x: float) -> float:
    """Regularised lower incomplete gamma P(a, x) by its power series."""
    term = 1.0 / a
    total = term
    n = a
    while True:  # terms shrink once n exceeds x; about the square root of a steps
        n += 1.0
        term *= x / n
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_fraction(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by Lentz's continued fraction."""
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in itertools.count(1):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(statistic: float | None, dof: float | None) -> float | None:
    """Upper tail probability of the chi-squared distribution."""
    if statistic is None or dof is None:
        return None
    if isinstance(statistic, float) and math.isnan(statistic):
        return None
    if dof <= 0:
        return 1.0
    if statistic <= 0:
        return 1.0
    a = dof / 2.0
    x = statistic / 2.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _gamma_series(a, x))
    return _gamma_fraction(a, x)


def kolmogorov_sf(x: float | None) -> float | None:
    """Asymptotic Kolmogorov tail P(K > x) = 2 sum (-1)^(k-1) exp(-2 k^2 x^2)."""
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    if x <= 0:
        return 1.0
    if x < 0.3:
        # The alternating series converges slowly here; use the theta form
        # of the CDF, sqrt(2 pi)/x sum exp(-(2k-1)^2 pi^2 / (8 x^2)).
        s = 0.0
        for k in range(1, 200):
            s += math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8 * x * x))
        return 1.0 - math.sqrt(2 * math.pi) / x * s
    total = 0.0
    for k in range(1, 200):
        term = math.exp(-2.0 * k * k * x * x)
        total += term if k % 2 == 1 else -term
        if term < 1e-18:
            break
    return min(1.0, max(0.0, 2.0 * total))


@F.pandas_udf(T.DoubleType())
def chi2_sf_udf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised chi-squared upper tail, one value per aggregated result row."""
    out = [chi2_sf(None if pd.isna(s) else float(s), None if pd.isna(d) else float(d))
           for s, d in zip(statistic, dof)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def standard_normal_cdf(z: pd.Series) -> pd.Series:
    """Phi(z) to full double precision, 0.5 * erfc(-z / sqrt(2))."""
    arr = z.to_numpy(dtype="float64", na_value=np.nan)
    erfc = np.frompyfunc(math.erfc, 1, 1)
    out = 0.5 * erfc(-arr / math.sqrt(2.0)).astype("float64")
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def kolmogorov_sf_udf(x: pd.Series) -> pd.Series:
    """Vectorised asymptotic Kolmogorov tail."""
    return pd.Series([kolmogorov_sf(None if pd.isna(v) else float(v)) for v in x],
                     dtype="float64")
