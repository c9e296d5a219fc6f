"""Significance of a correlation: Student t statistic and two-sided p-value.

Spark has no t-distribution, so the p-value is computed by a small vectorised
helper from the regularised incomplete beta function,
``P(|T| >= t) = I_{v / (v + t^2)}(v / 2, 1 / 2)`` for ``v`` degrees of freedom.
"""

from __future__ import annotations

import math
from itertools import count

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TINY = 1e-300
# Far beyond the steps needed, which grow with the root of the degrees of freedom.
MAX_STEPS = 10_000_000


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in count(1):
        m2 = 2 * m
        for aa in (
            m * (b - m) * x / ((qam + m2) * (a + m2)),
            -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2)),
        ):
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > _TINY else _TINY)
            c = 1.0 + aa / c
            c = c if abs(c) > _TINY else _TINY
            step = d * c
            h *= step
        if abs(step - 1.0) < 4e-16:
            return h
        if m > MAX_STEPS:
            raise ArithmeticError(f"no convergence for a={a}, b={b}, x={x}")


def regularized_incomplete_beta(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """Probability that a Student t with ``dof`` degrees of freedom is at least |t| in size."""
    if t is None or dof is None or math.isnan(t) or dof <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return regularized_incomplete_beta(dof / 2.0, 0.5, dof / (dof + t * t))


@F.pandas_udf(T.DoubleType())
def _t_p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [None if (pd.isna(a) or pd.isna(b)) else t_two_sided_p(float(a), float(b)) for a, b in zip(t, dof)],
        dtype="float64",
    )


def correlation_t_test(r: Column, n: Column) -> tuple[Column, Column]:
    """(t statistic, two-sided p-value) for a Pearson r over n pairs.

    Both are NULL when r is NULL or n < 3; when |r| = 1 the statistic is NULL
    and the p-value 0.
    """
    r = r.cast("double")
    dof = (n - F.lit(2)).cast("double")
    defined = r.isNotNull() & (n >= F.lit(3))
    perfect = F.abs(r) >= F.lit(1.0)
    t = F.when(defined & ~perfect, r * F.sqrt(dof / (F.lit(1.0) - r * r)))
    p = F.when(defined & perfect, F.lit(0.0)).when(defined, _t_p_value(t, dof))
    return t, p
