"""Tail probabilities of the t, F, chi-square and normal distributions.

Spark ships Apache Commons Math; its regularized incomplete beta and gamma
functions are called per row with ``try_reflect`` so p-values stay inside the
JVM plan and work on any number of rows (one test per group, per pair...).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _d(c) -> Column:
    return (c if isinstance(c, Column) else F.lit(c)).cast("double")


def _call(cls: str, method: str, *args: Column) -> Column:
    res = F.call_function("try_reflect", F.lit(cls), F.lit(method), *[_d(a) for a in args]).cast("double")
    ok = None
    for a in args:
        cond = _d(a).isNotNull() & ~F.isnan(_d(a))
        ok = cond if ok is None else ok & cond
    return F.when(ok, res)


def regularized_beta(x, a, b) -> Column:
    return _call(_BETA, "regularizedBeta", x, a, b)


def regularized_gamma_q(a, x) -> Column:
    return _call(_GAMMA, "regularizedGammaQ", a, x)


def t_two_sided(t, df) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    t, df = _d(t), _d(df)
    p = regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))
    return F.when(df > 0, F.when(F.abs(t) == float("inf"), F.lit(0.0)).otherwise(p))


def f_upper(f, d1, d2) -> Column:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    f, d1, d2 = _d(f), _d(d1), _d(d2)
    return F.when((d1 > 0) & (d2 > 0) & (f >= 0), regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0))


def chi2_upper(x, dof) -> Column:
    """P(X >= x) for the chi-square distribution with ``dof`` degrees of freedom."""
    x, dof = _d(x), _d(dof)
    return F.when((dof > 0) & (x >= 0), regularized_gamma_q(dof / 2.0, x / 2.0))


def normal_upper(z) -> Column:
    """P(Z >= z) for the standard normal."""
    z = _d(z)
    return _call(_ERF, "erfc", z / math.sqrt(2.0)) / 2.0


def normal_quantile(p) -> Column:
    """Inverse of the standard normal distribution function."""
    p = _d(p)
    return F.sqrt(F.lit(2.0)) * _call(_ERF, "erfInv", p * 2.0 - 1.0)
