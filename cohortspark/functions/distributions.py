"""Tail probabilities of test distributions as Spark columns.

They call the special functions of Apache Commons Math, which ships with
Spark, through ``try_reflect``. Use them on aggregated rows (one per test),
never per input row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def regularized_gamma_q(a, x) -> Column:
    return _call(_GAMMA, "regularizedGammaQ", _c(a), _c(x))


def regularized_beta(x, a, b) -> Column:
    return _call(_BETA, "regularizedBeta", _c(x), _c(a), _c(b))


def log_gamma(x) -> Column:
    return _call(_GAMMA, "logGamma", _c(x))


def erfc(x) -> Column:
    return _call(_ERF, "erfc", _c(x))


def erf_inv(x) -> Column:
    return _call(_ERF, "erfInv", _c(x))


def chi2_upper(stat, df) -> Column:
    """P(X >= stat) for a chi-square distribution with ``df`` degrees of freedom."""
    stat, df = _c(stat), _c(df)
    return F.when(stat <= 0, F.lit(1.0)).otherwise(regularized_gamma_q(df / 2, stat / 2))


def f_upper(f, d1, d2) -> Column:
    """P(X >= f) for an F distribution."""
    f, d1, d2 = _c(f), _c(d1), _c(d2)
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2, d1 / 2)


def f_lower(f, d1, d2) -> Column:
    """P(X <= f) for an F distribution."""
    f, d1, d2 = _c(f), _c(d1), _c(d2)
    return regularized_beta(d1 * f / (d1 * f + d2), d1 / 2, d2 / 2)


def t_two_sided(t, df) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    t, df = _c(t), _c(df)
    return regularized_beta(df / (df + t * t), df / 2, F.lit(0.5))


def normal_upper(z) -> Column:
    """P(Z >= z) for a standard normal."""
    return erfc(_c(z) / F.sqrt(F.lit(2.0))) / 2


def normal_two_sided(z) -> Column:
    """P(|Z| >= |z|) for a standard normal."""
    return erfc(F.abs(_c(z)) / F.sqrt(F.lit(2.0)))


def normal_quantile(p) -> Column:
    """The standard normal quantile of ``p``."""
    return F.sqrt(F.lit(2.0)) * erf_inv(_c(p) * 2 - 1)
