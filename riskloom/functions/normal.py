"""Inverse standard normal CDF as a native column expression.

Spark has no built-in probit.  This is Wichura's rational approximation
AS 241 (PPND16, Applied Statistics 37(3), 1988), accurate to about 1e-16,
evaluated with Horner's rule in Catalyst expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# AS 241 coefficients, lowest order first, as published.
# Central region |p - 0.5| <= 0.425: numerator A and denominator B in r = 0.180625 - q^2.
A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
     1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
     3.3430575583588128105e4, 2.5090809287301226727e3]
B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
     2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
     5.2264952788528545610e3]
# Intermediate tail, r = sqrt(-log(min(p, 1-p))) - 1.6 for r <= 5.
C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
     3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
     2.27238449892691845833e-2, 7.74545014278341407640e-4]
D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
     1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
     1.05075007164441684324e-9]
# Far tail, r = sqrt(-log(min(p, 1-p))) - 5.
E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
     2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
     2.71155556874348757815e-5, 2.01033439929228813265e-7]
G = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
     7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
     2.04426310338993978564e-15]


def _horner(coeffs: list[float], r: Column) -> Column:
    acc = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = acc * r + F.lit(c)
    return acc


def inverse_normal_cdf_staged(df, p_col: str, out_col: str):
    """Add ``out_col`` = probit of column ``p_col`` using staged projections.

    ``p`` feeds the formula many times; computing ``q`` and the tail variable
    in their own projection keeps a costly ``p`` expression from being
    repeated in the generated code.
    """
    q_col, t_col = f"__q_{out_col}", f"__t_{out_col}"
    p = F.col(p_col)
    staged = df.withColumns({
        q_col: p - F.lit(0.5),
        t_col: F.sqrt(-F.log(F.when(p <= 0.5, p).otherwise(F.lit(1.0) - p))),
    })
    return staged.withColumn(out_col, _probit(F.col(q_col), F.col(t_col))).drop(q_col, t_col)


def _probit(q: Column, tail_r: Column) -> Column:
    r_central = F.lit(0.180625) - q * q
    central = q * _horner(A, r_central) / _horner(B, r_central)
    mid = _horner(C, tail_r - F.lit(1.6)) / _horner(D, tail_r - F.lit(1.6))
    far = _horner(E, tail_r - F.lit(5.0)) / _horner(G, tail_r - F.lit(5.0))
    tail = F.when(tail_r <= 5.0, mid).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(signed_tail)


def inverse_normal_cdf(p: Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1) as one expression; NULL stays NULL.

    Use it on a plain column; for a costly input prefer :func:`inverse_normal_cdf_staged`.
    """
    q = p - F.lit(0.5)
    tail_r = F.sqrt(-F.log(F.when(q <= 0, p).otherwise(F.lit(1.0) - p)))
    return _probit(q, tail_r)
