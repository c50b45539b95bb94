"""Student's t distribution as Spark column expressions.

Spark has no t distribution of its own.  Both functions below reduce to
the regularized incomplete beta function I(x; a, b), which Spark can call
through ``reflect`` on Apache Commons Math (bundled with Spark):

* the two-sided tail probability of |t| with ``df`` degrees of freedom is
  I(df / (df + t^2); df / 2, 1 / 2);
* the quantile is found by bisection on that expression inside a SQL
  ``aggregate`` over a fixed number of steps.

These expressions are meant for already aggregated rows (one per cohort),
never for fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendorlens.functions.expressions import col_of

# Bisection steps of the quantile search.  Each step halves the interval of
# u = t / (1 + t) in [0, 1), so 80 steps reach double precision.
_STEPS = 80


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def t_two_sided_p(t: Column | str, df: Column | str) -> Column:
    """P(|T| >= |t|) for Student's T with ``df`` degrees of freedom.

    NULL when an input is NULL or NaN, or when df is not positive.
    """
    t = col_of(t).cast("double")
    df = col_of(df).cast("double")
    ok = t.isNotNull() & df.isNotNull() & ~F.isnan(t) & ~F.isnan(df) & (df > 0)
    # reflect fails on NULL arguments, so feed it harmless values off the
    # valid rows and mask the result afterwards.
    d = F.when(ok, df).otherwise(F.lit(1.0))
    tt = F.when(ok & (F.abs(t) != float("inf")), t).otherwise(F.lit(0.0))
    p = _regularized_beta(d / (d + tt * tt), d / 2, F.lit(0.5))
    return F.when(ok, F.when(F.abs(t) == float("inf"), F.lit(0.0)).otherwise(p))


def _cdf(t: Column, d: Column) -> Column:
    """P(T <= t) for t >= 0."""
    return 1 - 0.5 * _regularized_beta(d / (d + t * t), d / 2, F.lit(0.5))


def t_quantile(prob: Column | str, df: Column | str) -> Column:
    """The ``prob`` quantile of Student's t with ``df`` degrees of freedom,
    for 0.5 <= prob < 1.  NULL when an input is NULL or out of range."""
    prob = col_of(prob).cast("double")
    df = col_of(df).cast("double")
    ok = prob.isNotNull() & df.isNotNull() & (df > 0) & (prob >= 0.5) & (prob < 1)
    d = F.when(ok, df).otherwise(F.lit(1.0))
    q = F.when(ok, prob).otherwise(F.lit(0.5))

    def step(s: Column, _i: Column) -> Column:
        mid = (s["lo"] + s["hi"]) / 2
        below = _cdf(mid / (1 - mid), d) < q
        return F.when(below, F.struct(mid.alias("lo"), s["hi"].alias("hi"))).otherwise(
            F.struct(s["lo"].alias("lo"), mid.alias("hi"))
        )

    def finish(s: Column) -> Column:
        mid = (s["lo"] + s["hi"]) / 2
        return mid / (1 - mid)

    search = F.aggregate(
        F.sequence(F.lit(1), F.lit(_STEPS)),
        F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi")),
        step,
        finish,
    )
    return F.when(ok, search)
