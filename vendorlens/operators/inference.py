"""Comparing the margins of high- and low-selling summary rows.

The top cohort holds rows whose TotalSalesDollars is at or above its 0.75
quantile, the low cohort rows at or below its 0.25 quantile; with equal
quartiles a row is in both.  Members are summary rows, not vendors.

All statistics are aggregated in one pass per cohort (count, mean,
sample variance); only the aggregated rows reach the Student's t
expressions, which run on the JVM through Commons Math.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.student_t import t_quantile, t_two_sided_p
from vendorlens.operators.common import with_scalars
from vendorlens.operators.profiling import density_at, histogram
from vendorlens.operators.quantiles import exact_quantiles
from vendorlens.session import materialize

COHORTS = [("top", 1), ("low", 2)]


def cohort_thresholds(profitable: DataFrame, low_level: float = 0.25, top_level: float = 0.75) -> DataFrame:
    """One row: the low and top sales thresholds."""
    qs = exact_quantiles(profitable, "TotalSalesDollars", [low_level, top_level])
    return qs.agg(
        F.max(F.when(F.col("level") == low_level, F.col("value"))).alias("low_threshold"),
        F.max(F.when(F.col("level") == top_level, F.col("value"))).alias("top_threshold"),
    )


def sales_cohorts(profitable: DataFrame, low_level: float = 0.25, top_level: float = 0.75) -> DataFrame:
    """One row per cohort membership, with the cohort's threshold.

    Each summary row is tested against both thresholds; a row in both
    cohorts appears twice.  Rows with a NULL margin are left out.
    """
    t = cohort_thresholds(profitable, low_level, top_level)
    rows = with_scalars(profitable.where(F.col("ProfitMargin").isNotNull()), t)
    sales = F.col("TotalSalesDollars").cast("double")
    marked = rows.withColumn(
        "_in",
        F.filter(
            F.array(
                F.when(sales >= F.col("top_threshold"), F.struct(F.lit("top").alias("cohort"), F.col("top_threshold").alias("threshold"))),
                F.when(sales <= F.col("low_threshold"), F.struct(F.lit("low").alias("cohort"), F.col("low_threshold").alias("threshold"))),
            ),
            lambda x: x.isNotNull(),
        ),
    )
    return marked.select(
        F.explode("_in").alias("_c"),
        "VendorNumber",
        "VendorName",
        "Brand",
        "PurchasePrice",
        "TotalSalesDollars",
        "ProfitMargin",
    ).select(
        F.col("_c.cohort").alias("cohort"),
        "VendorNumber",
        "VendorName",
        "Brand",
        "PurchasePrice",
        "TotalSalesDollars",
        "ProfitMargin",
        F.col("_c.threshold").alias("threshold"),
    )


def _cohort_stats(cohorts: DataFrame) -> DataFrame:
    return cohorts.groupBy("cohort").agg(
        F.count("ProfitMargin").alias("n"),
        F.avg("ProfitMargin").alias("mean"),
        F.var_samp("ProfitMargin").alias("var"),
    )


def margin_confidence_intervals(profitable: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Per cohort: n, mean, sample deviation, the (1 + c) / 2 quantile of
    Student's t with n - 1 degrees of freedom, and the interval bounds.
    Both cohorts are always listed; with n < 2 the spread is NULL."""
    spark = profitable.sparkSession
    stats = _cohort_stats(sales_cohorts(profitable))
    labels = spark.createDataFrame(COHORTS, "cohort string, _order int")
    joined = labels.join(stats, "cohort", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    std = F.when(n >= 2, F.sqrt("var"))
    t = F.when(n >= 2, t_quantile(F.lit((1 + confidence) / 2), (n - 1).cast("double")))
    half = t * std / F.sqrt(n.cast("double"))
    return joined.select(
        "cohort",
        n.alias("n"),
        F.col("mean").alias("mean"),
        std.alias("std"),
        t.alias("t_critical"),
        (F.col("mean") - half).alias("lower"),
        (F.col("mean") + half).alias("upper"),
    )


def margin_welch_test(profitable: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Two-sided Welch t-test of top against low cohort margins.

    t = (m1 - m2) / sqrt(a + b) with a = v1 / n1 and b = v2 / n2, and the
    Welch-Satterthwaite degrees of freedom.  If a cohort has fewer than two
    rows or a + b = 0, t, df and p are NULL and nothing is rejected.
    """
    stats = _cohort_stats(sales_cohorts(profitable))
    one = stats.agg(
        F.coalesce(F.max(F.when(F.col("cohort") == "top", F.col("n"))), F.lit(0)).cast("bigint").alias("n_top"),
        F.coalesce(F.max(F.when(F.col("cohort") == "low", F.col("n"))), F.lit(0)).cast("bigint").alias("n_low"),
        F.max(F.when(F.col("cohort") == "top", F.col("mean"))).alias("mean_top"),
        F.max(F.when(F.col("cohort") == "low", F.col("mean"))).alias("mean_low"),
        F.max(F.when(F.col("cohort") == "top", F.col("var"))).alias("_v1"),
        F.max(F.when(F.col("cohort") == "low", F.col("var"))).alias("_v2"),
    )
    return welch_test(one, alpha)


def welch_test(stats: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Welch's t-test from per-cohort statistics (n_top, n_low, mean_top,
    mean_low and the sample variances _v1, _v2), one row in, one row out."""
    a = F.col("_v1") / F.col("n_top")
    b = F.col("_v2") / F.col("n_low")
    valid = (F.col("n_top") >= 2) & (F.col("n_low") >= 2) & ((a + b) > 0)
    t = F.when(valid, (F.col("mean_top") - F.col("mean_low")) / F.sqrt(a + b))
    df = F.when(
        valid, (a + b) * (a + b) / (a * a / (F.col("n_top") - 1) + b * b / (F.col("n_low") - 1))
    )
    with_t = stats.select("n_top", "n_low", "mean_top", "mean_low", t.alias("t"), df.alias("df"))
    p = t_two_sided_p("t", "df")
    return with_t.select(
        "n_top",
        "n_low",
        "mean_top",
        "mean_low",
        "t",
        "df",
        p.alias("p"),
        F.coalesce(p < alpha, F.lit(False)).alias("reject"),
    )


def cohort_margin_histograms(profitable: DataFrame, bins: int = 30) -> DataFrame:
    """Per cohort, on its own bin edges: the margin histogram, and the
    kernel density of its margins at each bin's midpoint."""
    cohorts = sales_cohorts(profitable)
    long = cohorts.select("cohort", F.col("ProfitMargin").cast("double").alias("value")).where(
        F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
    )
    # The margins feed the bin edges, the counts, the bandwidth and the
    # kernel sums: store them once instead of re-deriving the cohorts.
    long = materialize(long)
    hist = histogram(long, ["cohort"], bins)
    mids = hist.select("cohort", F.col("bin").alias("k"), ((F.col("lower") + F.col("upper")) / 2).alias("x"))
    dens = density_at(long, mids, ["cohort"]).select("cohort", F.col("k").alias("bin"), "density")
    return hist.join(dens, ["cohort", "bin"], "left").select(
        "cohort", "bin", "lower", "upper", "count", "density"
    )
