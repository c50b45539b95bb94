"""The one-command run: ingest a CSV folder, (re)build and re-clean the
stored summary, export the profitable rows, then run every profile and
business analysis and store each result as a table.

The summary and its profitable rows are written once and read back, so
every analysis starts from a stored table instead of re-running the
summary's joins; each analysis result is written as its own table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.operators import inference, models, profiling, quality
from vendorlens.operators import summary as sm
from vendorlens.plans import analyses
from vendorlens.sources.csv_files import ingest_csv_folder, write_csv
from vendorlens.sources.storage import write_table

SUMMARY_TABLE = "vendor_sales_summary"
PROFITABLE_TABLE = "profitable_summary"

# Declared types of the source columns the summary reads; CSV inference
# gives doubles for money, which are brought back to exact decimals.
SOURCE_TYPES = {
    "purchases": {
        "VendorNumber": "bigint",
        "Brand": "bigint",
        "PONumber": "bigint",
        "PurchasePrice": "decimal(10,2)",
        "Quantity": "bigint",
        "Dollars": "decimal(15,2)",
        "VendorName": "string",
        "Description": "string",
    },
    "purchase_prices": {
        "Brand": "bigint",
        "VendorNumber": "bigint",
        "Price": "decimal(10,2)",
        "PurchasePrice": "decimal(10,2)",
        "Volume": "string",
    },
    "retail_sales": {
        "VendorNo": "bigint",
        "Brand": "bigint",
        "SalesQuantity": "bigint",
        "SalesDollars": "decimal(15,2)",
        "SalesPrice": "decimal(10,2)",
        "ExciseTax": "decimal(15,2)",
    },
    "vendor_invoice": {"VendorNumber": "bigint", "PONumber": "bigint", "Freight": "decimal(15,2)"},
}


def conform(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the known columns of an ingested table to their declared types."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in df.columns})


def _analyses(summary: DataFrame, profitable: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    numeric = sm.NUMERIC_SUMMARY_COLUMNS
    all_long = profiling.finite_long(summary, numeric)
    staged = profiling.finite_long(
        summary.withColumn("stage", F.lit("all")).unionByName(profitable.withColumn("stage", F.lit("profitable"))),
        numeric,
        ["stage"],
    )
    return {
        "summary_shape": lambda: profiling.table_shape(summary),
        "summary_null_counts": lambda: profiling.null_counts(summary),
        "summary_describe": lambda: profiling.describe(summary, numeric),
        "summary_column_modes": lambda: profiling.column_modes(summary, numeric, sm.TEXT_SUMMARY_COLUMNS),
        "box_plot_stats": lambda: profiling.box_stats(all_long, ["column_name"]),
        "box_plot_outliers": lambda: profiling.box_outliers(all_long, ["column_name"]),
        "numeric_histograms": lambda: profiling.histogram(staged, ["stage", "column_name"]),
        "kernel_density_curves": lambda: profiling.kernel_density(staged, ["stage", "column_name"]),
        "top_value_counts": lambda: profiling.top_value_counts(profitable, sm.TEXT_SUMMARY_COLUMNS),
        "correlation_matrix": lambda: profiling.correlation_matrix(profitable, numeric),
        "brand_performance": lambda: analyses.brand_performance(profitable),
        "promotion_candidates": lambda: analyses.promotion_candidates(profitable),
        "low_sales_brands": lambda: analyses.low_sales_brands(profitable),
        "top_vendors_by_sales": lambda: analyses.top_vendors_by_sales(profitable),
        "top_brands_by_sales": lambda: analyses.top_brands_by_sales(profitable),
        "vendor_purchase_contribution": lambda: analyses.vendor_purchase_contribution(profitable),
        "top_vendor_share_with_other": lambda: analyses.top_vendor_share_with_other(profitable),
        "order_size_buckets": lambda: analyses.order_size_buckets(profitable),
        "bulk_purchase_effect": lambda: analyses.bulk_purchase_effect(profitable),
        "unit_price_box_by_order_size": lambda: analyses.unit_price_box_by_order_size(profitable),
        "low_turnover_vendors": lambda: analyses.low_turnover_vendors(summary),
        "unsold_capital_by_vendor": lambda: analyses.unsold_capital_by_vendor(profitable),
        "total_unsold_capital": lambda: analyses.total_unsold_capital(profitable),
        "margin_confidence_intervals": lambda: inference.margin_confidence_intervals(profitable),
        "margin_welch_test": lambda: inference.margin_welch_test(profitable),
        "cohort_margin_histograms": lambda: inference.cohort_margin_histograms(profitable),
        "bulk_discount_regression": lambda: models.bulk_discount_regression(profitable),
        "summary_duplicate_keys": lambda: quality.duplicate_summary_keys(summary),
    }


def _answered(spark: SparkSession, build: Callable[[], DataFrame], table: str, root: str) -> bool:
    """Store an analysis; false if it reports that the data has no answer, and
    then no earlier run's answer stays under its name."""
    try:
        write_table(build(), table, root)
        return True
    except (PySparkException, Py4JJavaError) as error:
        if "USER_RAISED_EXCEPTION" not in str(error):
            raise
        spark.sql(f"DROP VIEW IF EXISTS {table}")
        return False


def run_full_analysis(spark: SparkSession, csv_folder: str, root: str, export_dir: str) -> DataFrame:
    """Run everything and return (step, table_name, rows) per stored table.

    If the folder holds the four raw tables, the summary is built from
    them; otherwise the folder must hold a previously exported summary
    (``vendor_sales_summary.csv``), which is re-cleaned in place.  A folder
    with neither is an error; an earlier run's summary is never analysed.

    An analysis to which the data has no answer, such as order-size thirds of equal
    quantities, is reported as step ``no_answer`` with no number of rows, and
    has no table.  The others still run.
    """
    loaded = ingest_csv_folder(spark, csv_folder, root)
    names = {r[0] for r in loaded.select("table_name").collect()}
    steps: list[tuple[str, str]] = [("ingest", n) for n in sorted(names)]

    if set(SOURCE_TYPES) <= names:
        src = {t: conform(spark.table(t), SOURCE_TYPES[t]) for t in SOURCE_TYPES}
        raw = sm.raw_summary(src["purchases"], src["purchase_prices"], src["retail_sales"], src["vendor_invoice"])
        write_table(sm.clean_summary(raw), SUMMARY_TABLE, root)
        steps.append(("build_summary", SUMMARY_TABLE))
    elif SUMMARY_TABLE not in names:
        missing = ", ".join(sorted(set(SOURCE_TYPES) - names))
        raise ValueError(f"{csv_folder} holds no {SUMMARY_TABLE}.csv, and lacks {missing} to build it from")
    write_table(sm.recompute_summary(spark.table(SUMMARY_TABLE)), SUMMARY_TABLE, root)
    steps.append(("refresh_summary", SUMMARY_TABLE))

    summary = spark.table(SUMMARY_TABLE)
    profitable = write_table(sm.profitable_rows(summary), PROFITABLE_TABLE, root)
    write_csv(profitable, export_dir)
    steps.append(("profitable_rows", PROFITABLE_TABLE))

    for name, build in _analyses(summary, profitable).items():
        steps.append(("analysis" if _answered(spark, build, f"analysis_{name}", root) else "no_answer", f"analysis_{name}"))

    out = None
    for step, table in steps:
        stored = spark.range(1) if step == "no_answer" else spark.table(table)
        rows = F.lit(None).cast("bigint") if step == "no_answer" else F.count(F.lit(1))
        part = stored.agg(F.lit(step).alias("step"), F.lit(table).alias("table_name"), rows.alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def analyse_summary_csv(spark: SparkSession, csv_folder: str, root: str, export_dir: str) -> DataFrame:
    """The full run for a folder that holds only an exported summary,
    reported as ten headline (figure, value) rows: rows loaded and analysed,
    the mean margin of both sales cohorts with its interval, and the test of
    their difference.  Figures that the data cannot give are NULL."""
    run_full_analysis(spark, csv_folder, root, export_dir)
    count = F.count(F.lit(1)).cast("double")
    figures = [
        spark.table(SUMMARY_TABLE).agg(count.alias("rows_loaded")),
        spark.table(PROFITABLE_TABLE).agg(count.alias("rows_analysed")),
        spark.table("analysis_margin_confidence_intervals").agg(
            *[
                F.max(F.when(F.col("cohort") == cohort, F.col(part))).alias(f"{cohort}_{part}")
                for cohort in ("top", "low")
                for part in ("mean", "lower", "upper")
            ]
        ),
        spark.table("analysis_margin_welch_test").select(F.col("t").alias("t_statistic"), F.col("p").alias("p_value")),
    ]
    return reduce(DataFrame.unionByName, [f.unpivot([], f.columns, "figure", "value") for f in figures])
