"""Runnable jobs: one function per question, each taking a SparkSession
and the folder holding the raw Parquet tables.

Every job reads the raw tables, builds what it needs lazily and returns
a DataFrame; nothing is collected.  Jobs that must leave something behind
(a stored table, a CSV export, a quarantine table) write it below the
session's store root and return the stored rows.

Production runs that answer many questions at once should use
``vendorlens.plans.full_run``, which stores the summary once and reads it
back for every analysis instead of rebuilding it per question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.functions.expressions import composed, strip_text
from vendorlens.operators import baskets, costing, dashboard, inference, models, planning, profiling, quality, shifts, stock_days
from vendorlens.operators import summary as sm
from vendorlens.operators.quantiles import approx_quantiles, every_level, exact_quantiles
from vendorlens.plans import analyses
from vendorlens.session import materialize, store_root
from vendorlens.sources.storage import location, write_table
from vendorlens.sources.tables import RAW_TABLES, read_raw_tables, read_sources, read_table

SUMMARY_TABLE = "vendor_sales_summary"


def summary_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """S, the cleaned vendor-by-brand summary of the raw tables, as a lazy
    plan (for jobs that read it once)."""
    src = read_sources(spark, data_dir)
    return sm.vendor_summary(src.purchases, src.purchase_prices, src.sales, src.vendor_invoice)


def profitable_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """P, the profitable summary rows every analysis starts from (lazy)."""
    return sm.profitable_rows(summary_of(spark, data_dir))


def shared_summary_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """S for jobs that read it in several branches (thresholds, then the
    rows they apply to): materialized once in the shared checkpoint folder
    so the branches do not each rebuild it.  S is an aggregate, far
    smaller than its inputs."""
    return materialize(summary_of(spark, data_dir))


def shared_profitable_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """P for jobs that read it in several branches."""
    return materialize(profitable_of(spark, data_dir))


# -- summary building blocks -------------------------------------------------


def freight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.freight_summary(read_table(spark, data_dir, "vendor_invoice"))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.sales_summary(read_table(spark, data_dir, "retail_sales"))


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.purchase_summary(
        read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "purchase_prices")
    )


def build_vendor_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build S and store it as table vendor_sales_summary, replacing it."""
    src = read_sources(spark, data_dir)
    summary = sm.vendor_summary(src.purchases, src.purchase_prices, src.sales, src.vendor_invoice)
    return write_table(summary, SUMMARY_TABLE, root or store_root(spark), key="VendorNumber, Brand")


def clean_summary_derive_first(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir)
    raw = sm.raw_summary(src.purchases, src.purchase_prices, src.sales, src.vendor_invoice)
    return sm.clean_summary_derive_first(raw)


def export_profitable_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write P as a CSV folder with a header (replacing it) and return P."""
    from vendorlens.sources.csv_files import write_csv

    profitable = shared_profitable_of(spark, data_dir)
    write_csv(profitable, out_dir or location(store_root(spark), "exports/profitable_summary"))
    return profitable


# -- analyses over P -----------------------------------------------------------


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.brand_performance(profitable_of(spark, data_dir))


def promotion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.promotion_candidates(shared_profitable_of(spark, data_dir))


def low_sales_brands(spark: SparkSession, data_dir: str, cap: float = 10_000) -> DataFrame:
    return analyses.low_sales_brands(profitable_of(spark, data_dir), cap)


def top_vendors_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_vendors_by_sales(profitable_of(spark, data_dir))


def top_vendors_by_normalized_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``top_vendors_by_sales``, with spellings of a vendor's name that
    differ in padding or in how accents are encoded taken as one name."""
    src = read_sources(spark, data_dir)
    bought = sm.purchase_line_totals(src.purchases)
    # Names change on summed lines; the summary then sums equal keys again.
    bought = bought.withColumn("VendorName", strip_text(composed(F.col("VendorName"))))
    summary = sm.join_summary(
        sm.purchase_summary_from_totals(bought, src.purchase_prices),
        sm.sales_summary(src.sales),
        sm.freight_summary(src.vendor_invoice),
    )
    return analyses.top_vendors_by_sales(sm.profitable_rows(sm.clean_summary(summary)))


def top_brands_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_brands_by_sales(profitable_of(spark, data_dir))


def vendor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.vendor_totals(profitable_of(spark, data_dir))


def vendor_purchase_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.vendor_purchase_contribution(shared_profitable_of(spark, data_dir))


def top_vendor_share_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_vendor_share_with_other(shared_profitable_of(spark, data_dir))


def order_size_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.order_size_buckets(shared_profitable_of(spark, data_dir))


def bulk_purchase_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.bulk_purchase_effect(shared_profitable_of(spark, data_dir))


def unit_price_box_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.unit_price_box_by_order_size(shared_profitable_of(spark, data_dir))


def low_turnover_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.low_turnover_vendors(summary_of(spark, data_dir))


def unsold_capital_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.unsold_capital_by_vendor(profitable_of(spark, data_dir))


def total_unsold_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.total_unsold_capital(profitable_of(spark, data_dir))


# -- statistics over P -----------------------------------------------------------


def sales_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.sales_cohorts(shared_profitable_of(spark, data_dir))


def margin_confidence_intervals(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    return inference.margin_confidence_intervals(shared_profitable_of(spark, data_dir), confidence)


def margin_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.margin_welch_test(shared_profitable_of(spark, data_dir))


def cohort_margin_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.cohort_margin_histograms(shared_profitable_of(spark, data_dir))


DEFAULT_MEASURES = ("TotalSalesDollars", "ProfitMargin", "TotalPurchaseQuantity", "StockTurnover")
DEFAULT_LEVELS = (0.15, 0.25, 1 / 3, 0.5, 2 / 3, 0.75, 0.85)


def summary_exact_quantiles(
    spark: SparkSession,
    data_dir: str,
    measures=DEFAULT_MEASURES,
    levels=DEFAULT_LEVELS,
) -> DataFrame:
    long = profiling.to_long(shared_profitable_of(spark, data_dir), list(measures), name="measure")
    found = exact_quantiles(long, "value", list(levels), ["measure"])
    return every_level(found, levels, "measure", measures).select("measure", "level", "value")


def approx_sales_cohort_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    found = approx_quantiles(profitable_of(spark, data_dir), "TotalSalesDollars", [0.25, 0.75])
    return every_level(found, [0.25, 0.75])


def approx_summary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = shared_summary_of(spark, data_dir)
    cols = sm.NUMERIC_SUMMARY_COLUMNS
    long = profiling.to_long(s, cols)
    long = long.withColumn("value", F.when(F.abs("value") != float("inf"), F.col("value")))
    approx = approx_quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"])
    grid = spark.createDataFrame(
        [(c, q) for c in cols for q in (0.25, 0.5, 0.75)], "column_name string, level double"
    )
    return grid.join(approx, ["column_name", "level"], "left")


def approx_distinct_brands_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_per_key(read_table(spark, data_dir, "retail_sales"), "VendorNo", "Brand")


def bulk_discount_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.bulk_discount_regression(profitable_of(spark, data_dir))


def vendor_kpi_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return models.vendor_kpi_clusters(shared_profitable_of(spark, data_dir), k)


# -- profiles ----------------------------------------------------------------


def summary_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shape(summary_of(spark, data_dir))


def summary_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(summary_of(spark, data_dir))


def summary_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe(shared_summary_of(spark, data_dir), sm.NUMERIC_SUMMARY_COLUMNS)


def summary_column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_modes(shared_summary_of(spark, data_dir), sm.NUMERIC_SUMMARY_COLUMNS, sm.TEXT_SUMMARY_COLUMNS)


def top_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_value_counts(profitable_of(spark, data_dir), ["VendorName", "Description"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    # Materialized first: the 136-pair projection is planned over stored
    # rows instead of the whole summary plan.
    return profiling.correlation_matrix(shared_profitable_of(spark, data_dir), sm.NUMERIC_SUMMARY_COLUMNS)


def _staged_long(spark: SparkSession, data_dir: str) -> DataFrame:
    s = shared_summary_of(spark, data_dir)
    both = s.withColumn("stage", F.lit("all")).unionByName(
        sm.profitable_rows(s).withColumn("stage", F.lit("profitable"))
    )
    return profiling.finite_long(both, sm.NUMERIC_SUMMARY_COLUMNS, ["stage"])


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram(_staged_long(spark, data_dir), ["stage", "column_name"])


def kernel_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.kernel_density(_staged_long(spark, data_dir), ["stage", "column_name"])


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    long = profiling.finite_long(shared_summary_of(spark, data_dir), sm.NUMERIC_SUMMARY_COLUMNS)
    return profiling.box_stats(long, ["column_name"])


def box_plot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    long = profiling.finite_long(shared_summary_of(spark, data_dir), sm.NUMERIC_SUMMARY_COLUMNS)
    return profiling.box_outliers(long, ["column_name"])


# -- data quality and drill-downs ---------------------------------------------


def summary_duplicate_keys(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Declare the typed summary table if it does not exist, then report
    the (VendorNumber, Brand) keys on more than one summary row."""
    from vendorlens.sources.storage import create_typed_table

    create_typed_table(spark, SUMMARY_TABLE, sm.SUMMARY_TYPES, root or store_root(spark), "VendorNumber, Brand")
    return quality.duplicate_summary_keys(summary_of(spark, data_dir))


def validate_volume_text(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the price-list rows whose Volume is not a number in a
    quarantine table and return them, and store whether the list passed in
    table ``price_list_volume_check``."""
    prices = read_table(spark, data_dir, "purchase_prices")
    root = root or store_root(spark)
    rejected = write_table(quality.invalid_volume_rows(prices), "price_list_volume_quarantine", root)
    verdict = rejected.agg((F.count(F.lit(1)) == 0).alias("passed"), F.count(F.lit(1)).alias("rejected_rows"))
    write_table(verdict, "price_list_volume_check", root)
    return rejected


def purchases_excluded_from_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    excluded = quality.purchases_excluded_from_summary(
        read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "purchase_prices")
    )
    return write_table(excluded, "purchases_excluded_quarantine", root or store_root(spark))


def distinct_volume_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_values(read_table(spark, data_dir, "purchase_prices"), "Volume")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the six raw tables as stored."""
    out = None
    for name in RAW_TABLES:
        part = read_table(spark, data_dir, name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        out = part if out is None else out.unionByName(part)
    return out


def _busiest_vendor(spark: SparkSession, data_dir: str) -> int:
    # One scalar: the vendor number with the most sales rows.
    return quality.busiest_sales_vendor(read_table(spark, data_dir, "retail_sales")).first()[0]


def vendor_lookup(spark: SparkSession, data_dir: str, vendor: int | None = None) -> DataFrame:
    v = vendor if vendor is not None else _busiest_vendor(spark, data_dir)
    src = read_sources(spark, data_dir)
    return quality.vendor_lookup(src.purchases, src.purchase_prices, src.vendor_invoice, src.sales, v)


def vendor_purchases_by_brand(spark: SparkSession, data_dir: str, vendor: int | None = None) -> DataFrame:
    v = vendor if vendor is not None else _busiest_vendor(spark, data_dir)
    return quality.vendor_purchases_by_brand(read_table(spark, data_dir, "purchases"), v)


def vendor_purchases_by_order(spark: SparkSession, data_dir: str, vendor: int | None = None) -> DataFrame:
    v = vendor if vendor is not None else _busiest_vendor(spark, data_dir)
    return quality.vendor_purchases_by_order(read_table(spark, data_dir, "purchases"), v)


def vendor_sales_by_brand(spark: SparkSession, data_dir: str, vendor: int | None = None) -> DataFrame:
    v = vendor if vendor is not None else _busiest_vendor(spark, data_dir)
    return quality.vendor_sales_by_brand(read_table(spark, data_dir, "retail_sales"), v)


# -- stock and planning --------------------------------------------------------


def reconcile_store_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.reconcile_store_stock(
        *[read_table(spark, data_dir, t) for t in ("begin_inventory", "end_inventory", "purchases", "retail_sales")]
    )


def plan_store_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.plan_store_reorders(
        *[read_table(spark, data_dir, t) for t in ("retail_sales", "end_inventory", "purchases")]
    )


def purchase_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.purchase_price_changes(read_table(spark, data_dir, "purchases"))


def forecast_brand_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.forecast_brand_demand(read_table(spark, data_dir, "retail_sales"))


def demand_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return shifts.demand_level_shifts(read_table(spark, data_dir, "retail_sales"))


# -- margins, totals and baskets ----------------------------------------------


def margin_at_price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    return costing.margin_at_price_in_force(
        read_table(spark, data_dir, "retail_sales"), read_table(spark, data_dir, "purchases")
    )


def fifo_gross_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ("begin_inventory", "purchase_prices", "purchases", "retail_sales")
    return costing.fifo_gross_profit(*[read_table(spark, data_dir, t) for t in tables])


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_totals(read_table(spark, data_dir, "retail_sales"), read_table(spark, data_dir, "purchases"))


def brands_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.brands_ordered_together(read_table(spark, data_dir, "purchases"))


def find_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ("begin_inventory", "end_inventory", "purchases", "retail_sales")
    return stock_days.find_stockouts(*[read_table(spark, data_dir, t) for t in tables])


def plan_store_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_days.plan_store_transfers(read_table(spark, data_dir, "end_inventory"), read_table(spark, data_dir, "retail_sales"))


def explain_sales_change(spark: SparkSession, data_dir: str) -> DataFrame:
    from vendorlens.operators import trends

    return trends.explain_sales_change(read_table(spark, data_dir, "retail_sales"))


def check_raw_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Failing rows per table and check; the rows themselves are stored as
    ``raw_tables_quarantine``."""
    failing = quality.failing_rows(read_raw_tables(spark, data_dir))
    return quality.failed_counts(write_table(failing, "raw_tables_quarantine", root or store_root(spark)))


# -- orders ------------------------------------------------------------------


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    from vendorlens.operators import orders

    return orders.invoice_reconciliation(
        read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "vendor_invoice")
    )


def vendor_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    from vendorlens.operators import orders

    return orders.vendor_lead_times(read_table(spark, data_dir, "purchases"))


def freight_share_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    from vendorlens.operators import trends

    return trends.freight_share_by_vendor(
        read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "vendor_invoice")
    )


def vendor_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    from vendorlens.operators import trends

    return trends.vendor_monthly_trend(
        read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "retail_sales")
    )


def store_stock_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    from vendorlens.operators import trends

    return trends.store_stock_turnover(
        read_table(spark, data_dir, "retail_sales"),
        read_table(spark, data_dir, "begin_inventory"),
        read_table(spark, data_dir, "end_inventory"),
    )
