"""Order-level views of purchasing: invoices against order lines, and how
fast vendors deliver and get paid.

Purchase lines are first reduced to one row per purchase order (an order
has one vendor and one set of dates), with partial aggregation before the
shuffle; invoices are one row per order once exact copies are merged.
Both sides of every join are therefore order-sized, never line-sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_lines(purchases: DataFrame) -> DataFrame:
    """One row per purchase order: its vendor, line count and totals."""
    return purchases.groupBy("PONumber").agg(
        F.min("VendorNumber").alias("VendorNumber"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").cast("bigint").alias("line_quantity"),
        F.sum("Dollars").cast("decimal(25,2)").alias("line_dollars"),
    )


def order_invoices(vendor_invoice: DataFrame) -> DataFrame:
    """One row per invoiced order; copies of an invoice are identical, so
    they are merged and counted."""
    return vendor_invoice.groupBy("PONumber").agg(
        F.min("VendorNumber").alias("invoice_vendor"),
        F.count(F.lit(1)).alias("invoice_copies"),
        F.max("Quantity").cast("bigint").alias("invoice_quantity"),
        F.max("Dollars").cast("decimal(15,2)").alias("invoice_dollars"),
    )


def invoice_reconciliation(purchases: DataFrame, vendor_invoice: DataFrame) -> DataFrame:
    """Every purchase order with its line totals next to its invoice.

    status is 'match' when the invoice's units and dollars equal the sums
    of the order's lines, 'mismatch' when either differs (for instance
    because a line was repeated), 'no_invoice' for orders never invoiced
    and 'no_lines' for invoices without purchase lines.  The gaps are the
    invoice minus the lines.
    """
    lines = order_lines(purchases)
    invoices = order_invoices(vendor_invoice)
    both = lines.join(invoices, "PONumber", "full_outer")
    status = (
        F.when(F.col("invoice_copies").isNull(), F.lit("no_invoice"))
        .when(F.col("lines").isNull(), F.lit("no_lines"))
        .when(
            F.col("invoice_quantity").eqNullSafe(F.col("line_quantity"))
            & F.col("invoice_dollars").eqNullSafe(F.col("line_dollars")),
            F.lit("match"),
        )
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        "PONumber",
        F.coalesce("VendorNumber", "invoice_vendor").alias("VendorNumber"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        "line_quantity",
        "line_dollars",
        F.coalesce(F.col("invoice_copies"), F.lit(0)).cast("bigint").alias("invoice_copies"),
        "invoice_quantity",
        "invoice_dollars",
        (F.col("invoice_quantity") - F.col("line_quantity")).cast("bigint").alias("quantity_gap"),
        (F.col("invoice_dollars") - F.col("line_dollars")).cast("decimal(26,2)").alias("dollars_gap"),
        status.alias("status"),
    )


def vendor_lead_times(purchases: DataFrame) -> DataFrame:
    """Per vendor: orders, mean and longest days from order to receipt,
    paid and unpaid orders, and mean days from invoice to payment over the
    paid orders."""
    orders = purchases.groupBy("VendorNumber", "PONumber").agg(
        F.min("PODate").alias("po"),
        F.min("ReceivingDate").alias("received"),
        F.min("InvoiceDate").alias("invoiced"),
        F.min("PayDate").alias("paid"),
    )
    receipt = F.datediff("received", "po")
    payment = F.datediff("paid", "invoiced")
    return orders.groupBy("VendorNumber").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(receipt).alias("mean_receipt_days"),
        F.max(receipt).alias("max_receipt_days"),
        F.count("paid").alias("paid_orders"),
        F.count_if(F.col("paid").isNull()).alias("unpaid_orders"),
        F.avg(payment).alias("mean_payment_days"),
    )
