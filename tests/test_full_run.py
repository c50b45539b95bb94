"""The full run on a folder that holds nothing but an exported summary."""

from __future__ import annotations

import tempfile

import pytest

from vendorlens.plans.full_run import analyse_summary_csv, run_full_analysis

#: Made-up totals of three products; one never sold, names are padded.
SUMMARY = """VendorNumber,VendorName,Brand,Description,PurchasePrice,ActualPrice,TotalPurchaseQuantity,\
TotalPurchaseDollars,TotalSalesQuantity,TotalSalesDollars,TotalSalesPrice,TotalExciseTax,FreightCost
1,"North Cellars  ",10,Red 750mL,5.00,8.00,100,500.00,80,640.00,64.00,8.00,20.00
1,"North Cellars  ",11,White 750mL,4.00,7.00,50,200.00,,,,,20.00
2,Hill Spirits,12," Gin 1L",10.00,15.00,10,100.00,10,150.00,30.00,1.50,
"""


def test_from_a_summary_without_volume(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{base}/vendor_sales_summary.csv", "w", encoding="utf-8") as file:
        file.write(SUMMARY)
    out = {r.table_name: (r.step, r.rows) for r in run_full_analysis(spark, base, f"{base}/tables", f"{base}/out").collect()}
    assert out["vendor_sales_summary"][1] == 3 and out["profitable_summary"] == ("profitable_rows", 2)
    assert out["analysis_summary_describe"][1] > 0 and out["analysis_top_vendors_by_sales"][1] == 2

    rows = {r.Brand: r for r in spark.table("vendor_sales_summary").collect()}
    red, white, gin = rows[10], rows[11], rows[12]
    assert (red.VendorName, gin.Description) == ("North Cellars", "Gin 1L")
    assert (red.GrossProfit, red.ProfitMargin, red.StockTurnover, red.SalesToPurchaseRatio) == (140, 21.875, 0.8, 1.28)
    assert (white.GrossProfit, white.ProfitMargin, white.TotalSalesDollars) == (0, 0, 0)
    assert gin.FreightCost == 0 and red.Volume == 0


def test_a_folder_without_summary_or_raw_tables_is_an_error(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{base}/vendor_sales_summary.csv", "w", encoding="utf-8") as file:
        file.write(SUMMARY)
    run_full_analysis(spark, base, f"{base}/tables", f"{base}/out")
    other = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{other}/purchases.csv", "w", encoding="utf-8") as file:
        file.write("VendorNumber,Brand\n1,2\n")
    with pytest.raises(ValueError, match="lacks purchase_prices, retail_sales, vendor_invoice"):
        run_full_analysis(spark, other, f"{other}/tables", f"{other}/out")


def test_equal_quantities_leave_the_other_analyses_alone(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = SUMMARY.splitlines()
    equal = [lines[0], *(f"{i},V{i},{i},D{i},5.00,8.00,100,{500 + i}.00,80,{640 + 9 * i}.00,64.00,8.00,20.00" for i in range(1, 4))]
    with open(f"{base}/vendor_sales_summary.csv", "w", encoding="utf-8") as file:
        file.write("\n".join(equal))
    figures = {r.figure: r.value for r in analyse_summary_csv(spark, base, f"{base}/tables", f"{base}/out").collect()}
    assert len(figures) == 10 and figures["rows_loaded"] == figures["rows_analysed"] == 3
    assert not spark.catalog.tableExists("analysis_order_size_buckets")
    assert spark.table("analysis_top_vendors_by_sales").count() == 3
