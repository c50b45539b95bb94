"""Margins, stock costs, brand sets, name matches and level shifts on small
tables worked by hand or by plain search."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations
from math import prod

import duckdb
import pytest

from tests.conftest import sf_dir
from vendorlens.operators import baskets, costing, names, shifts
from vendorlens.plans import jobs


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(f"2025-{text}")


SALES = "Store bigint, Brand bigint, VendorNo bigint, SalesDate date, SalesQuantity bigint, SalesDollars decimal(15,2)"
PURCHASES = (
    "VendorNumber bigint, Brand bigint, PODate date, ReceivingDate date, PurchasePrice decimal(10,2), "
    "Quantity bigint, Dollars decimal(15,2)"
)


def test_margin_takes_the_latest_earlier_price_of_the_vendor(spark):
    bought = [(5, 7, "03-01", "2.00"), (5, 7, "03-01", "2.50"), (5, 7, "03-10", "3.00"), (5, 7, "03-12", "0.00"), (6, 7, "01-01", "9.00")]
    prices = [(v, b, day(d), day(d), Decimal(p), 1, Decimal(p)) for v, b, d, p in bought]
    days = ["02-28", "03-01", "03-09", "03-10", "12-31", "12-31"]
    sold = [(1, 7, 5, day(d), 2, Decimal("5.50")) for d in days] + [(1, 8, 5, day("12-31"), 1, Decimal(1)), (1, 7, 4, day("12-31"), 1, Decimal(1))]
    out = costing.margin_at_price_in_force(spark.createDataFrame(sold, SALES), spark.createDataFrame(prices, PURCHASES))
    got = sorted(((r.VendorNo, r.Brand, r.SalesDate, r.price_date, r.unit_cost, r.margin_dollars) for r in out.collect()), key=str)
    old, new = (day("03-01"), Decimal("2.50"), Decimal("0.50")), (day("03-10"), Decimal("3.00"), Decimal("-0.50"))
    none = (None, None, None)
    want = [(5, 7, day(d), *p) for d, p in zip(days, [none, old, old, new, new, new])]
    assert got == sorted([*want, (5, 8, day("12-31"), *none), (4, 7, day("12-31"), *none)], key=str)


def test_oldest_units_are_sold_first(spark):
    begin = spark.createDataFrame([(7, 3), (7, 2), (7, 0), (8, 4)], "Brand bigint, onHand bigint")
    listed = spark.createDataFrame([(7, Decimal("1.00")), (7, Decimal("1.50"))], "Brand bigint, PurchasePrice decimal(10,2)")
    bought = [("02-02", 4, "12.00"), ("02-02", 2, "4.00"), ("01-05", 1, "0.00"), ("02-01", -9, "-9.00")]
    purchases = [(5, 7, day("01-01"), day(d), None, n, Decimal(x)) for d, n, x in bought]
    sold = [(7, "01-31", 4, "20"), (7, "01-02", 1, "5"), (7, "01-09", -3, "-15"), (7, "02-01", 4, "18"), (7, "03-01", 5, "25"), (8, "01-01", 2, "3")]
    sales = [(1, b, 5, day(d), n, Decimal(x)) for b, d, n, x in sold]
    out = costing.fifo_gross_profit(begin, listed, spark.createDataFrame(purchases, PURCHASES), spark.createDataFrame(sales, SALES))
    got = {(r.Brand, r.month): tuple(r)[2:] for r in out.collect()}
    assert got == {
        # Five opening units at the highest list price.
        (7, day("01-01")): (5, Decimal("25.00"), 5, 7.5, 17.5),
        # The free unit, two at 2.00 and one of those at 3.00 that came the same day.
        (7, day("02-01")): (4, Decimal("18.00"), 4, 7.0, 11.0),
        # Three are left for five sales.
        (7, day("03-01")): (5, Decimal("25.00"), 3, 9.0, None),
        (8, day("01-01")): (2, Decimal("3.00"), 0, 0.0, None),
    }


def plain_sets(orders: dict[int, set[int]], percent: int = 1) -> dict[tuple, tuple]:
    """Frequent sets of two or more brands, grown one brand at a time."""
    count = lambda s: sum(s <= o for o in orders.values())
    enough = lambda s: 100 * count(s) >= percent * len(orders)
    single = {b: count({b}) for b in set().union(*orders.values()) if enough({b})}
    found, last = {}, [frozenset({b}) for b in single]
    while last:
        last = [s for s in {s | {b} for s in last for b in single if b not in s} if enough(s)]
        found |= {tuple(sorted(s)): count(s) for s in last}
    n = len(orders)
    return {s: (c, c / n, c / n / prod(single[b] / n for b in s)) for s, c in found.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_brand_sets_equal_a_plain_search(spark, folder):
    orders: dict[int, set[int]] = {}
    for order, brand in duckdb.sql(f"SELECT PONumber, Brand FROM '{sf_dir(folder)}/purchases.parquet'").fetchall():
        orders.setdefault(order, set()).add(brand)
    got = {tuple(r.brands): (r.orders, r.support, r.lift) for r in jobs.brands_ordered_together(spark, sf_dir(folder)).collect()}
    want = plain_sets(orders)
    assert set(got) == set(want) and want
    assert all(got[s] == pytest.approx(want[s]) for s in want)


def test_brand_sets_at_the_exact_limit(spark):
    # 7 of 700 orders are 1%, though 0.01 * 700 is a little more than 7 in doubles.
    rows = [(i, 1 if i < 7 else 100 + i) for i in range(700)] + [(i, 2) for i in range(7)] + [(i, 3) for i in range(6)]
    table = spark.createDataFrame(rows * 2, "PONumber bigint, Brand bigint")
    got = baskets.brands_ordered_together(table).collect()
    assert [(r.brands, r.orders, r.lift) for r in got] == [([1, 2], 7, pytest.approx(100))]
    assert baskets.brands_ordered_together(table.limit(0)).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_names_equal_comparing_all(spark):
    draw = random.Random(4)
    known = {"", "a", "ab", "Ünal & Söhne", "abcd", "abce", "𝔘nal"} | {"".join(draw.choice("abé ") for _ in range(draw.randint(1, 14))) for _ in range(60)}
    told = {"", "x", "xyz", "wxyz"}
    for name in known:
        for _ in range(4):
            text = list(name)
            for _ in range(draw.randint(0, 5)):
                at = draw.randint(0, len(text))
                text[at : at + draw.randint(0, 1)] = draw.choice(["", "b", "é", "𝔘"])
            told.add("".join(text))
    spellings = spark.createDataFrame([(t,) for t in told] * 2 + [(None,)], "spelling string")
    names_ = spark.createDataFrame([(k,) for k in known] * 2 + [(None,)], "name string")
    got = {r.spelling: (r.edits, r.name) for r in names.nearest_names(spellings, names_).collect()}
    best = {t: min((edits(t, k), k) for k in known) for t in told}
    assert got == {t: b if b[0] <= 3 else (None, None) for t, b in best.items()}
    assert any(b[0] > 3 for b in best.values())


def weekly(spark, series: dict[int, list[int]]):
    rows = [(b, day("01-01") + dt.timedelta(days=7 * w + w % 7), u) for b, units in series.items() for w, u in enumerate(units)]
    return spark.createDataFrame(rows + [(999, day("01-01"), 0), (999, day("03-11"), 1)], "Brand bigint, SalesDate date, SalesQuantity bigint")


def test_planted_shifts_are_found_and_steady_series_left_alone(spark):
    series = {1: [10] * 5 + [30] * 5, 2: [7] * 10, 3: [9, 11] * 5, 4: [0, 0, 8, 8, 8, 8, 8, 8, 8, 8], 5: [5, 5, 5, 5, 0, 5, 5, 5, 5, 5][::-1]}
    got = {r.Brand: r for r in shifts.demand_level_shifts(weekly(spark, series)).collect()}
    # Ten weeks end on 11 March, so the first one starts on 1 January.
    assert got[1].shift_week == day("02-05") and (got[1].mean_before, got[1].mean_after, got[1].explained) == (10, 30, 1)
    assert got[1].shifted and not got[3].shifted and got[3].explained < 0.05
    assert (got[2].explained, got[2].shifted, got[2].shift_week) == (None, False, day("01-29"))
    assert got[4].shift_week == day("01-29") and got[4].mean_before == 4
    assert set(got) == {1, 2, 3, 4, 5, 999}
    short = weekly(spark, {1: [1] * 7}).where("Brand = 1")
    assert shifts.demand_level_shifts(short).count() == 0 == shifts.demand_level_shifts(short.limit(0)).count()
