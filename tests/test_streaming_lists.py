"""Alerts for silent vendors and the list of most sold brands, against plain
computations over all rows, with stops and restarts between the batches."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
import uuid
from collections import Counter

from vendorlens.streaming import alerts, most_sold
from vendorlens.streaming import summaries as st

YEAR = dt.date(2025, 1, 1)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def plain_gaps(orders: set[tuple[int, int]], longest: int = 14) -> set[tuple]:
    latest, out = max(d for _, d in orders), set()
    for vendor in {v for v, _ in orders}:
        days = sorted(d for v, d in orders if v == vendor)
        for d, back in zip(days, [*days[1:], None]):
            n = (latest if back is None else back) - d
            if n > longest:
                out.add((vendor, d, back, n))
    return out


def test_one_alert_per_gap_over_restarts_and_late_orders(spark):
    landing, base, table = _folder(), _folder(), "order_days_" + uuid.uuid4().hex[:8]
    schema = "VendorNumber bigint, PODate date"
    waves = [
        [(1, 0), (2, 0), (2, 10), (1, 0)],
        [(2, 16)],  # vendor 1 falls silent
        [(2, 30), (2, 31), (1, 40)],  # comes back
        [(1, 9), (2, 50)],  # a late order moves the start of that gap
        [(1, 20), (1, 60)],  # another one splits it
    ]
    seen: set[tuple[int, int]] = set()
    raised: list[set] = []
    for i, wave in enumerate(waves):
        rows = [(v, YEAR + dt.timedelta(days=d)) for v, d in wave]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/w{i}")
        seen |= set(wave)
        stream = st.read_stream(spark, f"{landing}/*", schema)
        out = alerts.watch_vendors(stream, table, f"{base}/tables", f"{base}/checkpoint")
        number = lambda d: d and (d - YEAR).days
        got = {(r.VendorNumber, number(r.silent_since), number(r.back_on), r.silent_days) for r in out.collect()}
        assert got == plain_gaps(seen)
        log = spark.table(f"{table}_alerts").collect() if spark.catalog.tableExists(f"{table}_alerts") else []
        assert len(log) == len({(r.VendorNumber, r.silent_since) for r in log})
        raised.append({(r.VendorNumber, number(r.silent_since), number(r.raised_on)) for r in log})
    assert raised[:3] == [set(), {(1, 0, 16)}, {(1, 0, 16)}]
    assert raised[3] == {(1, 0, 16), (1, 9, 50), (2, 31, 50)}
    assert {(v, d) for v, d, *_ in plain_gaps(seen)} <= {(v, d) for v, d, _ in raised[4]}


def test_counters_stay_within_the_error(spark):
    draw = random.Random(6)
    most, exact, state = 20, Counter(), None
    for _ in range(6):
        sold = Counter()
        for _ in range(300):
            sold[min(int(draw.paretovariate(0.7)), 5000)] += draw.randint(1, 9)
        exact += sold
        state = most_sold.counters(state, spark.createDataFrame(list(sold.items()), "Brand bigint, units bigint"), most)
        state = spark.createDataFrame(state.collect(), "Brand bigint, units bigint")
    got = {r.Brand: r.units for r in state.collect()}
    whole = got.pop(None)
    assert whole == sum(exact.values()) and len(got) <= most
    assert all(0 <= exact[b] - got.get(b, 0) <= whole / (most + 1) for b in exact)


def test_most_sold_brands_over_restarts(spark):
    landing, base, table = _folder(), _folder(), "most_sold_" + uuid.uuid4().hex[:8]
    schema = "Brand bigint, SalesQuantity bigint"
    exact: Counter = Counter()
    for i in range(3):
        rows = [(1, 500), (2, 100 * i), (3, -4000), (None, 9), *[(100 + k, 1 + k % 2) for k in range(1000)]]
        spark.createDataFrame(rows, schema).write.parquet(f"{landing}/w{i}")
        exact.update({b: n for b, n in rows if b and n > 0})
        stream = st.read_stream(spark, f"{landing}/*", schema)
        out = most_sold.watch_sales(stream, table, f"{base}/tables", f"{base}/checkpoint", share=0.01)
        whole = sum(exact.values())
        assert {r.Brand: r.units for r in out.collect()} == {b: n for b, n in exact.items() if n >= 0.01 * whole}
    # A batch that runs again changes nothing.
    again = st.read_stream(spark, f"{landing}/*", schema)
    out = most_sold.watch_sales(again, table, f"{base}/tables", f"{base}/another_checkpoint", share=0.01)
    assert {r.Brand: r.units for r in out.collect()}[1] == 1500
