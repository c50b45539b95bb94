"""SQL statements of what the jobs return, written for DuckDB over the raw
tables registered as views under their own names.

They state the results independently of the Spark plans (joining line by
line, ranking with window functions, quantiles by row numbers) and are
used by the tests to check the jobs.  Floating-point results are compared
with a tolerance; text and decimals exactly.
"""

from __future__ import annotations

from vendorlens.sources.tables import RAW_TABLES

# Characters stripped from both ends of names: Unicode white space and the
# ASCII information separators (RE2 syntax).
_EDGE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_EDGE}+|{_EDGE}+$', '', 'g')"


def _div(n: str, d: str) -> str:
    """n / d as double: signed infinity for x / 0, NULL for 0 / 0."""
    return (
        f"(CASE WHEN ({n}) IS NULL OR ({d}) IS NULL THEN NULL "
        f"WHEN CAST({d} AS DOUBLE) <> 0 THEN CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) "
        f"WHEN ({n}) > 0 THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN ({n}) < 0 THEN CAST('-Infinity' AS DOUBLE) END)"
    )


def _label(x: str) -> str:
    v = f"CAST({x} AS DOUBLE)"
    return (
        f"(CASE WHEN {v} IS NULL THEN NULL "
        f"WHEN {v} >= 1000000 THEN printf('%.2f', {v} / 1000000) || 'M' "
        f"WHEN {v} >= 1000 THEN printf('%.2f', {v} / 1000) || 'K' "
        f"ELSE regexp_replace(printf('%.2f', {v}), '(\\.[0-9])0$', '\\1') END)"
    )


def _volume(expr: str) -> str:
    t = f"trim({_strip(expr)})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({t} AS DOUBLE) END)"
    )


FREIGHT_SUMMARY_SQL = """
SELECT VendorNumber, CAST(SUM(Freight) AS DECIMAL(25,2)) AS FreightCost
FROM vendor_invoice GROUP BY VendorNumber
"""

SALES_SUMMARY_SQL = """
SELECT VendorNo, Brand,
       CAST(SUM(SalesQuantity) AS BIGINT) AS TotalSalesQuantity,
       CAST(SUM(SalesDollars) AS DECIMAL(25,2)) AS TotalSalesDollars,
       CAST(SUM(SalesPrice) AS DECIMAL(20,2)) AS TotalSalesPrice,
       CAST(SUM(ExciseTax) AS DECIMAL(25,2)) AS TotalExciseTax
FROM retail_sales GROUP BY VendorNo, Brand
"""

# Lines are summed first; a brand listed n times on equal terms counts n times.
PURCHASE_SUMMARY_SQL = """
WITH bought AS (
    SELECT VendorNumber, VendorName, Brand, Description, PurchasePrice, SUM(Quantity) AS units, SUM(Dollars) AS cost
    FROM purchases WHERE PurchasePrice > 0 GROUP BY ALL
), terms AS (
    SELECT Brand, Price AS ActualPrice, Volume, COUNT(*) AS listings FROM purchase_prices GROUP BY ALL
)
SELECT VendorNumber, VendorName, Brand, Description, PurchasePrice, ActualPrice, Volume,
       CAST(units * listings AS BIGINT) AS TotalPurchaseQuantity,
       CAST(cost * listings AS DECIMAL(25,2)) AS TotalPurchaseDollars
FROM bought JOIN terms USING (Brand)
"""

# The 14-column summary before cleaning.
RAW_SUMMARY_SQL = f"""
FROM ({PURCHASE_SUMMARY_SQL})
LEFT JOIN (SELECT * RENAME (VendorNo AS VendorNumber) FROM ({SALES_SUMMARY_SQL})) USING (VendorNumber, Brand)
LEFT JOIN ({FREIGHT_SUMMARY_SQL}) USING (VendorNumber)
"""

_FILLED = f"""
SELECT VendorNumber, {_strip('VendorName')} AS VendorName, Brand, {_strip('Description')} AS Description,
       COALESCE(PurchasePrice, 0) AS PurchasePrice, COALESCE(ActualPrice, 0) AS ActualPrice,
       COALESCE({_volume('Volume')}, 0) AS Volume,
       COALESCE(TotalPurchaseQuantity, 0) AS TotalPurchaseQuantity,
       COALESCE(TotalPurchaseDollars, 0) AS TotalPurchaseDollars,
       COALESCE(TotalSalesQuantity, 0) AS TotalSalesQuantity,
       COALESCE(TotalSalesDollars, 0) AS TotalSalesDollars,
       COALESCE(TotalSalesPrice, 0) AS TotalSalesPrice,
       COALESCE(TotalExciseTax, 0) AS TotalExciseTax,
       COALESCE(FreightCost, 0) AS FreightCost
FROM ({RAW_SUMMARY_SQL})
"""

# S: the cleaned vendor summary (fill first, then derive).
VENDOR_SUMMARY_SQL = f"""
SELECT VendorNumber, VendorName, Brand, Description, PurchasePrice, ActualPrice, Volume,
       TotalPurchaseQuantity, TotalPurchaseDollars, TotalSalesQuantity, TotalSalesDollars,
       TotalSalesPrice, TotalExciseTax, FreightCost,
       CAST(TotalSalesDollars - TotalPurchaseDollars AS DECIMAL(26,2)) AS GrossProfit,
       {_div('TotalSalesDollars - TotalPurchaseDollars', 'TotalSalesDollars')} * 100 AS ProfitMargin,
       {_div('TotalSalesQuantity', 'TotalPurchaseQuantity')} AS StockTurnover,
       {_div('TotalSalesDollars', 'TotalPurchaseDollars')} AS SalesToPurchaseRatio
FROM ({_FILLED})
"""

# The exploration's variant: derive from the raw totals, then fill.
SUMMARY_DERIVED_FIRST_SQL = f"""
SELECT VendorNumber, {_strip('VendorName')} AS VendorName, Brand, {_strip('Description')} AS Description,
       COALESCE(PurchasePrice, 0) AS PurchasePrice, COALESCE(ActualPrice, 0) AS ActualPrice,
       COALESCE({_volume('Volume')}, 0) AS Volume,
       COALESCE(TotalPurchaseQuantity, 0) AS TotalPurchaseQuantity,
       COALESCE(TotalPurchaseDollars, 0) AS TotalPurchaseDollars,
       COALESCE(TotalSalesQuantity, 0) AS TotalSalesQuantity,
       COALESCE(TotalSalesDollars, 0) AS TotalSalesDollars,
       COALESCE(TotalSalesPrice, 0) AS TotalSalesPrice,
       COALESCE(TotalExciseTax, 0) AS TotalExciseTax,
       COALESCE(FreightCost, 0) AS FreightCost,
       COALESCE(CAST(TotalSalesDollars - TotalPurchaseDollars AS DECIMAL(26,2)), 0) AS GrossProfit,
       COALESCE({_div('TotalSalesDollars - TotalPurchaseDollars', 'TotalSalesDollars')} * 100, 0) AS ProfitMargin,
       COALESCE({_div('TotalSalesQuantity', 'TotalPurchaseQuantity')}, 0) AS StockTurnover,
       COALESCE({_div('TotalSalesDollars', 'TotalPurchaseDollars')}, 0) AS SalesToPurchaseRatio
FROM ({RAW_SUMMARY_SQL})
"""

# The stored summary re-cleaned in place: KPIs that were 0 / 0 become 0.
REFRESHED_SUMMARY_SQL = f"""
SELECT * REPLACE (COALESCE(ProfitMargin, 0) AS ProfitMargin, COALESCE(StockTurnover, 0) AS StockTurnover,
                  COALESCE(SalesToPurchaseRatio, 0) AS SalesToPurchaseRatio)
FROM ({VENDOR_SUMMARY_SQL})
"""

# P: the profitable summary rows.
PROFITABLE_ROWS_SQL = f"""
SELECT * FROM ({VENDOR_SUMMARY_SQL})
WHERE GrossProfit > 0 AND ProfitMargin > 0 AND TotalSalesQuantity > 0
"""

BRAND_PERFORMANCE_SQL = f"""
SELECT Description, CAST(SUM(TotalSalesDollars) AS DECIMAL(35,2)) AS TotalSalesDollars,
       AVG(ProfitMargin) AS ProfitMargin
FROM ({PROFITABLE_ROWS_SQL}) WHERE Description IS NOT NULL GROUP BY Description
"""

PROMOTION_CANDIDATES_SQL = f"""
WITH b AS ({BRAND_PERFORMANCE_SQL}),
t AS (SELECT quantile_cont(CAST(TotalSalesDollars AS DOUBLE), 0.15) AS sales_threshold,
             quantile_cont(ProfitMargin, 0.85) AS margin_threshold FROM b)
SELECT CAST(row_number() OVER (ORDER BY TotalSalesDollars, Description) AS INTEGER) AS rank,
       Description, TotalSalesDollars, ProfitMargin, sales_threshold, margin_threshold
FROM b, t
WHERE TotalSalesDollars <= sales_threshold AND ProfitMargin >= margin_threshold
"""

LOW_SALES_BRANDS_SQL = f"SELECT * FROM ({BRAND_PERFORMANCE_SQL}) WHERE TotalSalesDollars < 10000"


def _top_sales(key: str) -> str:
    return f"""
WITH g AS (SELECT {key}, CAST(SUM(TotalSalesDollars) AS DECIMAL(35,2)) AS TotalSalesDollars
           FROM ({PROFITABLE_ROWS_SQL}) WHERE {key} IS NOT NULL GROUP BY {key}),
r AS (SELECT *, row_number() OVER (ORDER BY TotalSalesDollars DESC, {key}) AS rn FROM g)
SELECT CAST(rn AS INTEGER) AS rank, {key}, TotalSalesDollars, {_label('TotalSalesDollars')} AS label
FROM r WHERE rn <= 10
"""


TOP_VENDORS_BY_SALES_SQL = _top_sales("VendorName")
TOP_BRANDS_BY_SALES_SQL = _top_sales("Description")

VENDOR_TOTALS_SQL = f"""
SELECT VendorName, CAST(SUM(TotalPurchaseDollars) AS DECIMAL(35,2)) AS TotalPurchaseDollars,
       CAST(SUM(GrossProfit) AS DECIMAL(36,2)) AS GrossProfit,
       CAST(SUM(TotalSalesDollars) AS DECIMAL(35,2)) AS TotalSalesDollars
FROM ({PROFITABLE_ROWS_SQL}) WHERE VendorName IS NOT NULL GROUP BY VendorName
"""

VENDOR_PURCHASE_CONTRIBUTION_SQL = f"""
WITH v AS ({VENDOR_TOTALS_SQL}),
s AS (SELECT v.*, {_div('v.TotalPurchaseDollars', '(SELECT SUM(TotalPurchaseDollars) FROM v)')} * 100 AS share FROM v),
r AS (SELECT VendorName,
             round_even(CAST(TotalPurchaseDollars AS DOUBLE) * 100, 0) / 100 AS TotalPurchaseDollars,
             round_even(CAST(GrossProfit AS DOUBLE) * 100, 0) / 100 AS GrossProfit,
             round_even(CAST(TotalSalesDollars AS DOUBLE) * 100, 0) / 100 AS TotalSalesDollars,
             round_even(share * 100, 0) / 100 AS PurchaseContributionPct FROM s),
k AS (SELECT *, row_number() OVER (ORDER BY TotalPurchaseDollars DESC, VendorName) AS rn FROM r)
SELECT CAST(rn AS INTEGER) AS rank, VendorName, TotalPurchaseDollars, GrossProfit, TotalSalesDollars,
       PurchaseContributionPct,
       SUM(PurchaseContributionPct) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS CumulativeContributionPct,
       {_label('TotalPurchaseDollars')} AS purchase_label, {_label('GrossProfit')} AS profit_label,
       {_label('TotalSalesDollars')} AS sales_label
FROM k WHERE rn <= 10
"""

TOP_VENDOR_SHARE_WITH_OTHER_SQL = f"""
WITH t AS ({VENDOR_PURCHASE_CONTRIBUTION_SQL})
SELECT rank, VendorName, PurchaseContributionPct FROM t
UNION ALL
SELECT CAST(COALESCE(MAX(rank), 0) + 1 AS INTEGER), 'Other Vendors', 100 - COALESCE(SUM(PurchaseContributionPct), 0) FROM t
"""

ORDER_SIZE_BUCKETS_SQL = f"""
WITH p AS ({PROFITABLE_ROWS_SQL}),
e AS (SELECT quantile_cont(CAST(TotalPurchaseQuantity AS DOUBLE), 1.0/3) AS e1,
             quantile_cont(CAST(TotalPurchaseQuantity AS DOUBLE), 2.0/3) AS e2 FROM p)
SELECT VendorNumber, VendorName, Brand, PurchasePrice, TotalPurchaseQuantity,
       {_div('TotalPurchaseDollars', 'TotalPurchaseQuantity')} AS UnitPurchasePrice,
       CASE WHEN TotalPurchaseQuantity <= e1 THEN 'Small' WHEN TotalPurchaseQuantity <= e2 THEN 'Medium'
            ELSE 'Large' END AS OrderSize
FROM p, e
"""

BULK_PURCHASE_EFFECT_SQL = f"""
WITH b AS ({ORDER_SIZE_BUCKETS_SQL}),
l AS (SELECT * FROM (VALUES ('Small', 1), ('Medium', 2), ('Large', 3)) v(OrderSize, ordinal))
SELECT l.OrderSize, CAST(l.ordinal AS INTEGER) AS ordinal, CAST(COUNT(b.OrderSize) AS BIGINT) AS rows,
       AVG(b.UnitPurchasePrice) AS mean_unit_price
FROM l LEFT JOIN b ON b.OrderSize = l.OrderSize GROUP BY l.OrderSize, l.ordinal
"""

LOW_TURNOVER_VENDORS_SQL = f"""
WITH m AS (SELECT VendorName, AVG(StockTurnover) AS StockTurnover FROM ({VENDOR_SUMMARY_SQL})
           WHERE StockTurnover < 1 AND VendorName IS NOT NULL GROUP BY VendorName),
r AS (SELECT *, row_number() OVER (ORDER BY StockTurnover, VendorName) AS rn FROM m)
SELECT CAST(rn AS INTEGER) AS rank, VendorName, StockTurnover FROM r WHERE rn <= 10
"""

_UNSOLD = "(TotalPurchaseQuantity - TotalSalesQuantity) * PurchasePrice"

UNSOLD_CAPITAL_BY_VENDOR_SQL = f"""
WITH v AS (SELECT VendorName, CAST(SUM({_UNSOLD}) AS DECIMAL(38,2)) AS UnsoldInventoryValue
           FROM ({PROFITABLE_ROWS_SQL}) WHERE VendorName IS NOT NULL GROUP BY VendorName),
r AS (SELECT *, row_number() OVER (ORDER BY UnsoldInventoryValue DESC, VendorName) AS rn FROM v)
SELECT CAST(rn AS INTEGER) AS rank, VendorName, UnsoldInventoryValue, {_label('UnsoldInventoryValue')} AS label
FROM r WHERE rn <= 10
"""

TOTAL_UNSOLD_CAPITAL_SQL = f"""
WITH t AS (SELECT CAST(COALESCE(SUM({_UNSOLD}), 0) AS DECIMAL(38,2)) AS total FROM ({PROFITABLE_ROWS_SQL}))
SELECT total, {_label('total')} AS label FROM t
"""

SALES_COHORTS_SQL = f"""
WITH p AS ({PROFITABLE_ROWS_SQL}),
t AS (SELECT quantile_cont(CAST(TotalSalesDollars AS DOUBLE), 0.25) AS lo,
             quantile_cont(CAST(TotalSalesDollars AS DOUBLE), 0.75) AS hi FROM p)
SELECT 'top' AS cohort, VendorNumber, VendorName, Brand, PurchasePrice, TotalSalesDollars, ProfitMargin, hi AS threshold
FROM p, t WHERE TotalSalesDollars >= hi AND ProfitMargin IS NOT NULL
UNION ALL
SELECT 'low', VendorNumber, VendorName, Brand, PurchasePrice, TotalSalesDollars, ProfitMargin, lo
FROM p, t WHERE TotalSalesDollars <= lo AND ProfitMargin IS NOT NULL
"""

BULK_DISCOUNT_REGRESSION_SQL = f"""
WITH r AS (SELECT ln(CAST(TotalPurchaseQuantity AS DOUBLE)) AS x,
                  {_div('TotalPurchaseDollars', 'TotalPurchaseQuantity')} AS u
           FROM ({PROFITABLE_ROWS_SQL}) WHERE TotalPurchaseQuantity > 0),
d AS (SELECT x, ln(u) AS y FROM r WHERE u > 0 AND u <> CAST('Infinity' AS DOUBLE)),
m AS (SELECT COUNT(*) AS n, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
             regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy FROM d)
SELECT CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND sxx > 0 THEN intercept END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 THEN slope END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM m
"""

_NUMERIC = [
    "VendorNumber", "Brand", "PurchasePrice", "ActualPrice", "Volume", "TotalPurchaseQuantity",
    "TotalPurchaseDollars", "TotalSalesQuantity", "TotalSalesDollars", "TotalSalesPrice", "TotalExciseTax",
    "FreightCost", "GrossProfit", "ProfitMargin", "StockTurnover", "SalesToPurchaseRatio",
]
_ALL = _NUMERIC[:4] + ["VendorName", "Description"]


def _long(source: str, columns=tuple(_NUMERIC), extra: str = "") -> str:
    parts = [
        f"SELECT {extra}'{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM ({source})" for c in columns
    ]
    return " UNION ALL ".join(parts)


def _quantiles(long: str, levels: str, keys: str = "column_name") -> str:
    """Exact quantiles per key by row numbers, with the rule that a result
    mixing infinities (or weighting an infinity) is NULL."""
    return f"""
WITH v AS (SELECT * FROM ({long}) WHERE value IS NOT NULL AND NOT isnan(value)),
rk AS (SELECT {keys}, value, row_number() OVER (PARTITION BY {keys} ORDER BY value) - 1 AS r,
              COUNT(*) OVER (PARTITION BY {keys}) AS n FROM v),
tg AS (SELECT DISTINCT {keys}, n, q, q * (n - 1) AS pos, CAST(floor(q * (n - 1)) AS BIGINT) AS lo
       FROM rk, ({levels}) lv(q)),
pk AS (SELECT tg.{keys.replace(', ', ', tg.')}, tg.q, tg.pos - tg.lo AS f,
              MAX(CASE WHEN rk.r = tg.lo THEN rk.value END) AS vlo,
              MAX(CASE WHEN rk.r = least(tg.lo + 1, tg.n - 1) THEN rk.value END) AS vhi
       FROM tg JOIN rk USING ({keys}) GROUP BY ALL)
SELECT {keys}, q AS level,
       CASE WHEN f = 0 THEN vlo WHEN vlo = vhi THEN vlo WHEN isinf(vlo) OR isinf(vhi) THEN NULL
            ELSE vlo + f * (vhi - vlo) END AS value
FROM pk
"""


SUMMARY_EXACT_QUANTILES_SQL = _quantiles(
    " UNION ALL ".join(
        f"SELECT '{c}' AS measure, CAST({c} AS DOUBLE) AS value FROM ({PROFITABLE_ROWS_SQL})"
        for c in ("TotalSalesDollars", "ProfitMargin", "TotalPurchaseQuantity", "StockTurnover")
    ),
    "VALUES (0.15), (0.25), (1.0/3), (0.5), (2.0/3), (0.75), (0.85)",
    "measure",
)

SUMMARY_DESCRIBE_SQL = f"""
WITH l AS ({_long(VENDOR_SUMMARY_SQL)}),
s AS (SELECT column_name, COUNT(value) AS count,
             CASE WHEN isnan(AVG(value)) THEN NULL ELSE AVG(value) END AS mean,
             CASE WHEN COUNT(CASE WHEN isinf(value) THEN 1 END) = 0 THEN STDDEV_SAMP(value) END AS std,
             MIN(value) AS min, MAX(value) AS max
      FROM l GROUP BY column_name),
q AS ({_quantiles(_long(VENDOR_SUMMARY_SQL), "VALUES (0.25), (0.5), (0.75)")})
SELECT s.column_name, CAST(s.count AS BIGINT) AS count, s.mean, s.std, s.min,
       MAX(CASE WHEN q.level = 0.25 THEN q.value END) AS q25,
       MAX(CASE WHEN q.level = 0.5 THEN q.value END) AS q50,
       MAX(CASE WHEN q.level = 0.75 THEN q.value END) AS q75, s.max
FROM s LEFT JOIN q USING (column_name)
GROUP BY s.column_name, s.count, s.mean, s.std, s.min, s.max
"""

SUMMARY_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS null_count FROM ({VENDOR_SUMMARY_SQL})"
    for c in [
        "VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice", "ActualPrice", "Volume",
        "TotalPurchaseQuantity", "TotalPurchaseDollars", "TotalSalesQuantity", "TotalSalesDollars",
        "TotalSalesPrice", "TotalExciseTax", "FreightCost", "GrossProfit", "ProfitMargin", "StockTurnover",
        "SalesToPurchaseRatio",
    ]
)

SUMMARY_COLUMN_MODES_SQL = " UNION ALL ".join(
    [
        f"""SELECT '{c}' AS column_name,
                   (SELECT CAST({c} AS DOUBLE) FROM ({VENDOR_SUMMARY_SQL}) WHERE {c} IS NOT NULL
                    GROUP BY {c} ORDER BY COUNT(*) DESC, CAST({c} AS DOUBLE) LIMIT 1) AS mode_number,
                   CAST(NULL AS VARCHAR) AS mode_text,
                   CAST(COALESCE((SELECT COUNT(*) FROM ({VENDOR_SUMMARY_SQL}) WHERE {c} IS NOT NULL
                    GROUP BY {c} ORDER BY COUNT(*) DESC LIMIT 1), 0) AS BIGINT) AS frequency"""
        for c in _NUMERIC
    ]
    + [
        f"""SELECT '{c}' AS column_name, CAST(NULL AS DOUBLE) AS mode_number,
                   (SELECT {c} FROM ({VENDOR_SUMMARY_SQL}) WHERE {c} IS NOT NULL
                    GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS mode_text,
                   CAST(COALESCE((SELECT COUNT(*) FROM ({VENDOR_SUMMARY_SQL}) WHERE {c} IS NOT NULL
                    GROUP BY {c} ORDER BY COUNT(*) DESC LIMIT 1), 0) AS BIGINT) AS frequency"""
        for c in ("VendorName", "Description")
    ]
)

TOP_VALUE_COUNTS_SQL = f"""
WITH p AS ({PROFITABLE_ROWS_SQL}),
c AS (SELECT 'VendorName' AS column_name, VendorName AS value, COUNT(*) AS count FROM p
      WHERE VendorName IS NOT NULL GROUP BY VendorName
      UNION ALL
      SELECT 'Description', Description, COUNT(*) FROM p WHERE Description IS NOT NULL GROUP BY Description),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rn FROM c)
SELECT column_name, CAST(rn AS INTEGER) AS rank, value, CAST(count AS BIGINT) AS count FROM r WHERE rn <= 10
"""

_FINITE = "CASE WHEN isinf({c}) OR isnan({c}) THEN NULL ELSE {c} END"

CORRELATION_MATRIX_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, * FROM ({PROFITABLE_ROWS_SQL})),
l AS ({" UNION ALL ".join(f"SELECT rid, '{c}' AS column_name, " + _FINITE.format(c=f"CAST({c} AS DOUBLE)") + " AS value FROM p" for c in _NUMERIC)}),
pairs AS (SELECT a.column_name AS column_x, b.column_name AS column_y, a.value AS x, b.value AS y
          FROM l a JOIN l b USING (rid) WHERE a.value IS NOT NULL AND b.value IS NOT NULL),
m AS (SELECT column_x, column_y, COUNT(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
             regr_sxy(y, x) AS sxy FROM pairs GROUP BY column_x, column_y),
names AS (SELECT DISTINCT column_name FROM l)
SELECT a.column_name AS column_x, b.column_name AS column_y,
       CASE WHEN m.n >= 2 AND m.sxx > 0 AND m.syy > 0 THEN
            CASE WHEN a.column_name = b.column_name THEN 1.0
                 ELSE greatest(-1.0, least(1.0, m.sxy / sqrt(m.sxx * m.syy))) END END AS correlation
FROM names a CROSS JOIN names b
LEFT JOIN m ON m.column_x = a.column_name AND m.column_y = b.column_name
"""

_STAGED_LONG = (
    "SELECT 'all' AS stage, column_name, value FROM ("
    + _long(VENDOR_SUMMARY_SQL)
    + ") UNION ALL SELECT 'profitable', column_name, value FROM ("
    + _long(PROFITABLE_ROWS_SQL)
    + ")"
)

NUMERIC_HISTOGRAMS_SQL = f"""
WITH v AS (SELECT * FROM ({_STAGED_LONG}) WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)),
s AS (SELECT stage, column_name,
             CASE WHEN MIN(value) = MAX(value) THEN MIN(value) - 0.5 ELSE MIN(value) END AS lo,
             CASE WHEN MIN(value) = MAX(value) THEN MAX(value) + 0.5 ELSE MAX(value) END AS hi
      FROM v GROUP BY stage, column_name),
w AS (SELECT *, (hi - lo) / 30 AS w FROM s),
b AS (SELECT w.stage, w.column_name, CAST(least(29, greatest(0, floor((v.value - w.lo) / w.w))) AS INTEGER) AS bin
      FROM v JOIN w USING (stage, column_name)),
c AS (SELECT stage, column_name, bin, COUNT(*) AS count FROM b GROUP BY ALL),
g AS (SELECT w.*, CAST(i AS INTEGER) AS bin FROM w, range(30) r(i))
SELECT g.stage, g.column_name, g.bin, g.lo + g.bin * g.w AS lower, g.lo + g.bin * g.w + g.w AS upper,
       CAST(COALESCE(c.count, 0) AS BIGINT) AS count
FROM g LEFT JOIN c USING (stage, column_name, bin)
"""

KERNEL_DENSITY_CURVES_SQL = f"""
WITH v AS (SELECT * FROM ({_STAGED_LONG}) WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)),
s AS (SELECT stage, column_name, COUNT(*) AS n, MIN(value) AS lo, MAX(value) AS hi, STDDEV_SAMP(value) AS sd
      FROM v GROUP BY stage, column_name HAVING COUNT(*) >= 2 AND STDDEV_SAMP(value) > 0),
g AS (SELECT s.*, CAST(k AS INTEGER) AS k, s.lo + k * (s.hi - s.lo) / 199 AS x,
             s.sd * pow(CAST(s.n AS DOUBLE), -0.2) AS h FROM s, range(200) r(k))
SELECT g.stage, g.column_name, g.k, g.x,
       SUM(exp(-0.5 * ((g.x - v.value) / g.h) * ((g.x - v.value) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v USING (stage, column_name)
GROUP BY g.stage, g.column_name, g.k, g.x, g.n, g.h
"""


def _box(long: str, keys: str) -> str:
    return f"""
WITH v AS (SELECT * FROM ({long}) WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)),
q AS ({_quantiles(f"SELECT * FROM v", "VALUES (0.25), (0.5), (0.75)", keys)}),
f AS (SELECT {keys}, MAX(CASE WHEN level = 0.25 THEN value END) AS q1,
             MAX(CASE WHEN level = 0.5 THEN value END) AS median,
             MAX(CASE WHEN level = 0.75 THEN value END) AS q3 FROM q GROUP BY {keys}),
fe AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM f)
"""


BOX_PLOT_STATS_SQL = (
    _box(_long(VENDOR_SUMMARY_SQL), "column_name")
    + """
SELECT column_name, CAST(COUNT(*) AS BIGINT) AS n, ANY_VALUE(q1) AS q1, ANY_VALUE(median) AS median,
       ANY_VALUE(q3) AS q3,
       MIN(CASE WHEN value BETWEEN lf AND uf THEN value END) AS lower_whisker,
       MAX(CASE WHEN value BETWEEN lf AND uf THEN value END) AS upper_whisker,
       CAST(COUNT(CASE WHEN value < lf OR value > uf THEN 1 END) AS BIGINT) AS outliers
FROM v JOIN fe USING (column_name) GROUP BY column_name
"""
)

BOX_PLOT_OUTLIERS_SQL = (
    _box(_long(VENDOR_SUMMARY_SQL), "column_name")
    + """
SELECT column_name, value, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM v JOIN fe USING (column_name) WHERE value < lf OR value > uf GROUP BY column_name, value
"""
)

UNIT_PRICE_BOX_BY_ORDER_SIZE_SQL = (
    _box(f"SELECT OrderSize, UnitPurchasePrice AS value FROM ({ORDER_SIZE_BUCKETS_SQL})", "OrderSize")
    + """
SELECT OrderSize, CAST(COUNT(*) AS BIGINT) AS n, ANY_VALUE(q1) AS q1, ANY_VALUE(median) AS median,
       ANY_VALUE(q3) AS q3,
       MIN(CASE WHEN value BETWEEN lf AND uf THEN value END) AS lower_whisker,
       MAX(CASE WHEN value BETWEEN lf AND uf THEN value END) AS upper_whisker,
       CAST(COUNT(CASE WHEN value < lf OR value > uf THEN 1 END) AS BIGINT) AS outliers
FROM v JOIN fe USING (OrderSize) GROUP BY OrderSize
"""
)

SUMMARY_SHAPE_SQL = (
    "SELECT CAST(position AS INTEGER) AS position, column_name, data_type, "
    f"(SELECT CAST(COUNT(*) AS BIGINT) FROM ({VENDOR_SUMMARY_SQL})) AS row_count FROM (VALUES "
    + ", ".join(
        f"({i + 1}, '{c}', '{t}')"
        for i, (c, t) in enumerate(
            [
                ("VendorNumber", "bigint"), ("VendorName", "string"), ("Brand", "bigint"),
                ("Description", "string"), ("PurchasePrice", "decimal(10,2)"), ("ActualPrice", "decimal(10,2)"),
                ("Volume", "double"), ("TotalPurchaseQuantity", "bigint"), ("TotalPurchaseDollars", "decimal(25,2)"),
                ("TotalSalesQuantity", "bigint"), ("TotalSalesDollars", "decimal(25,2)"),
                ("TotalSalesPrice", "decimal(20,2)"), ("TotalExciseTax", "decimal(25,2)"),
                ("FreightCost", "decimal(25,2)"), ("GrossProfit", "decimal(26,2)"), ("ProfitMargin", "double"),
                ("StockTurnover", "double"), ("SalesToPurchaseRatio", "double"),
            ]
        )
    )
    + ") t(position, column_name, data_type)"
)

SUMMARY_DUPLICATE_KEYS_SQL = f"""
SELECT VendorNumber, Brand, CAST(COUNT(*) AS BIGINT) AS rows FROM ({VENDOR_SUMMARY_SQL})
GROUP BY VendorNumber, Brand HAVING COUNT(*) >= 2
"""

VALIDATE_VOLUME_TEXT_SQL = f"""
SELECT Brand, VendorNumber, Volume FROM purchase_prices
WHERE Volume IS NOT NULL AND NOT regexp_full_match({_strip('Volume')}, '[+-]?[0-9]+(\\.[0-9]+)?')
"""

PURCHASES_EXCLUDED_SQL = """
SELECT *, 'price' AS reason FROM purchases WHERE PurchasePrice IS NULL OR PurchasePrice <= 0
UNION ALL
SELECT *, 'unlisted' FROM purchases p
WHERE p.PurchasePrice > 0 AND NOT EXISTS (SELECT 1 FROM purchase_prices pp WHERE pp.Brand = p.Brand)
"""

DISTINCT_VOLUME_VALUES_SQL = "SELECT Volume, CAST(COUNT(*) AS BIGINT) AS rows FROM purchase_prices GROUP BY Volume"


def _row_counts(tables, column: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS {column} FROM {t}" for t in tables
    )


_RAW = ["purchase_prices", "purchases", "vendor_invoice", "retail_sales", "begin_inventory", "end_inventory"]
TABLE_ROW_COUNTS_SQL = _row_counts(_RAW, "row_count")
INGESTED_ROW_COUNTS_SQL = _row_counts(_RAW, "rows_loaded")
STORED_ROW_COUNTS_SQL = _row_counts(_RAW, "rows_stored")
STREAMED_ROW_COUNTS_SQL = _row_counts(["purchases", "retail_sales", "vendor_invoice"], "rows_stored")

_BUSIEST = (
    "(SELECT VendorNo FROM retail_sales WHERE VendorNo IS NOT NULL GROUP BY VendorNo "
    "ORDER BY COUNT(*) DESC, VendorNo LIMIT 1)"
)

VENDOR_PURCHASES_BY_BRAND_SQL = f"""
SELECT Brand, PurchasePrice, CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS Quantity,
       CAST(COALESCE(SUM(Dollars), 0) AS DECIMAL(25,2)) AS Dollars
FROM purchases WHERE VendorNumber = {_BUSIEST} AND Brand IS NOT NULL AND PurchasePrice IS NOT NULL
GROUP BY Brand, PurchasePrice
"""

VENDOR_PURCHASES_BY_ORDER_SQL = f"""
SELECT PONumber, CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS Quantity,
       CAST(COALESCE(SUM(Dollars), 0) AS DECIMAL(25,2)) AS Dollars
FROM purchases WHERE VendorNumber = {_BUSIEST} GROUP BY PONumber
"""

VENDOR_SALES_BY_BRAND_SQL = f"""
SELECT Brand, CAST(COALESCE(SUM(SalesQuantity), 0) AS BIGINT) AS SalesQuantity,
       CAST(COALESCE(SUM(SalesDollars), 0) AS DECIMAL(25,2)) AS SalesDollars,
       CAST(COALESCE(SUM(SalesPrice), 0) AS DECIMAL(20,2)) AS SalesPrice,
       CAST(COALESCE(SUM(ExciseTax), 0) AS DECIMAL(25,2)) AS ExciseTax
FROM retail_sales WHERE VendorNo = {_BUSIEST} GROUP BY Brand
"""

DAILY_VENDOR_SALES_SQL = """
SELECT SalesDate, VendorNo, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(SalesQuantity) AS BIGINT) AS units,
       CAST(SUM(SalesDollars) AS DECIMAL(25,2)) AS dollars, CAST(SUM(ExciseTax) AS DECIMAL(25,2)) AS tax
FROM retail_sales GROUP BY SalesDate, VendorNo
"""

INVOICE_RECONCILIATION_SQL = """
WITH l AS (SELECT PONumber, MIN(VendorNumber) AS VendorNumber, COUNT(*) AS lines,
                  CAST(SUM(Quantity) AS BIGINT) AS line_quantity, CAST(SUM(Dollars) AS DECIMAL(25,2)) AS line_dollars
           FROM purchases GROUP BY PONumber),
i AS (SELECT PONumber, MIN(VendorNumber) AS invoice_vendor, COUNT(*) AS invoice_copies,
             CAST(MAX(Quantity) AS BIGINT) AS invoice_quantity, CAST(MAX(Dollars) AS DECIMAL(15,2)) AS invoice_dollars
      FROM vendor_invoice GROUP BY PONumber)
SELECT COALESCE(l.PONumber, i.PONumber) AS PONumber, COALESCE(l.VendorNumber, i.invoice_vendor) AS VendorNumber,
       CAST(COALESCE(l.lines, 0) AS BIGINT) AS lines, l.line_quantity, l.line_dollars,
       CAST(COALESCE(i.invoice_copies, 0) AS BIGINT) AS invoice_copies, i.invoice_quantity, i.invoice_dollars,
       CAST(i.invoice_quantity - l.line_quantity AS BIGINT) AS quantity_gap,
       CAST(i.invoice_dollars - l.line_dollars AS DECIMAL(26,2)) AS dollars_gap,
       CASE WHEN i.PONumber IS NULL THEN 'no_invoice' WHEN l.PONumber IS NULL THEN 'no_lines'
            WHEN i.invoice_quantity IS NOT DISTINCT FROM l.line_quantity
                 AND i.invoice_dollars IS NOT DISTINCT FROM l.line_dollars THEN 'match'
            ELSE 'mismatch' END AS status
FROM l FULL OUTER JOIN i ON l.PONumber = i.PONumber
"""

VENDOR_LEAD_TIMES_SQL = """
WITH o AS (SELECT VendorNumber, PONumber, MIN(PODate) AS po, MIN(ReceivingDate) AS received,
                  MIN(InvoiceDate) AS invoiced, MIN(PayDate) AS paid
           FROM purchases GROUP BY VendorNumber, PONumber)
SELECT VendorNumber, CAST(COUNT(*) AS BIGINT) AS orders, AVG(date_diff('day', po, received)) AS mean_receipt_days,
       CAST(MAX(date_diff('day', po, received)) AS INTEGER) AS max_receipt_days,
       CAST(COUNT(paid) AS BIGINT) AS paid_orders, CAST(COUNT(*) - COUNT(paid) AS BIGINT) AS unpaid_orders,
       AVG(date_diff('day', invoiced, paid)) AS mean_payment_days
FROM o GROUP BY VendorNumber
"""

FREIGHT_SHARE_BY_VENDOR_SQL = f"""
WITH i AS (SELECT PONumber, MIN(VendorNumber) AS VendorNumber, MAX(Freight) AS Freight FROM vendor_invoice GROUP BY PONumber),
f AS (SELECT VendorNumber, CAST(COUNT(*) AS BIGINT) AS invoiced_orders, CAST(SUM(Freight) AS DECIMAL(25,2)) AS FreightCost
      FROM i GROUP BY VendorNumber),
b AS (SELECT VendorNumber, CAST(SUM(Dollars) AS DECIMAL(25,2)) AS PurchaseDollars FROM purchases GROUP BY VendorNumber),
s AS (SELECT f.*, b.PurchaseDollars, {_div('f.FreightCost', 'b.PurchaseDollars')} * 100 AS freight_pct
      FROM f LEFT JOIN b USING (VendorNumber))
SELECT CAST(row_number() OVER (ORDER BY freight_pct DESC NULLS LAST, VendorNumber) AS INTEGER) AS rank,
       VendorNumber, invoiced_orders, FreightCost, PurchaseDollars, freight_pct
FROM s
"""

VENDOR_MONTHLY_TREND_SQL = """
WITH b AS (SELECT VendorNumber, CAST(date_trunc('month', PODate) AS DATE) AS month,
                  CAST(SUM(Dollars) AS DECIMAL(25,2)) AS purchase_dollars FROM purchases GROUP BY ALL),
s AS (SELECT VendorNo AS VendorNumber, CAST(date_trunc('month', SalesDate) AS DATE) AS month,
             CAST(SUM(SalesDollars) AS DECIMAL(25,2)) AS sales_dollars FROM retail_sales GROUP BY ALL),
m AS (SELECT VendorNumber, month, COALESCE(purchase_dollars, 0) AS purchase_dollars,
             COALESCE(sales_dollars, 0) AS sales_dollars
      FROM b FULL OUTER JOIN s USING (VendorNumber, month))
SELECT VendorNumber, month, now.purchase_dollars, now.sales_dollars,
       CASE WHEN month > first THEN CAST(now.purchase_dollars - COALESCE(old.purchase_dollars, 0) AS DECIMAL(26,2)) END
           AS purchase_change,
       CASE WHEN month > first THEN CAST(now.sales_dollars - COALESCE(old.sales_dollars, 0) AS DECIMAL(26,2)) END
           AS sales_change
FROM m AS now
JOIN (SELECT VendorNumber, MIN(month) AS first FROM m GROUP BY VendorNumber) USING (VendorNumber)
LEFT JOIN (SELECT * REPLACE (CAST(month + INTERVAL 1 MONTH AS DATE) AS month) FROM m) AS old USING (VendorNumber, month)
"""

STORE_STOCK_TURNOVER_SQL = f"""
WITH s AS (SELECT InventoryId, MIN(Store) AS s_store, MIN(Brand) AS s_brand,
                  CAST(SUM(SalesQuantity) AS BIGINT) AS units_sold FROM retail_sales GROUP BY InventoryId),
i AS (SELECT COALESCE(b.InventoryId, e.InventoryId) AS InventoryId, b.Store AS b_store, e.Store AS e_store,
             b.Brand AS b_brand, e.Brand AS e_brand, b.onHand AS begin_on_hand, e.onHand AS end_on_hand
      FROM begin_inventory b FULL OUTER JOIN end_inventory e ON b.InventoryId = e.InventoryId),
a AS (SELECT COALESCE(i.InventoryId, s.InventoryId) AS InventoryId,
             COALESCE(b_store, e_store, s_store) AS Store, COALESCE(b_brand, e_brand, s_brand) AS Brand,
             CAST(COALESCE(begin_on_hand, 0) AS BIGINT) AS begin_on_hand,
             CAST(COALESCE(end_on_hand, 0) AS BIGINT) AS end_on_hand,
             CAST(COALESCE(units_sold, 0) AS BIGINT) AS units_sold
      FROM i FULL OUTER JOIN s ON i.InventoryId = s.InventoryId)
SELECT *, {_div('units_sold', '(begin_on_hand + end_on_hand) / 2')} AS stock_turnover FROM a
"""

MARGIN_AT_PRICE_IN_FORCE_SQL = """
WITH prices AS (SELECT VendorNumber, Brand, PODate, MAX(PurchasePrice) AS price
                FROM purchases WHERE PurchasePrice > 0 GROUP BY ALL)
SELECT s.Store, s.Brand, s.VendorNo, s.SalesDate, s.SalesQuantity, s.SalesDollars, p.PODate AS price_date, p.price AS unit_cost,
       CAST(s.SalesDollars - s.SalesQuantity * p.price AS DECIMAL(38,2)) AS margin_dollars
FROM retail_sales s ASOF LEFT JOIN prices p
  ON s.VendorNo = p.VendorNumber AND s.Brand = p.Brand AND s.SalesDate >= p.PODate
"""

# One row for every single unit, matched by its place in the row.
FIFO_GROSS_PROFIT_SQL = """
WITH listed AS (SELECT Brand, CAST(MAX(PurchasePrice) AS DOUBLE) AS cost FROM purchase_prices GROUP BY Brand),
stock AS (SELECT b.Brand, NULL::DATE AS day, l.cost, b.onHand AS n FROM begin_inventory b LEFT JOIN listed l USING (Brand) WHERE b.onHand > 0
          UNION ALL
          SELECT Brand, ReceivingDate, CAST(Dollars AS DOUBLE) / Quantity, Quantity FROM purchases WHERE Quantity > 0),
supplied AS (SELECT Brand, cost, ROW_NUMBER() OVER (PARTITION BY Brand ORDER BY day NULLS FIRST, cost) AS k
             FROM (SELECT Brand, day, cost, UNNEST(range(n)) FROM stock)),
sold AS (SELECT Brand, CAST(date_trunc('month', SalesDate) AS DATE) AS month, ROW_NUMBER() OVER (PARTITION BY Brand ORDER BY SalesDate) AS k
         FROM (SELECT Brand, SalesDate, UNNEST(range(SalesQuantity)) FROM retail_sales WHERE SalesQuantity > 0)),
costs AS (SELECT s.Brand, s.month, COUNT(*) AS units, COUNT(u.cost) AS costed_units, COALESCE(SUM(u.cost), 0) AS cost_dollars
          FROM sold s LEFT JOIN supplied u ON s.Brand = u.Brand AND s.k = u.k GROUP BY ALL),
dollars AS (SELECT Brand, CAST(date_trunc('month', SalesDate) AS DATE) AS month, CAST(SUM(SalesDollars) AS DECIMAL(25,2)) AS sales_dollars
            FROM retail_sales WHERE SalesQuantity > 0 GROUP BY ALL)
SELECT Brand, month, units, sales_dollars, costed_units, cost_dollars,
       CASE WHEN costed_units = units THEN CAST(sales_dollars AS DOUBLE) - cost_dollars END AS gross_profit
FROM costs JOIN dollars USING (Brand, month)
"""

DASHBOARD_TOTALS_SQL = """
WITH moves AS (
  SELECT Store, VendorNo AS VendorNumber, CAST(date_trunc('month', SalesDate) AS DATE) AS month, Brand AS sold_brand,
         SalesQuantity AS su, SalesDollars AS sd, 0 AS pu, 0 AS pd FROM retail_sales
  UNION ALL
  SELECT Store, VendorNumber, CAST(date_trunc('month', PODate) AS DATE), NULL, 0, 0, Quantity, Dollars FROM purchases)
SELECT Store, VendorNumber, month, CAST(SUM(su) AS BIGINT) AS sold_units, CAST(SUM(sd) AS DECIMAL(25,2)) AS sales_dollars,
       CAST(SUM(pu) AS BIGINT) AS purchased_units, CAST(SUM(pd) AS DECIMAL(25,2)) AS purchase_dollars,
       COUNT(DISTINCT sold_brand) AS brands_sold
FROM moves GROUP BY CUBE (Store, VendorNumber, month)
"""

DEMAND_LEVEL_SHIFTS_SQL = """
WITH span AS (SELECT MAX(SalesDate) AS last, CAST(floor((MAX(SalesDate) - MIN(SalesDate) + 1) / 7) AS INTEGER) AS n FROM retail_sales),
weeks AS (SELECT UNNEST(range(n)) AS week FROM span),
brands AS (SELECT DISTINCT Brand FROM retail_sales),
sums AS (SELECT Brand, n - 1 - CAST(floor((last - SalesDate) / 7) AS INTEGER) AS week, SUM(SalesQuantity) AS units
         FROM retail_sales, span GROUP BY ALL),
series AS (SELECT b.Brand, w.week, CAST(COALESCE(s.units, 0) AS HUGEINT) AS u
           FROM brands b CROSS JOIN weeks w LEFT JOIN sums s ON s.Brand = b.Brand AND s.week = w.week),
cuts AS (SELECT Brand, week + 1 AS k, n, last, SUM(u) OVER (PARTITION BY Brand ORDER BY week) AS before,
                SUM(u) OVER (PARTITION BY Brand) AS whole, SUM(u * u) OVER (PARTITION BY Brand) AS squares
         FROM series, span),
gains AS (SELECT *, CAST((n * before - k * whole) * (n * before - k * whole) AS HUGEINT) AS gain, k * (n - k) AS width
          FROM cuts WHERE k >= 4 AND n - k >= 4),
best AS (SELECT * FROM gains g WHERE NOT EXISTS (
           SELECT 1 FROM gains o WHERE o.Brand = g.Brand
             AND (o.gain * g.width > g.gain * o.width OR o.gain * g.width = g.gain * o.width AND o.k < g.k))),
told AS (SELECT Brand, CAST(last - (7 * n - 1) + CAST(7 * k AS INTEGER) AS DATE) AS shift_week, CAST(before AS DOUBLE) / k AS mean_before,
                CAST(whole - before AS DOUBLE) / (n - k) AS mean_after,
                CASE WHEN n * squares > whole * whole
                     THEN CAST(gain AS DOUBLE) / width / CAST(n * squares - whole * whole AS DOUBLE) END AS explained
         FROM best)
SELECT *, COALESCE(explained >= 0.2, FALSE) AS shifted FROM told
"""


SILENT_VENDORS_SQL = """
WITH days AS (SELECT DISTINCT VendorNumber, PODate FROM purchases),
gaps AS (SELECT VendorNumber, PODate AS silent_since, LEAD(PODate) OVER (PARTITION BY VendorNumber ORDER BY PODate) AS back_on FROM days)
SELECT *, CAST(COALESCE(back_on, (SELECT MAX(PODate) FROM purchases)) - silent_since AS INTEGER) AS silent_days
FROM gaps WHERE silent_days > 14
"""

# One row for every single day.
FIND_STOCKOUTS_SQL = """
WITH span AS (SELECT (SELECT MIN(startDate) FROM begin_inventory) AS opened, (SELECT MAX(endDate) FROM end_inventory) AS closed),
moves AS (SELECT Store, Brand, opened AS day, onHand AS units FROM begin_inventory, span
          UNION ALL SELECT Store, Brand, ReceivingDate, Quantity FROM purchases, span WHERE ReceivingDate BETWEEN opened AND closed
          UNION ALL SELECT Store, Brand, SalesDate, -SalesQuantity FROM retail_sales, span WHERE SalesDate BETWEEN opened AND closed),
daily AS (SELECT Store, Brand, day, SUM(units) AS units FROM moves GROUP BY ALL),
firsts AS (SELECT Store, Brand, MIN(day) AS first FROM daily GROUP BY ALL),
days AS (SELECT Store, Brand, CAST(UNNEST(range(first, closed + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM firsts, span),
levels AS (SELECT d.Store, d.Brand, d.day, SUM(COALESCE(m.units, 0)) OVER (PARTITION BY d.Store, d.Brand ORDER BY d.day) AS stock
           FROM days d LEFT JOIN daily m ON m.Store = d.Store AND m.Brand = d.Brand AND m.day = d.day),
runs AS (SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY Store, Brand ORDER BY day) AS INTEGER) AS run FROM levels WHERE stock <= 0)
SELECT Store, Brand, MIN(day) AS first_day, MAX(day) AS last_day, CAST(COUNT(*) AS INTEGER) AS days_out, CAST(MIN(stock) AS BIGINT) AS lowest_units
FROM runs GROUP BY Store, Brand, run
"""

# One row for every single unit.
PLAN_STORE_TRANSFERS_SQL = """
WITH recent AS (SELECT Store, Brand, -SalesQuantity AS units FROM retail_sales
                WHERE SalesDate > (SELECT MAX(SalesDate) FROM retail_sales) - 28),
balance AS (SELECT Store, Brand, CAST(SUM(units) AS BIGINT) AS spare
            FROM (SELECT Store, Brand, onHand AS units FROM end_inventory UNION ALL SELECT * FROM recent) GROUP BY ALL),
units AS (SELECT Brand, Store, spare, spare > 0 AS gives, UNNEST(range(ABS(spare))) AS u FROM balance WHERE spare <> 0),
placed AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY Brand, gives ORDER BY ABS(spare) DESC, Store, u) AS k FROM units)
SELECT g.Brand, g.Store AS from_store, t.Store AS to_store, COUNT(*) AS units
FROM placed g JOIN placed t ON g.Brand = t.Brand AND g.k = t.k AND g.gives AND NOT t.gives GROUP BY ALL
"""

EXPLAIN_SALES_CHANGE_SQL = """
WITH b AS (SELECT VendorNo, Brand, COALESCE(SUM(SalesQuantity) FILTER (SalesDate < DATE '2025-07-01'), 0) AS u1,
                  COALESCE(SUM(SalesQuantity) FILTER (SalesDate >= DATE '2025-07-01'), 0) AS u2,
                  COALESCE(SUM(SalesDollars) FILTER (SalesDate < DATE '2025-07-01'), 0) AS d1,
                  COALESCE(SUM(SalesDollars) FILTER (SalesDate >= DATE '2025-07-01'), 0) AS d2
           FROM retail_sales GROUP BY ALL),
c AS (SELECT *, CASE WHEN u1 > 0 AND u2 > 0 THEN CAST(u2 - u1 AS DOUBLE) * CAST(d1 AS DOUBLE) / CAST(u1 AS DOUBLE) END AS volume FROM b)
SELECT VendorNo, CAST(SUM(d1) AS DECIMAL(38,2)) AS dollars_before, CAST(SUM(d2) AS DECIMAL(38,2)) AS dollars_after,
       COALESCE(SUM(volume), 0) AS volume_effect,
       COALESCE(SUM(CAST(d2 - d1 AS DOUBLE) - volume), 0) AS price_effect,
       CAST(COALESCE(SUM(d2 - d1) FILTER (u1 <= 0), 0) AS DECIMAL(38,2)) AS new_brands,
       CAST(COALESCE(SUM(d2 - d1) FILTER (u1 > 0 AND u2 <= 0), 0) AS DECIMAL(38,2)) AS dropped_brands
FROM c GROUP BY VendorNo
"""

_REPEATED = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'repeated' AS check_name, (SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS failed_rows"
    for t in RAW_TABLES
)
_UNLISTED = "\nUNION ALL ".join(
    f"SELECT '{t}', 'unlisted', COUNT(*) FROM {t} WHERE Brand NOT IN (SELECT Brand FROM purchase_prices)"
    for t in ("purchases", "retail_sales", "begin_inventory", "end_inventory")
)
_OTHER_VENDOR = "\nUNION ALL ".join(
    f"SELECT '{t}', 'other_vendor', COUNT(*) FROM {t} r WHERE Brand IN (SELECT Brand FROM purchase_prices) "
    f"AND NOT EXISTS (SELECT 1 FROM purchase_prices p WHERE p.Brand = r.Brand AND p.VendorNumber = r.{v})"
    for t, v in (("purchases", "VendorNumber"), ("retail_sales", "VendorNo"))
)
CHECK_RAW_TABLES_SQL = f"""
{_REPEATED}
UNION ALL {_UNLISTED}
UNION ALL {_OTHER_VENDOR}
UNION ALL SELECT 'purchase_prices', 'listed_twice', COUNT(*) FROM (SELECT COUNT(*) OVER (PARTITION BY Brand, VendorNumber) AS n FROM purchase_prices) WHERE n > 1
UNION ALL SELECT 'purchases', 'dollars', COUNT(*) FROM purchases WHERE Dollars <> Quantity * PurchasePrice
UNION ALL SELECT 'retail_sales', 'dollars', COUNT(*) FROM retail_sales WHERE SalesDollars <> SalesQuantity * SalesPrice
UNION ALL SELECT 'purchases', 'dates', COUNT(*) FROM purchases WHERE ReceivingDate < PODate OR PayDate < InvoiceDate
UNION ALL SELECT 'vendor_invoice', 'no_order', COUNT(*) FROM vendor_invoice WHERE PONumber NOT IN (SELECT PONumber FROM purchases)
"""

STATEMENTS = {
    "store_stock_turnover": STORE_STOCK_TURNOVER_SQL,
    "freight_share_by_vendor": FREIGHT_SHARE_BY_VENDOR_SQL,
    "vendor_monthly_trend": VENDOR_MONTHLY_TREND_SQL,
    "invoice_reconciliation": INVOICE_RECONCILIATION_SQL,
    "vendor_lead_times": VENDOR_LEAD_TIMES_SQL,
    "freight_summary": FREIGHT_SUMMARY_SQL,
    "sales_summary": SALES_SUMMARY_SQL,
    "purchase_summary": PURCHASE_SUMMARY_SQL,
    "build_vendor_summary": VENDOR_SUMMARY_SQL,
    "clean_summary_derive_first": SUMMARY_DERIVED_FIRST_SQL,
    "export_profitable_summary": PROFITABLE_ROWS_SQL,
    "brand_performance": BRAND_PERFORMANCE_SQL,
    "promotion_candidates": PROMOTION_CANDIDATES_SQL,
    "low_sales_brands": LOW_SALES_BRANDS_SQL,
    "top_vendors_by_sales": TOP_VENDORS_BY_SALES_SQL,
    "top_brands_by_sales": TOP_BRANDS_BY_SALES_SQL,
    "vendor_totals": VENDOR_TOTALS_SQL,
    "vendor_purchase_contribution": VENDOR_PURCHASE_CONTRIBUTION_SQL,
    "top_vendor_share_with_other": TOP_VENDOR_SHARE_WITH_OTHER_SQL,
    "order_size_buckets": ORDER_SIZE_BUCKETS_SQL,
    "bulk_purchase_effect": BULK_PURCHASE_EFFECT_SQL,
    "unit_price_box_by_order_size": UNIT_PRICE_BOX_BY_ORDER_SIZE_SQL,
    "low_turnover_vendors": LOW_TURNOVER_VENDORS_SQL,
    "unsold_capital_by_vendor": UNSOLD_CAPITAL_BY_VENDOR_SQL,
    "total_unsold_capital": TOTAL_UNSOLD_CAPITAL_SQL,
    "sales_cohorts": SALES_COHORTS_SQL,
    "summary_exact_quantiles": SUMMARY_EXACT_QUANTILES_SQL,
    "bulk_discount_regression": BULK_DISCOUNT_REGRESSION_SQL,
    "summary_shape": SUMMARY_SHAPE_SQL,
    "summary_null_counts": SUMMARY_NULL_COUNTS_SQL,
    "summary_describe": SUMMARY_DESCRIBE_SQL,
    "summary_column_modes": SUMMARY_COLUMN_MODES_SQL,
    "top_value_counts": TOP_VALUE_COUNTS_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "numeric_histograms": NUMERIC_HISTOGRAMS_SQL,
    "kernel_density_curves": KERNEL_DENSITY_CURVES_SQL,
    "box_plot_stats": BOX_PLOT_STATS_SQL,
    "box_plot_outliers": BOX_PLOT_OUTLIERS_SQL,
    "summary_duplicate_keys": SUMMARY_DUPLICATE_KEYS_SQL,
    "validate_volume_text": VALIDATE_VOLUME_TEXT_SQL,
    "purchases_excluded_from_summary": PURCHASES_EXCLUDED_SQL,
    "distinct_volume_values": DISTINCT_VOLUME_VALUES_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "vendor_purchases_by_brand": VENDOR_PURCHASES_BY_BRAND_SQL,
    "vendor_purchases_by_order": VENDOR_PURCHASES_BY_ORDER_SQL,
    "vendor_sales_by_brand": VENDOR_SALES_BY_BRAND_SQL,
    "margin_at_price_in_force": MARGIN_AT_PRICE_IN_FORCE_SQL,
    "fifo_gross_profit": FIFO_GROSS_PROFIT_SQL,
    "dashboard_totals": DASHBOARD_TOTALS_SQL,
    "demand_level_shifts": DEMAND_LEVEL_SHIFTS_SQL,
    "find_stockouts": FIND_STOCKOUTS_SQL,
    "plan_store_transfers": PLAN_STORE_TRANSFERS_SQL,
    "explain_sales_change": EXPLAIN_SALES_CHANGE_SQL,
    "check_raw_tables": CHECK_RAW_TABLES_SQL,
}

# Jobs whose input is prepared first (CSV folders, landing files, batches)
# but whose final result is stated by the same SQL.
PREPARED_STATEMENTS = {
    "refresh_vendor_summary": REFRESHED_SUMMARY_SQL,
    "upsert_vendor_summary": VENDOR_SUMMARY_SQL,
    "ingest_raw_csv_folder": INGESTED_ROW_COUNTS_SQL,
    "resume_interrupted_ingest": STORED_ROW_COUNTS_SQL,
    "continuous_csv_ingest": STREAMED_ROW_COUNTS_SQL,
    "streaming_sales_summary": SALES_SUMMARY_SQL,
    "streaming_freight_summary": FREIGHT_SUMMARY_SQL,
    "streaming_purchase_summary": PURCHASE_SUMMARY_SQL,
    "streaming_vendor_summary": VENDOR_SUMMARY_SQL,
    "streaming_daily_vendor_sales": DAILY_VENDOR_SALES_SQL,
    "streaming_silent_vendors": SILENT_VENDORS_SQL,
}
