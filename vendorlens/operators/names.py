"""Tracing misspelled names back to known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.expressions import composed, strip_text


def tidy_names(rows: DataFrame, column: str) -> DataFrame:
    """(name, rows): the distinct names of a column and how many rows have each,
    with accents encoded one way, no white space around, and none empty."""
    counted = rows.groupBy(column).agg(F.count("*").alias("rows"))
    named = counted.select(strip_text(composed(column)).alias("name"), "rows").where("name != ''")
    return named.groupBy("name").agg(F.sum("rows").alias("rows"))


def correct_vendor_names(invoices: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """The spellings of vendor names on invoices, how many invoices have each,
    and the price list's name that it stands for, if one is near enough."""
    told = tidy_names(invoices, "VendorName").select(F.col("name").alias("spelling"), F.col("rows").alias("invoices"))
    matches = nearest_names(told, tidy_names(purchase_prices, "VendorName"))
    return told.join(matches, "spelling").select("spelling", "invoices", F.col("name").alias("VendorName"), "edits")


def nearest_names(spellings: DataFrame, known: DataFrame, most_edits: int = 3) -> DataFrame:
    """Each distinct ``spelling`` with the known ``name`` that fewest insertions,
    deletions or replacements of a character turn into it, and their number
    (``edits``).  On ties the first name in code-point order is taken.  Both are
    null if every name needs more than ``most_edits``.

    Only likely pairs are measured, and none within the limit is missed: a known
    name is cut into one piece more than there may be edits, so one piece stands
    unchanged in the spelling, moved by no more places than there are edits.
    Spellings are joined to names on these pieces.
    """
    pieces = most_edits + 1

    def cut(length: Column, i: Column) -> Column:
        return F.floor(length * i / pieces).cast("int")

    def piece(text: Column, length: Column, i: Column, moved: Column | int) -> Column:
        start = cut(length, i)
        return F.struct(
            length.alias("length"), i.alias("i"), F.substr(text, start + moved + 1, cut(length, i + 1) - start).alias("text")
        )

    numbers = F.array(*[F.lit(i) for i in range(pieces)])
    around = F.array(*[F.lit(i) for i in range(-most_edits, most_edits + 1)])
    name, spelling = F.col("name"), F.col("spelling")
    named = known.select("name").where(name.isNotNull()).distinct()
    held = named.select("name", F.explode(F.transform(numbers, lambda i: piece(name, F.length(name), i, 0))).alias("piece"))

    def sought_at(length: Column) -> Column:
        """Pieces of the spelling as a name of that length would have them."""
        inside = lambda i, moved: cut(length, i) + moved >= 0
        each = F.transform(
            numbers, lambda i: F.transform(F.filter(around, lambda m: inside(i, m)), lambda m: piece(spelling, length, i, m))
        )
        return F.flatten(each)

    lengths = F.filter(F.transform(around, lambda d: F.length(spelling) + d), lambda n: n >= 0)
    different = spellings.select("spelling").where(spelling.isNotNull()).distinct()
    sought = different.select("spelling", F.explode(F.array_distinct(F.flatten(F.transform(lengths, sought_at)))).alias("piece"))
    edits = F.levenshtein(spelling, name, most_edits)
    best = (
        sought.join(held, "piece")
        .select("spelling", "name")
        .distinct()
        .select("spelling", F.struct(edits.alias("edits"), "name").alias("match"))
        .where("match.edits >= 0")
        .groupBy("spelling")
        .agg(F.min("match").alias("match"))
    )
    return different.join(best, "spelling", "left").select("spelling", "match.name", "match.edits")
