"""Document fingerprints from spot signatures.

A common word is an anchor; the next content words after it form a signature.
Anchors are spread through running text but rare in menus and lists, so the
set of signatures stands for what a page says.  Sets are compared by Jaccard
similarity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.components import components
from vendorlens.llm.tasks import Scratch

#: Frequent words of English, German, French and Spanish that start a signature.
ANCHORS = "the is was that der die ist und le la est les el que los una".split()
#: Other function words, which signatures pass over.
FILLERS = (
    "a an of to in and or for on at by with be are it as this from not "
    "das den dem ein eine im in von zu mit auf sich des "
    "de du des et en un une qui dans par pour sur au "
    "y del se las por con para su al es"
).split()

#: Most function words in a row that a signature passes over; bounds the look ahead.
PASSED_OVER = 8


def signatures(text: Column, length: int = 2) -> Column:
    """Sorted set of 64-bit signatures; a text without any has one for all its
    words, so that equal texts alone share it."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    spaced = F.concat(F.lit(" "), F.trim(plain), F.lit(" "))
    common = "|".join(sorted({*ANCHORS, *FILLERS}))
    content = rf"(?: (?:{common})(?= )){{0,{PASSED_OVER}}}+ (?!(?:{common}) )[^ ]+"
    chains = F.regexp_extract_all(
        spaced, F.lit(rf" (?=((?:{'|'.join(ANCHORS)})(?:{content}){{{length}}}) )"), F.lit(1)
    )
    found = F.transform(
        F.array_distinct(chains), lambda c: F.xxhash64(F.regexp_replace(c, rf" (?:{common})(?= )", ""))
    )
    # Bound to a lambda variable, since Spark would search the text once for each mention.
    whole = F.array(F.xxhash64(spaced))
    chosen = F.transform(
        F.array(F.array_sort(F.array_distinct(found))), lambda s: F.when(F.size(s) > 0, s).otherwise(whole)
    )
    return F.element_at(chosen, 1)


def printed(signature_set: Column) -> Column:
    """The set as text: 16 hexadecimal digits for each signature."""
    return F.lower(F.array_join(F.transform(signature_set, lambda s: F.lpad(F.hex(s), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


#: Sets of one list that a row compares with as many others.
LIST = 128


def similar_sets(prints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(a, b, likeness) for pairs of different ``signatures`` sets at least
    ``threshold`` alike; ``a`` and ``b`` are the smallest ``doc_id`` of each set."""
    scratch = Scratch(prints.sparkSession)
    lists = _compared(scratch.store(_distinct_sets(prints)), threshold, scratch)
    each = lists.select("members", F.posexplode("links").alias("at", "near"))
    return each.select(F.element_at("members", F.col("at") + 1)["doc_id"].alias("a"), F.explode("near").alias("b")).select(
        "a", F.col("b.doc_id").alias("b"), "b.likeness"
    ).where("a < b")


def _distinct_sets(prints: DataFrame) -> DataFrame:
    return prints.groupBy("signatures").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))


def _compared(sets: DataFrame, threshold: float, scratch: Scratch) -> DataFrame:
    """Lists of ``members`` with the ``links`` of each: the others of the list that
    are alike.  Every pair of alike sets is in one list.

    Sets are partitioned by length: similar ones are in the same partition or
    in neighbouring ones.  Inside these, there is a list for each signature that is
    among the rarest ones of a set, and a pair is compared in the list of the rarest
    signature of both.  Pairs stay inside the rows of their list, so a large group
    of near copies does not fill the shuffles; whole sets are only sent to the lists
    where another one has a fitting length.
    """
    each = sets.select("doc_id", F.explode("signatures").alias("s"))
    ranked = (
        each.join(each.groupBy("s").count(), "s")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("count", "s"))).alias("ranked"))
        .select("doc_id", F.col("ranked.s").alias("ranked"))
    )
    size = F.size("ranked")
    own = F.floor(F.log(size) / -math.log(threshold)).cast("int")
    prefix = F.slice("ranked", 1, size - F.ceil(size * threshold - 1e-9).cast("int") + 1)
    keyed = scratch.store(ranked.select("doc_id", "ranked", size.alias("n"), own.alias("own"), prefix.alias("prefix")))

    places = keyed.select("doc_id", "n", "own", "prefix", F.explode(F.array(F.col("own"), F.col("own") + 1)).alias("part"))
    places = places.withColumn("s", F.explode("prefix")).drop("prefix")
    lengths = places.groupBy("part", "s").agg(F.ceil(F.count("*") / LIST).cast("int").alias("pieces"), F.count("*").alias("held"))
    # Long lists are cut, and every two pieces of one meet in a row of their own.
    piece = F.pmod(F.xxhash64("doc_id"), "pieces").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    key = ["part", "s", "low", "high"]
    dealt = (
        places.join(lengths.where("held > 1"), ["part", "s"])
        .select("doc_id", "n", "own", "part", "s", piece.alias("piece"), other.alias("other"))
        .withColumns({"low": F.least("piece", "other"), "high": F.greatest("piece", "other")})
    )

    def fits(a: Column, b: Column) -> Column:
        apart = (F.col("low") == F.col("high")) | (a["piece"] != b["piece"])
        long_enough = F.least(a["n"], b["n"]) >= threshold * F.greatest(a["n"], b["n"])
        return (a["doc_id"] != b["doc_id"]) & apart & long_enough & (F.greatest(a["own"], b["own"]) == F.col("part"))

    names = dealt.groupBy(*key).agg(F.collect_list(F.struct("doc_id", "n", "own", "piece")).alias("members"))
    paired = F.filter("members", lambda a: F.exists("members", lambda b: fits(a, b)))
    left = names.select(*key, F.explode(paired).alias("m")).select(*key, "m.doc_id", "m.piece")
    whole = left.join(keyed, "doc_id").join(sets.select("doc_id", "copies"), "doc_id")
    members = F.collect_list(F.struct("doc_id", "n", "own", "piece", "prefix", "ranked", "copies")).alias("members")

    def links(a: Column) -> Column:
        here = lambda b: F.get(F.array_intersect(a["prefix"], b["prefix"]), F.lit(0)) == F.col("s")
        alike = F.transform(
            F.filter("members", lambda b: fits(a, b) & here(b)),
            lambda b: F.struct(b["doc_id"].alias("doc_id"), b["copies"].alias("copies"), likeness(a["ranked"], b["ranked"]).alias("likeness")),
        )
        return F.filter(alike, lambda b: b["likeness"] >= threshold)

    lists = whole.groupBy(*key).agg(members).withColumn("links", F.transform("members", links))
    slim = F.transform("members", lambda m: F.struct(m["doc_id"].alias("doc_id")))
    return scratch.store(lists.select(slim.alias("members"), "links").where(F.exists("links", lambda near: F.size(near) > 0)))


def _roots(lists: DataFrame) -> DataFrame:
    """(doc_id, root, linked) for each member of a list: a member that links lead
    to, the same for all that are connected there, and the documents it links to."""
    start = F.transform("members", lambda m: F.struct(m["doc_id"].alias("id"), m["doc_id"].alias("root")))
    around = F.zip_with("members", "links", lambda m, near: F.concat(F.array(m["doc_id"]), F.transform(near, lambda b: b["doc_id"])))

    def merge(roots: Column, near: Column) -> Column:
        met = F.array_distinct(F.transform(F.filter(roots, lambda r: F.array_contains(near, r["id"])), lambda r: r["root"]))
        renamed = lambda r: F.when(F.array_contains(met, r["root"]), F.array_min(met)).otherwise(r["root"])
        return F.transform(roots, lambda r: F.struct(r["id"].alias("id"), renamed(r).alias("root")))

    total = F.transform("links", lambda near: F.aggregate(near, F.lit(0).cast("long"), lambda n, b: n + b["copies"]))
    rows = F.zip_with(F.aggregate(around, start, merge), total, lambda r, n: F.struct(r["id"].alias("doc_id"), r["root"], n.alias("linked")))
    return lists.select(F.explode(rows).alias("row")).select("row.*").where("linked > 0")


def similar_classes(prints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(signatures, class_id, n_links) for each set that several documents have
    or that is at least ``threshold`` like another one.

    Documents are linked if their sets are that alike or equal; linked ones are
    in one class, named by its smallest ``doc_id``.  ``n_links`` counts the other
    documents to which each document with the set is linked.
    """
    scratch = Scratch(prints.sparkSession)
    sets = scratch.store(_distinct_sets(prints))
    found = scratch.store(_roots(_compared(sets, threshold, scratch)))
    linked = found.groupBy("doc_id").agg(F.sum("linked").alias("linked"))
    roots = components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")), scratch)
    named = roots.join(roots.groupBy("root").agg(F.min("node").alias("class_id")), "root")
    more = linked.join(named, F.col("doc_id") == F.col("node")).select("doc_id", "linked", "class_id")
    return (
        sets.join(more, "doc_id", "left")
        .where((F.col("copies") > 1) | F.col("linked").isNotNull())
        .select(
            "signatures",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        )
    )
