"""Benchmark decontamination: short test items found inside long documents.

Similarity of a 40-word item to a 20,000-word document is close to zero, so
the search is for containment: which share of the item's five-word shingles
occurs in the document.  Items are partitioned by size.  Each size class has
its own MinHash signature length and the number of signature shingles that a
document must hold to become a candidate; candidates are then verified by
exact shingle containment.  All steps are joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import keyed, small_side, stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# (largest number of distinct shingles in the class, hash functions, matches
# needed).  At a containment of 0.8 a document misses the needed matches with
# a probability below 1e-8.  Items of the smallest class are looked up by their
# rarest shingles, one more than a document may lack, so one match is needed.
SIZE_CLASSES = ((32, None, 1), (256, 32, 10), (1 << 31, 64, 26))


def words_expr(text: str) -> str:
    """Lower-case runs of letters and digits."""
    return f"filter(split(lower({text}), '[^\\\\p{{L}}\\\\p{{N}}]+'), w -> w <> '')"


def shingle_rows(docs: DataFrame, id_col: str, text: str, hashed: bool) -> DataFrame:
    """One row for each distinct shingle of a text: ``id``, ``shingle``.

    A text of fewer than five words has one shingle, all its words; one
    without words has none.  Rows without an id are left out.  ``hashed``
    gives 64-bit hashes in place of the words.
    """
    n = SHINGLE_WORDS
    ahead = ", ".join(f"get(words, i + {k})" for k in range(1, n))
    one = f"xxhash64(w, {ahead})" if hashed else f"concat_ws(' ', w, {ahead})"
    rows = (docs.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.expr(words_expr(f"`{text}`")).alias("words"))
            .selectExpr("id", f"slice(transform(words, (w, i) -> {one}), 1,"
                        f" greatest(size(words) - {n - 1}, least(size(words), 1))) AS shingles"))
    # The outer form spares a size filter, into which the optimizer would copy
    # the whole shingle expression.
    return rows.selectExpr("id", "explode_outer(array_distinct(shingles)) AS shingle")


def signatures(items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """MinHash signature of every item by size class.

    ``items`` holds ``id`` and hashed ``shingle`` rows.  Returns ``item``,
    ``shingle``, ``weight`` and ``needed``: the item's shingles that are smallest
    under one of its class's hash functions, and for the smallest class those
    that fewest items hold.  A stock phrase of many items is therefore no
    candidate, unless an item has little else.
    """
    holders = items.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    rarest = Window.partitionBy("id").orderBy("holders", "shingle")
    sized = items.join(items.groupBy("id").agg(F.count("shingle").alias("n")), "id")
    parts, low = [], 0
    for high, functions, needed in SIZE_CLASSES:
        part = sized.where(f"n > {low} AND n <= {high}")
        if functions is None:
            chosen = (part.join(holders, "shingle").withColumn("rank", F.row_number().over(rarest))
                      .where(f"rank <= floor((1 - {min_containment}D) * n + 1e-9D) + 1").selectExpr("id AS item", "shingle"))
        else:
            chosen = (part.selectExpr("id", "shingle", f"explode(sequence(1, {functions})) AS f")
                      .groupBy("id", "f").agg(F.expr("min_by(shingle, xxhash64(shingle, f))").alias("shingle"))
                      .selectExpr("id AS item", "shingle"))
        # One shingle can be smallest under several functions and then counts as often.
        parts.append(chosen.groupBy("item", "shingle").agg(F.count(F.lit(1)).alias("weight"))
                     .withColumn("needed", F.lit(needed)))
        low = high
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
               text: str = "text", min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Documents that hold a test item: ``doc_id``, ``item_id``, ``containment``.

    ``containment`` is the exact share of the item's distinct shingles that
    occur in the document, at least ``min_containment``.  Items and documents
    with a null id or without words never match; a repeated id stands for all
    its texts together.  Other columns are not read.
    """
    hashed = stored(shingle_rows(items, item_id, text, True).where("shingle IS NOT NULL").distinct(), "items")
    sig = stored(signatures(hashed, min_containment), "signatures")
    candidates = stored(
        shingle_rows(docs, doc_id, text, True)
        .join(small_side(sig, sig.count()), "shingle")
        .groupBy("id", "item").agg(F.sum("weight").alias("hits"), F.first("needed").alias("needed"))
        .where("hits >= needed").select("id", "item"), "candidates")

    exact = stored(shingle_rows(items, item_id, text, False).where("shingle IS NOT NULL")
                   .withColumnRenamed("id", "item").distinct(), "item-shingles")
    sizes = exact.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    suspects = candidates.select(F.col("id").alias(doc_id)).distinct()
    held = (shingle_rows(docs.select(doc_id, text).join(suspects, doc_id, "left_semi"), doc_id, text, False)
            .join(small_side(exact, exact.count()), "shingle")
            .groupBy("id", "item").agg(F.count_distinct("shingle").alias("held")))
    return (held.join(candidates, ["id", "item"]).join(sizes, "item")
            .where(F.col("held") >= min_containment * F.col("n"))
            .select(F.col("id").alias(doc_id), F.col("item").alias(item_id),
                    (F.col("held") / F.col("n")).alias("containment")))


def drop_leaking(docs: DataFrame, items: DataFrame, **kw) -> DataFrame:
    """The documents that hold no test item, with their columns unchanged.

    Every row is judged by its own text, whether it has an id or not.
    """
    rows, key = keyed(docs, kw.get("text", "text"))
    leaking = find_leaks(rows, items, **{**kw, "doc_id": key}).select(key).distinct()
    return rows.join(leaking, key, "left_anti").select(docs.columns)
