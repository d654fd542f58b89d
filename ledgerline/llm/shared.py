"""Helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_dir

# Largest table, in rows, that is sent whole to every task.  Rows hold a few
# numbers or a short string, so this stays below about 100 MB.
BROADCAST_ROWS = 1_000_000

# Characters that separate words: space, tab, line feed, vertical tab, form
# feed and carriage return.
SEPARATORS = r"\x20\x09-\x0D"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Later steps read the stored rows, so a lost executor costs a re-read and
    not a recomputation.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keyed(df: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """``df`` with a hash of each row's text, and the name of that column.

    Findings that depend on the text alone are joined back on it, so rows
    without an id or with a repeated one get theirs too.
    """
    taken = {c.lower() for c in df.columns}
    name = "_key"
    while name in taken:
        name += "_"
    return df.withColumn(name, F.xxhash64(F.col(text))), name


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when its counted rows are within the bound."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def join_counted(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with one row of ``facts`` for each key, hot keys apart.

    ``facts.n`` counts the rows of a key; ``facts`` should be a stored table.
    Keys with so many rows that one task would hold them all are sent to every
    task.  There are at most ``BROADCAST_ROWS`` of them, since each has more
    than its share of the total.
    """
    seen = facts.agg(F.max("n").alias("most"), F.sum("n").alias("total")).first()
    hot = max(10_000, (seen.total or 0) // BROADCAST_ROWS)
    if (seen.most or 0) <= hot:
        return rows.join(facts.drop("n"), key)
    common = F.broadcast(facts.where(F.col("n") > hot).drop("n"))
    rare = facts.where(F.col("n") <= hot).drop("n")
    return rows.join(common, key).unionByName(rows.join(common, key, "left_anti").join(rare, key))
