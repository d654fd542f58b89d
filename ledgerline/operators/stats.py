"""Questions over saved stats tables.

A stats file holds one row per scored signal: ``colName`` (the system name),
``positionPrice``, ``lastPosition``, ``winCount``, ``lossCount``,
``tieCount`` and ``grandTotal``.  Files loaded from earlier runs may carry
nulls; a row is *valid* when all seven fields are present.  Every valid row
counts, repeated rows included.  All answers are single aggregations, so
they are computed together in one pass when asked together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAT_FIELDS = ("colName", "positionPrice", "lastPosition", "winCount", "lossCount",
               "tieCount", "grandTotal")
DEFAULT_TOKEN = "20"


def is_valid(prefix: str = "") -> Column:
    """True when none of the seven stats fields is null."""
    cond = F.lit(True)
    for c in STAT_FIELDS:
        cond = cond & F.col(prefix + c).isNotNull()
    return cond


def valid_stats(stats: DataFrame) -> DataFrame:
    """Rows whose seven stats fields are all present (repeats kept)."""
    return stats.where(is_valid())


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double: +Infinity for a positive over 0, null for 0/0."""
    n, d = num.cast("double"), den.cast("double")
    return (F.when(d != 0, n / d)
            .when(n > 0, F.lit(float("inf")))
            .when(n < 0, F.lit(float("-inf"))))


def _mean(x: Column) -> Column:
    return F.avg(x)


def question_aggs(token: str = DEFAULT_TOKEN) -> list[Column]:
    """The nine answers as aggregate expressions over the raw rows; the
    validity filter is applied inside each aggregate except the maximum
    total, which counts every row."""
    valid = is_valid()
    total = F.col("grandTotal")
    vtotal = F.when(valid, total)
    matching = F.col("colName").contains(token)
    not_nan = ~F.isnan(total)
    return [
        F.max(F.when(valid, ratio(F.col("winCount"), F.col("lossCount")))).alias(
            "max_win_loss_ratio"),
        F.max(total).alias("max_grand_total"),
        F.count_if(valid & not_nan & (total > 0)).alias("profitable"),
        F.count_if(valid & not_nan & (total < 0)).alias("losing"),
        F.count_if(valid & (total == 0)).alias("flat"),
        F.sum(vtotal).alias("sum_grand_total"),
        _mean(F.when(valid & matching, total)).alias("avg_total_matching"),
        _mean(vtotal).alias("avg_total"),
        _mean(F.when(valid & ~matching, total)).alias("avg_total_not_matching"),
    ]


QUESTION_COLUMNS = ("max_win_loss_ratio", "max_grand_total", "profitable", "losing", "flat",
                    "sum_grand_total", "avg_total_matching", "avg_total",
                    "avg_total_not_matching")


def stats_questions(stats: DataFrame, token: str = DEFAULT_TOKEN) -> DataFrame:
    """All nine answers in one row (one aggregation pass)."""
    return stats.agg(*question_aggs(token))


def stats_questions_by(stats: DataFrame, keys: list[str], token: str = DEFAULT_TOKEN) -> DataFrame:
    """The nine answers per group (e.g. per run and instrument)."""
    return stats.groupBy(*keys).agg(*question_aggs(token))


def _one(stats: DataFrame, name: str, alias: str | None = None, token: str = DEFAULT_TOKEN):
    out = stats_questions(stats, token).select(name)
    return out.withColumnRenamed(name, alias) if alias else out


def max_win_loss_ratio(stats: DataFrame) -> DataFrame:
    return _one(stats, "max_win_loss_ratio")


def max_grand_total(stats: DataFrame) -> DataFrame:
    return stats.agg(F.max("grandTotal").alias("max_grand_total"))


def count_profitable(stats: DataFrame) -> DataFrame:
    return _one(stats, "profitable")


def count_losing(stats: DataFrame) -> DataFrame:
    return _one(stats, "losing")


def count_flat(stats: DataFrame) -> DataFrame:
    return _one(stats, "flat")


def sum_grand_total(stats: DataFrame) -> DataFrame:
    return _one(stats, "sum_grand_total")


def avg_total_matching(stats: DataFrame, token: str = DEFAULT_TOKEN) -> DataFrame:
    return _one(stats, "avg_total_matching", "avg_total", token)


def avg_total(stats: DataFrame) -> DataFrame:
    return _one(stats, "avg_total")


def avg_total_not_matching(stats: DataFrame, token: str = DEFAULT_TOKEN) -> DataFrame:
    return _one(stats, "avg_total_not_matching", "avg_total", token)


def _fmt_number(x: Column) -> Column:
    """printf ``%5.2f`` (half-up) with Infinity spelled out and null as 'null'."""
    return F.when(x.isNull(), F.format_string("%5s", F.lit("null"))).otherwise(
        F.format_string("%5.2f", x))


def stats_report(stats: DataFrame) -> DataFrame:
    """One row per valid stats row with win/loss and loss/win ratios and a
    printf-style summary line."""
    v = valid_stats(stats)
    wl = ratio(F.col("winCount"), F.col("lossCount"))
    lw = ratio(F.col("lossCount"), F.col("winCount"))
    line = F.concat(
        F.format_string("system: %20s, winCount: %5d, lossCount: %5d, tieCount: %5d, ",
                        F.col("colName"), F.col("winCount"), F.col("lossCount"),
                        F.col("tieCount")),
        F.lit("grandTotal: "), _fmt_number(F.col("grandTotal")),
        F.lit(", W/L: "), _fmt_number(wl),
        F.lit(", L/W: "), _fmt_number(lw))
    return v.select(
        "run_id", "symbol", F.col("colName").alias("system"),
        F.col("winCount").cast("long").alias("win_count"),
        F.col("lossCount").cast("long").alias("loss_count"),
        F.col("tieCount").cast("long").alias("tie_count"),
        F.col("grandTotal").alias("grand_total"),
        wl.alias("win_loss"), lw.alias("loss_win"), line.alias("line"))
