"""Approximate trip statistics from mergeable sketches.

Quantiles use Spark's percentile sketch and distinct counts its
HyperLogLog++ sketch; both are built per task and merged, so a hot
terminal or day adds one partial sketch per task, not a shuffle of its
rows.  Heavy-hitter zip codes come from an exact grouped count, which is
pre-aggregated per task and whose output is bounded by the number of
distinct codes; exact counts meet any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.trips import ride_date


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per start terminal (null a group of its own): exact trip count and
    approximate 50th, 90th and 99th percentile durations.  With the default
    accuracy a reported value's rank is within n/10000 of the exact one."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    out = trips.groupBy("start_terminal").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return out.select("start_terminal", "trips",
                      *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_distinct_bikes_by_day(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ride date: exact trip count and an estimate of distinct bikes
    (relative standard deviation ``rsd``)."""
    d = trips.select(ride_date().alias("ride_date"), "bike_number").where(
        F.col("ride_date").isNotNull())
    return d.groupBy("ride_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("bike_number", rsd).alias("bikes"))


def approx_top_zips(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Zip codes (null a value of its own) holding at least ``share`` of all
    trips, with their counts.  The total is a scalar subquery over the
    grouped counts."""
    counts = trips.groupBy("zip_code").agg(F.count(F.lit(1)).alias("trips"))
    total = counts.agg(F.sum("trips")).scalar()
    return counts.where(F.col("trips") >= total * F.lit(float(share)))
