"""Station importance in the trip network (PageRank).

Nodes are stations; the edge u -> v weighs the number of trips from u to v
(both known station ids; repeats and round trips count).  With damping
alpha and N nodes, the rank is the unique solution summing to 1 of

    rank(v) = (1 - alpha)/N
              + alpha * (sum over u with out(u) > 0 of rank(u) w(u,v)/out(u)
                         + sum over u with out(u) = 0 of rank(u)/N)

When teleport and dangling mass are both spread uniformly, the rank is the
normalised solution y / sum(y) of the linear system y = 1/N + alpha P^T y,
where P holds the out-going shares of nodes with trips.  That system needs
no global sum inside the loop: each step is one join of the edge table
with the current vector and one aggregation per target node.  The error
shrinks by alpha per step; every few steps the vector is checkpointed to
the shared checkpoint folder (cutting lineage) and the change is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def _edges(trips: DataFrame, nodes: DataFrame) -> DataFrame:
    pairs = (trips.where(F.col("start_terminal").isNotNull() & F.col("end_terminal").isNotNull())
             .groupBy(F.col("start_terminal").cast("long").alias("u"),
                      F.col("end_terminal").cast("long").alias("v"))
             .agg(F.count(F.lit(1)).cast("double").alias("w")))
    ids = nodes.select(F.col("id"))
    pairs = pairs.join(ids.withColumnRenamed("id", "u"), "u", "left_semi")
    pairs = pairs.join(ids.withColumnRenamed("id", "v"), "v", "left_semi")
    out = pairs.groupBy("u").agg(F.sum("w").alias("out_w"))
    return pairs.join(out, "u").select("u", "v", (F.col("w") / F.col("out_w")).alias("p"))


def station_flow_rank(trips: DataFrame, stations: DataFrame, damping: float = 0.85,
                      tol: float = 1e-10, check_every: int = 10,
                      max_steps: int = 10_000) -> DataFrame:
    """One row per station: station_id and rank (ranks sum to 1)."""
    spark = trips.sparkSession
    checkpoint_root(spark)
    nodes = stations.select(F.col("station_id").cast("long").alias("id")).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "station_id bigint, rank double")
    base = 1.0 / n
    edges = _edges(trips, nodes).checkpoint()
    y = nodes.select("id", F.lit(base).alias("y")).checkpoint()
    steps = 0
    while True:
        prev = y
        for _ in range(check_every):
            flow = (edges.join(y, edges.u == y.id).groupBy("v")
                    .agg(F.sum(F.col("p") * F.col("y")).alias("s")))
            y = nodes.join(flow, nodes.id == flow.v, "left").select(
                "id", (F.lit(base) + F.lit(float(damping)) * F.coalesce(F.col("s"), F.lit(0.0)))
                .alias("y"))
        steps += check_every
        y = y.checkpoint()
        change = (y.join(prev.withColumnRenamed("y", "y0"), "id")
                  .agg(F.sum(F.abs(F.col("y") - F.col("y0"))).alias("d"),
                       F.sum("y").alias("t")).first())
        if change.d <= tol * change.t:
            break
        if steps >= max_steps:
            raise RuntimeError(f"station ranks did not converge in {max_steps} steps")
    total = y.agg(F.sum("y")).scalar()
    return y.select(F.col("id").alias("station_id"), (F.col("y") / total).alias("rank"))
