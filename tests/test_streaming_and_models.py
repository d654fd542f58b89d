"""Streams (late and repeated rows, restart from a checkpoint), the
station rank iteration and the learned models."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_of
from ledgerline.operators import analytics, models, network, series, trading, trips
from ledgerline.operators.trips import bikes_in_use, ride_date
from ledgerline.plans import jobs
from ledgerline.sources.tables import (
    QUOTES_SCHEMA, TRIP_LINES_SCHEMA, TRIPS_SCHEMA, read_quotes, read_stations, read_trips)
from ledgerline.streaming import jobs as streams


def _land(spark, df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "staging", name))
    staged = os.path.join(folder, "staging", name)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.link(os.path.join(staged, part), os.path.join(folder, "landing", f"{name}.parquet"))


def _quote_batches(spark):
    rows = [("A", i, 100.0 + ((i * 7) % 11) - ((i * 3) % 5), 0) for i in range(1, 80)]
    rows += [("B", i, 50.0 + ((i * 5) % 7), 0) for i in range(1, 60)]
    early = [r for r in rows if r[1] % 4 != 0]
    late = [r for r in rows if r[1] % 4 == 0]          # arrive after later rows
    repeats = rows[10:20]                                # delivered twice
    return [spark.createDataFrame(b, QUOTES_SCHEMA) for b in (early[:60], early[60:], late + repeats)]


def test_backtest_stream_late_rows_and_restart(spark):
    root = tempfile.mkdtemp(prefix="bt-stream-")
    os.makedirs(os.path.join(root, "landing"))
    batches = _quote_batches(spark)
    _land(spark, batches[0], root, "b0")
    _land(spark, batches[1], root, "b1")
    q = streams.symbol_table_stream(spark, f"{root}/landing", f"{root}/ck", f"{root}/state",
                                    trading.backtest, buckets=4, max_files_per_trigger=1)
    streams.run_until_caught_up(q)
    _land(spark, batches[2], root, "b2")      # lands after a stop; same checkpoint resumes
    q = streams.symbol_table_stream(spark, f"{root}/landing", f"{root}/ck", f"{root}/state",
                                    trading.backtest, buckets=4, max_files_per_trigger=1)
    streams.run_until_caught_up(q)
    got = streams.read_symbol_table(spark, f"{root}/state")
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    assert rows_of(got) == rows_of(trading.backtest(everything))
    positions = tempfile.mkdtemp(prefix="pos-stream-")
    q = streams.symbol_table_stream(spark, f"{root}/landing", f"{positions}/ck",
                                    f"{positions}/state", analytics.open_positions, buckets=4)
    streams.run_until_caught_up(q)
    assert rows_of(streams.read_symbol_table(spark, f"{positions}/state")) == rows_of(
        analytics.open_positions(everything))


def test_station_day_counts_stream(spark, sf0001):
    root = tempfile.mkdtemp(prefix="day-stream-")
    os.makedirs(os.path.join(root, "landing"))
    t = read_trips(spark, sf0001)
    n = t.count()
    ordered = t.withColumn("k", F.monotonically_increasing_id())
    parts = [ordered.where(F.pmod(F.col("k"), F.lit(3)) == i).drop("k") for i in (2, 0, 1)]
    for i, p in enumerate(parts[:2]):
        _land(spark, p, root, f"t{i}")
    q = streams.station_day_counts_stream(spark, f"{root}/landing", f"{root}/ck", f"{root}/out",
                                          max_files_per_trigger=1)
    streams.run_until_caught_up(q)
    _land(spark, parts[2], root, "t2")
    q = streams.station_day_counts_stream(spark, f"{root}/landing", f"{root}/ck", f"{root}/out",
                                          max_files_per_trigger=1)
    streams.run_until_caught_up(q)
    got = streams.read_station_day_counts(spark, f"{root}/out")
    expect = (t.select("start_terminal", trips.ride_date().alias("ride_date"), "duration")
              .where(F.col("start_terminal").isNotNull() & F.col("ride_date").isNotNull())
              .groupBy("start_terminal", "ride_date")
              .agg(F.count(F.lit(1)).alias("trips"), F.sum("duration").alias("total_duration")))
    assert rows_of(got) == rows_of(expect)
    assert n > 0


def test_trip_etl_stream_matches_batch(spark):
    from test_csv_and_jobs import ODD_LINES
    root = tempfile.mkdtemp(prefix="etl-stream-")
    os.makedirs(os.path.join(root, "landing"))
    a = spark.createDataFrame([r for r in ODD_LINES if r[0] == "a.csv"], TRIP_LINES_SCHEMA)
    b = spark.createDataFrame([r for r in ODD_LINES if r[0] == "b.csv"], TRIP_LINES_SCHEMA)
    _land(spark, a, root, "a")
    q = streams.trip_etl_stream(spark, f"{root}/landing", f"{root}/ck", f"{root}/out",
                                f"{root}/bad", max_files_per_trigger=1)
    streams.run_until_caught_up(q)
    _land(spark, b, root, "b")
    q = streams.trip_etl_stream(spark, f"{root}/landing", f"{root}/ck", f"{root}/out",
                                f"{root}/bad", max_files_per_trigger=1)
    streams.run_until_caught_up(q)
    batch_out = tempfile.mkdtemp(prefix="etl-batch-")
    expect = jobs.trip_etl_job(a.unionByName(b), f"{batch_out}/rows", f"{batch_out}/bad")
    assert rows_of(streams.read_trip_etl_output(spark, f"{root}/out")) == rows_of(expect)


def test_station_rank_matches_linear_solve(spark, sf001):
    got = {r.station_id: r.rank for r in network.station_flow_rank(
        read_trips(spark, sf001), read_stations(spark, sf001)).collect()}
    con = duck(sf001)
    ids = [r[0] for r in con.execute("SELECT station_id FROM stations ORDER BY 1").fetchall()]
    pos = {s: i for i, s in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for u, v, c in con.execute("SELECT start_terminal, end_terminal, count(*) FROM trips "
                               "GROUP BY 1, 2").fetchall():
        if u in pos and v in pos:
            w[pos[u], pos[v]] += c
    out = w.sum(axis=1)
    g = np.zeros((n, n))
    for u in range(n):
        g[u] = w[u] / out[u] if out[u] > 0 else 1.0 / n
    m = 0.85 * g.T + 0.15 / n
    vals, vecs = np.linalg.eig(m)
    r = np.real(vecs[:, np.argmax(np.real(vals))])
    r = r / r.sum()
    assert len(got) == n
    for s, i in pos.items():
        assert got[s] == pytest.approx(r[i], rel=1e-7, abs=1e-12)
    assert sum(got.values()) == pytest.approx(1.0)


def test_trip_duration_model_learns_routes(spark):
    # Made up for the test: durations that depend on the route and the hour.
    rows = []
    for i in range(6000):
        s, e = i % 7, (i * 3) % 5
        hour = (i * 11) % 24
        duration = int(60 * (2 + s + 2 * e) * (1.5 if hour < 6 else 1.0)) + (i * 37) % 50
        rows.append((str(i), duration, f"9/{1 + i % 28}/2025 {hour}:05", f"S{s}", s,
                     f"9/{1 + i % 28}/2025 {hour}:59", f"E{e}", e, i % 90, "Subscriber", "94107"))
    from ledgerline.sources.tables import STATIONS_SCHEMA, TRIPS_SCHEMA
    t = spark.createDataFrame(rows, TRIPS_SCHEMA)
    pred = models.trip_duration_model(t, spark.createDataFrame([], STATIONS_SCHEMA))
    assert pred.count() == 6000
    err = models.duration_model_error(pred).first()
    assert err.test_trips > 500 and err.model_mae < 0.5 * err.baseline_mae


def test_trip_duration_model_on_trips_table(spark, sf001):
    pred = models.trip_duration_model(read_trips(spark, sf001), read_stations(spark, sf001))
    assert pred.count() == read_trips(spark, sf001).count()
    assert pred.where(F.col("predicted_duration").isNull()).count() == 0
    err = models.duration_model_error(pred).first()
    # Durations in this table do not depend on route, hour or rider, so the
    # model can at best match the training mean on held-out trips.
    assert err.test_trips > 0 and err.model_mae <= 1.01 * err.baseline_mae


def test_trip_durations_follow_the_route(spark, sf001):
    rides = spark.read.parquet(f"{sf001}/route_trips.parquet")
    pred = models.trip_duration_model(rides, read_stations(spark, sf001)).persist()
    assert models.duration_model_error(pred).first().model_mae < 0.3
    ridden = pred.where("split = 'train'").select("start_terminal", "end_terminal")
    new = pred.join(ridden, ["start_terminal", "end_terminal"], "left_anti").where("duration > 0 AND end_terminal > 1")
    error = new.agg(F.expr("percentile(abs(ln(duration) - ln(predicted_duration)), 0.5)").alias("e"), F.count("*").alias("n")).first()
    assert error.n > 20 and error.e < 0.3


def test_system_weight_fit(spark, sf001):
    q = spark.read.parquet(f"{sf001}/wave_quotes.parquet")
    fit = models.system_weight_fit(q).collect()
    assert {r.symbol for r in fit} == {r.symbol for r in q.where("price IS NOT NULL").select("symbol").distinct().collect()}
    rows = sum(r.test_rows for r in fit)
    hit, common = (sum(r[c] * r.test_rows for r in fit) / rows for c in ("test_hit_rate", "test_common_rate"))
    assert rows > 1000 and hit > common + 0.05 and hit > 0.56
    assert sum(r.grand_total for r in fit) > 0


def test_weight_fit_moves_prices_and_no_divisors(spark, sf0001, capsys):
    q = spark.read.parquet(f"{sf0001}/wave_quotes.parquet")
    fit = models.system_weight_fit(q)
    fit.explain()
    plan = capsys.readouterr().out
    assert "cents" in plan and "d20" not in plan
    small = {r.symbol: r for r in models.system_weight_fit(q, bucket_bits=4, chunk_rows=24).collect()}
    rows = fit.collect()
    assert rows and len(rows) == len(small)
    for r in rows:
        assert r.weights == pytest.approx(small[r.symbol].weights, abs=1e-9)
        assert r[2:4] == small[r.symbol][2:4] and r[6:] == small[r.symbol][6:]


def test_demand_forecast(spark, sf001):
    rides, stations = read_trips(spark, sf001), read_stations(spark, sf001)
    got = models.station_demand_forecast(rides, stations).collect()
    assert len(got) == 24 * stations.count() and all(math.isfinite(r.expected) and r.expected >= 0 for r in got)
    assert sum((r.expected - r.actual) ** 2 for r in got) <= 1.3 * sum(r.actual for r in got)
    # The forecast knows nothing of the period itself.
    earlier = rides.where(ride_date() < "2026-08-01")
    blind = {(r.station_id, r.hour): r.expected for r in models.station_demand_forecast(earlier, stations).collect()}
    assert all(blind[r.station_id, r.hour] == pytest.approx(r.expected) for r in got)


def test_bikes_in_use(spark):
    # Made up for the test: a three-day trip, a repeated row and unreadable dates.
    dates = [("9/1/2025 23:00", "9/4/2025 1:00"), ("9/1/2025 23:30", "9/1/2025 23:45"), ("9/1/2025 23:30", "9/1/2025 23:45"),
             ("9/2/2025 8:00", "9/2/2025 8:00"), (None, "9/2/2025 8:00"), ("9/2/2025 9:00", "x"), ("9/9/2025 0:00", "9/9/2025 12:00")]
    rows = [(str(i if i != 2 else 1), 1, a, "S", 1, b, "E", 2, 3, "Customer", "1") for i, (a, b) in enumerate(dates)]
    got = bikes_in_use(spark.createDataFrame(rows, TRIPS_SCHEMA)).orderBy("day").collect()
    assert [(str(r.day), r.peak, r.peak_minute) for r in got] == [
        ("2025-09-01", 2, 1410), ("2025-09-02", 1, 0), ("2025-09-03", 1, 0), ("2025-09-04", 1, 0), ("2025-09-09", 1, 0)]
    assert sum(1440 * r.average for r in got) == pytest.approx(50 * 60 + 15 + 12 * 60)


def test_system_search(spark, sf0001):
    q = read_quotes(spark, sf0001)
    steps = analytics.system_search(q, most_steps=2).collect()
    assert steps[0].step == 1 and all(a.early_profit < b.early_profit for a, b in zip(steps, steps[1:]))
    # The first step against the trade ledgers of all single divisors.
    best = {}
    last = series.number_series(q).where("traded").groupBy("symbol").agg(F.floor(F.max("t") / 2).alias("half"))
    turns = series.number_series(q).where("traded").join(last, "symbol").select("symbol", "increment", (F.col("t") > F.col("half")).alias("late"))
    for team, n in (("A", 2), ("A", 12), ("B", 2), (steps[0].team, steps[0].length)):
        ledger = trading.trade_ledger(q, *(([n], []) if team == "A" else ([], [n]))).join(turns, ["symbol", "increment"])
        best[team, n] = {r.late: r.p for r in ledger.groupBy("late").agg(F.sum("profit").alias("p")).collect()}
    chosen = best[steps[0].team, steps[0].length]
    assert steps[0].early_profit == pytest.approx(chosen[False]) and steps[0].late_profit == pytest.approx(chosen[True])
    assert max(b[False] for b in best.values()) == chosen[False]
