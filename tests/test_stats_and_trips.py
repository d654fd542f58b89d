"""Saved-stats questions and trip queries against their DuckDB statements,
plus hand-built rows for the edge rules."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same, duck, duck_rows, rows_of
from ledgerline.operators import sketches, stats, trips
from ledgerline.operators import stats_sql as ssql
from ledgerline.operators import trips_sql as tsql
from ledgerline.sources.tables import (
    SAVED_STATS_SCHEMA, TRIPS_SCHEMA, read_saved_stats, read_stations, read_trips)

STATS_CASES = [
    (stats.valid_stats, ssql.VALID_STATS_SQL),
    (stats.stats_questions, ssql.STATS_QUESTIONS_SQL),
    (lambda s: stats.stats_questions_by(s, ["run_id", "symbol"]), ssql.STATS_QUESTIONS_BY_RUN_SQL),
    (stats.max_win_loss_ratio, ssql.MAX_WIN_LOSS_RATIO_SQL),
    (stats.max_grand_total, ssql.MAX_GRAND_TOTAL_SQL),
    (stats.count_profitable, ssql.COUNT_PROFITABLE_SQL),
    (stats.count_losing, ssql.COUNT_LOSING_SQL),
    (stats.count_flat, ssql.COUNT_FLAT_SQL),
    (stats.sum_grand_total, ssql.SUM_GRAND_TOTAL_SQL),
    (stats.avg_total_matching, ssql.AVG_TOTAL_MATCHING_20_SQL),
    (stats.avg_total, ssql.AVG_TOTAL_SQL),
    (stats.avg_total_not_matching, ssql.AVG_TOTAL_NOT_MATCHING_20_SQL),
]


@pytest.mark.parametrize("fn,oracle", STATS_CASES)
def test_stats_questions_match_sql(spark, sf001, fn, oracle):
    got = rows_of(fn(read_saved_stats(spark, sf001)))
    assert_same(got, duck_rows(duck(sf001), oracle))


def test_stats_report_matches_sql(spark, sf001):
    rep = stats.stats_report(read_saved_stats(spark, sf001))
    cols = [c for c in rep.columns if c != "line"]
    assert_same(rows_of(rep, cols), duck_rows(duck(sf001), ssql.STATS_REPORT_SQL))


def test_stats_edge_rows(spark):
    rows = [(1, "A", "2_vs_20_", 0.0, 0, 3, 0, 1, 5.0),     # no losses: Infinity
            (1, "A", "4", 0.0, 0, 0, 0, 1, 0.0),            # no wins, no losses: null ratio
            (1, "A", "12", 0.0, 0, 1, 2, 0, -0.0),          # negative zero counts as flat
            (1, "A", "2_4_", 0.0, 0, 1, 2, 0, None),        # invalid row
            (1, "A", "2_4_", 0.0, 0, 1, 2, 0, float("nan")),
            (1, "A", "2_4_", 0.0, 0, 1, 2, 0, float("nan"))]
    s = spark.createDataFrame(rows, SAVED_STATS_SCHEMA)
    q = stats.stats_questions(s).first()
    assert q.max_win_loss_ratio == math.inf
    assert q.profitable == 1 and q.losing == 0 and q.flat == 2
    assert math.isnan(q.max_grand_total)
    rep = {r.system: r for r in stats.stats_report(s).collect()}
    assert rep["4"].win_loss is None and rep["2_vs_20_"].win_loss == math.inf
    assert rep["2_vs_20_"].line == (
        "system:             2_vs_20_, winCount:     3, lossCount:     0, tieCount:     1, "
        "grandTotal:  5.00, W/L: Infinity, L/W:  0.00")
    assert rep["4"].line.endswith("W/L:  null, L/W:  null")
    empty = stats.stats_questions(s.limit(0)).first()
    assert empty.profitable == 0 and empty.avg_total is None and empty.sum_grand_total is None


TRIP_CASES = [
    (trips.longest_trip, tsql.LONGEST_TRIP_SQL),
    (trips.count_from_station, tsql.COUNT_FROM_STATION_SQL),
    (trips.trips_from_station, tsql.TRIPS_FROM_STATION_SQL),
    (trips.trip_ids, tsql.TRIP_IDS_SQL),
    (trips.subscriber_types, tsql.SUBSCRIBER_TYPES_SQL),
    (trips.overnight_count, tsql.OVERNIGHT_COUNT_SQL),
    (trips.trip_count, tsql.TRIP_COUNT_SQL),
    (trips.overnight_fraction, tsql.OVERNIGHT_FRACTION_SQL),
    (trips.scaled_duration_sum, tsql.SCALED_DURATION_SUM_SQL),
    (trips.total_duration, tsql.TOTAL_DURATION_SQL),
    (trips.scale_duration, tsql.SCALE_DURATION_SQL),
    (trips.busiest_zip, tsql.BUSIEST_ZIP_SQL),
    (trips.busiest_zip_by_station, tsql.BUSIEST_ZIP_BY_STATION_SQL),
    (trips.daily_trip_counts, tsql.DAILY_TRIP_COUNTS_SQL),
    (trips.hourly_profile, tsql.HOURLY_PROFILE_SQL),
    (trips.station_pair_flows, tsql.STATION_PAIR_FLOWS_SQL),
    (trips.overnight_by_station, tsql.OVERNIGHT_BY_STATION_SQL),
    (trips.bike_usage, tsql.BIKE_USAGE_SQL),
    (trips.bike_relocations, tsql.BIKE_RELOCATIONS_SQL),
    (trips.trip_question_job, tsql.TRIP_QUESTION_JOB_SQL),
]

JOINED_CASES = [
    (trips.trip_start_coords, tsql.TRIP_START_COORDS_SQL),
    (trips.duration_by_station, tsql.DURATION_BY_STATION_SQL),
    (trips.station_usage, tsql.STATION_USAGE_SQL),
    (trips.station_name_audit, tsql.STATION_NAME_AUDIT_SQL),
    (trips.dock_need_by_day, tsql.DOCK_NEED_BY_DAY_SQL),
    (trips.trip_validation, tsql.TRIP_VALIDATION_SQL),
]


@pytest.mark.parametrize("fn,oracle", TRIP_CASES)
def test_trip_queries_match_sql(spark, sf001, fn, oracle):
    assert_same(rows_of(fn(read_trips(spark, sf001))), duck_rows(duck(sf001), oracle))


@pytest.mark.parametrize("fn,oracle", JOINED_CASES)
def test_trip_station_queries_match_sql(spark, sf001, fn, oracle):
    got = fn(read_trips(spark, sf001), read_stations(spark, sf001))
    assert_same(rows_of(got), duck_rows(duck(sf001), oracle))


def _trip(tid, dur, start, end, sst="S", st=1, et=2, bike=1, sub="Customer", zipc="94107"):
    return (tid, dur, start, sst, st, end, "E", et, bike, sub, zipc)


def test_trip_edge_rows(spark):
    rows = [_trip("AB1", 10, "9/1/2025 23:50", "9/2/2025 0:10"),          # overnight
            _trip("ab1", 20, "9/1/2025 1:00", None, zipc=None),            # null end date
            _trip("x", 30, "09/01/2025 1:00", "9/1/2025 1:30", zipc=None),  # same day, other text
            _trip("y", 40, "13/1/2025 1:00", "13/1/2025 1:30", zipc=""),
            _trip("z", 50, None, "9/3/2025 1:30", zipc="")]
    t = spark.createDataFrame(rows, TRIPS_SCHEMA)
    assert trips.overnight_count(t).first().overnight_trips == 2
    assert trips.overnight_fraction(t).first().overnight_fraction == pytest.approx(0.4)
    days = {r.ride_date: r.trips for r in trips.daily_trip_counts(t).collect()}
    assert sum(days.values()) == 5 and days[None] == 2
    best = trips.busiest_zip(t).first()
    assert (best.zip_code, best.trips) == ("", 2)
    st = spark.createDataFrame([(1, "S", 37.5, -122.0, 10, "T", "1/1/2020"),
                                (3, "S", 37.0, -121.0, 10, "T", "1/1/2020")],
                               "station_id bigint, name string, lat double, lon double, "
                               "dockcount int, landmark string, installation string")
    c = trips.trip_start_coords(t, st, "Ab1").collect()
    assert [(r.lat, r.lon) for r in c] == [(37.5, -122.0)]
    assert trips.trip_start_coords(t, st, "nope").count() == 0
    # a name held by two stations counts its trips twice
    d = trips.duration_by_station(t, st).first()
    assert d.total_duration == 2 * 150


def test_sketch_bounds(spark, sf001):
    t = read_trips(spark, sf001)
    con = duck(sf001)
    exact = {r[0]: r[1:] for r in con.execute(
        "SELECT start_terminal, count(*), list(duration ORDER BY duration) FROM trips "
        "GROUP BY 1").fetchall()}
    for r in sketches.approx_duration_quantiles(t).collect():
        n, values = exact[r.start_terminal]
        assert r.trips == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= n / 100
    truth = dict(con.execute(
        f"SELECT CAST({tsql._START} AS DATE) d, count(DISTINCT bike_number) FROM trips "
        "WHERE d IS NOT NULL GROUP BY 1").fetchall())
    for r in sketches.approx_distinct_bikes_by_day(t).collect():
        assert abs(r.bikes - truth[r.ride_date]) <= 0.05 * truth[r.ride_date]
    n_rows = con.execute("SELECT count(*) FROM trips").fetchall()[0][0]
    counts = dict(con.execute("SELECT zip_code, count(*) FROM trips GROUP BY 1").fetchall())
    got = {r.zip_code: r.trips for r in sketches.approx_top_zips(t).collect()}
    assert {z for z, c in counts.items() if c >= n_rows / 100} <= set(got)
    assert all(counts[z] >= n_rows / 200 and abs(counts[z] - c) <= n_rows / 1000
               for z, c in got.items())


@pytest.mark.parametrize("query", [trips.trip_validation, trips.with_stations])
def test_whole_trips_are_compared_after_they_are_dealt_out(spark, sf0001, query):
    """Before that, a task would hold nearly every trip of its file in memory."""
    plan = query(read_trips(spark, sf0001), read_stations(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    whole = [i for i, x in enumerate(lines) if "HashAggregate(keys=[" in x and "trip_id" in x and "bike_number" in x]
    assert whole
    assert all("Aggregate" in lines[i + 1] or "Exchange hashpartitioning" in lines[i + 1] for i in whole)
