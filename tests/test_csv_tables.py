"""CSV tables bound by header name, the jobs over them and merged trips."""

from __future__ import annotations

import math

import pytest

from ledgerline.operators import trading, trips
from ledgerline.plans import jobs
from ledgerline.sources import tables
from ledgerline.sources.csv_files import read_csv_table
from conftest import rows_of


def put(folder, **files):
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8", newline="")
    return str(folder)


def test_columns_bind_by_name(spark, tmp_path):
    long = "x" * 5000
    path = put(tmp_path / "price files",
               a='symbol,increment,price,zero\n" é, ""A""",1,1.25,0\n"",2,,0\n,3,NaN,0\n',
               b=f'zero,note,price,symbol,increment\r\n0,"a,b",2.5,{long},7\r\n',
               c='price,zero,increment,symbol\n1.0,0,x,BAD\n1.0,0\n')
    rows = read_csv_table(spark, path, tables.QUOTES_SCHEMA)
    good = {(r.symbol, r.increment, r.zero): r.price for r in rows.where("bad IS NULL").collect()}
    assert math.isnan(good.pop((None, 3, 0))) and good == {(' é, "A"', 1, 0): 1.25, ("", 2, 0): None, (long, 7, 0): 2.5}
    assert sorted(r.bad for r in rows.where("bad IS NOT NULL").collect()) == ["1.0,0", "1.0,0,x,BAD"]


def test_one_file_is_read_by_several_tasks(spark, tmp_path):
    body = "".join(f"S,{i},1.5,0\n" for i in range(20_000))
    path = put(tmp_path / "big", a="symbol,increment,price,zero\n" + body)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        rows = read_csv_table(spark, path, tables.QUOTES_SCHEMA)
        assert rows.rdd.getNumPartitions() > 3
        assert rows.where("bad IS NULL").selectExpr("sum(increment)", "count(*)").first()[:] == (199_990_000, 20_000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_file_without_header_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="header"):
        read_csv_table(spark, put(tmp_path / "bare", a="S,1,1.5,0\n"), tables.QUOTES_SCHEMA)


def test_backtest_of_csv_files_equals_that_of_the_table(spark, tmp_path):
    prices = [10.0, 11.5, None, 9.25, 9.5, 12.0, 8.0]
    lines = [f"{'' if p is None else p},A,0,{i + 1}" for i, p in enumerate(prices)]
    path = put(tmp_path / "p", a="\n".join(["price,symbol,zero,increment", *lines, lines[0], "1,B,0,"]) + "\n")
    quotes = spark.createDataFrame([("A", i + 1, p, 0) for i, p in enumerate(prices)], tables.QUOTES_SCHEMA)
    signals = [trading.one_system([2], [4]), trading.one_system([4], [6])]
    got = jobs.backtest_csv_job(spark, path, f"{tmp_path}/out", f"{tmp_path}/bad", signals)
    assert rows_of(got) == rows_of(trading.backtest(quotes, signals))
    assert [r.reason for r in spark.read.parquet(f"{tmp_path}/bad/quotes").collect()] == ["null_key"]


def ride(trip_id, start, end, duration=60):
    return (trip_id, duration, "3/8/2026 2:30", "x", start, "3/8/2026 2:40", "y", end, 5, "Subscriber", "1")


def test_trips_with_stations(spark):
    stations = spark.createDataFrame([(1, "One", 0.0, 0.0, 5, "Town", "d"), (2, "Two", 0.0, 90.0, 5, "City", "d")],
                                     tables.STATIONS_SCHEMA)
    rides = [ride("a", 1, 2), ride("a", 1, 2), ride("b", 2, 2), ride("c", None, 1), ride("d", 9, 1)]
    got = {r.trip_id: r for r in trips.with_stations(spark.createDataFrame(rides, tables.TRIPS_SCHEMA), stations).collect()}
    assert sorted(got) == ["a", "b", "c", "d"]
    assert math.isclose(got["a"].distance_km, 6371 * math.pi / 2) and str(got["a"].ride_date) == "2026-03-08"
    assert got["b"].distance_km == 0 and got["b"].start_landmark == "City"
    assert got["c"].distance_km is None and got["d"].start_name is None and got["d"].end_name == "One"


def test_merged_trips(spark, tmp_path):
    header = ",".join(tables.TRIP_COLUMNS)
    new = "a,70,,s,1,,e,2,3,,"
    lines = spark.createDataFrame(
        [("f1", 1, header), ("f1", 2, "a,99,,s,1,,e,2,3,,"), ("f2", 1, header), ("f2", 2, "a,80,,s,1,,e,2,3,,"),
         ("f2", 3, new), ("f2", 4, "n,5,,s,1,,e,2,3,,"), ("f2", 5, ",5,,s,1,,e,2,3,,"), ("f2", 6, "b,x,,s,1,,e,2,3,,")],
        tables.TRIP_LINES_SCHEMA)
    stored = spark.createDataFrame([ride("a", 1, 2), ride("b", 1, 2), ride("b", 1, 2)], tables.TRIPS_SCHEMA)
    once = jobs.trip_merge_job(stored, lines, f"{tmp_path}/one", f"{tmp_path}/bad")
    assert {r.trip_id: (r.duration, r.start_date) for r in once.collect()} == {
        "a": (70, None), "b": (60, "3/8/2026 2:30"), "n": (5, None)} and once.count() == 3
    again = jobs.trip_merge_job(once, lines, f"{tmp_path}/two", f"{tmp_path}/bad2")
    assert rows_of(again) == rows_of(once)
    bad = spark.read.parquet(f"{tmp_path}/bad")
    assert {(r.line_no, r.reason) for r in bad.collect()} == {(5, "no_trip_id"), (6, "bad_duration")}
