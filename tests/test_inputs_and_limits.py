"""Table layouts, long fields, cancelling teams and catalogues of any size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import series, trading, trips
from ledgerline.operators.specs import rejected_specs
from ledgerline.plans import jobs, queries
from ledgerline.sources import tables, trip_csv

HEADER = ",".join(tables.TRIP_COLUMNS)


@pytest.fixture(scope="module")
def quotes(spark):
    rows = [("AA", i, float(10 + (i * 7) % 5), 0) for i in range(1, 40)]
    return spark.createDataFrame(rows, tables.QUOTES_SCHEMA)


def test_long_and_odd_csv_fields(spark):
    # Made-up export lines with fields far beyond the usual length.
    long, quotes_only = "x" * 100_000, '""' * 3000
    line = '1,{d},d,"{s}",5,e,"",6,7,{t},'
    rows = [("f", 1, HEADER + "\r"),
            ("f", 2, line.format(d=60, s=long, t="Sub") + "\r"),
            ("f", 3, line.format(d=-5, s=quotes_only, t="Sub") + "\r\r"),
            ("f", 4, '1,"12\r",d,s,5,e,f,6,7,Sub,z'),
            ("f", 5, "1,2,3")]
    got = {r.line_no: r for r in trip_csv.typed_lines(
        spark.createDataFrame(rows, tables.TRIP_LINES_SCHEMA)).collect()}
    assert got[2].reason is None and got[2].start_station == long
    assert got[2].end_station == "" and got[2].zip_code is None
    assert got[3].start_station == '"' * 3000 and got[3].zip_code == "\r"
    assert got[4].reason == "bad_duration" and got[5].reason == "field_count"


@pytest.mark.parametrize("run", [trading.positions, trading.position_changes, trading.trade_ledger,
                                 trading.backtest_one, trading.system_signal])
def test_empty_and_cancelling_teams(quotes, run):
    assert run(quotes, [], []).count() == 0
    rows = run(quotes, [2], [2]).collect()
    if run in (trading.positions, trading.system_signal):
        assert len(rows) == 39 and all(r.signal == 0 for r in rows)
    else:
        assert len(rows) == 1


def test_catalogue_in_blocks(spark, quotes, tmp_path):
    quotes.write.parquet(f"{tmp_path}/quotes.parquet")
    specs = spark.createDataFrame([(1, [2], [4]), (2, [4], None), (3, [2, 6], [8]), (4, [3], [])],
                                  tables.SYSTEM_SPECS_SCHEMA)
    out = jobs.backtest_custom_job(spark, f"{tmp_path}/quotes.parquet", specs, f"{tmp_path}/a",
                                   f"{tmp_path}/b", f"{tmp_path}/c", block=2)
    assert sorted(r.system for r in out.collect()) == ["2_6_vs_8_", "2_vs_4_", "4_"]
    # A later run replaces the result, also by an empty one.
    for good in (2, 0):
        out = jobs.backtest_custom_job(spark, f"{tmp_path}/quotes.parquet", specs.limit(3).where(f"spec_id <= {good}"),
                                       f"{tmp_path}/a", f"{tmp_path}/b", f"{tmp_path}/c")
        assert out.count() == good


def test_every_version_of_a_pair_conflicts(spark):
    rows = [("AA", i, float(p), 0) for i, p in ((1, 1), (2, 1), (2, 2), (2, 3), (3, 3), (3, 3), (9, 1), (9, 2))] + [("BB", 9, 1.0, 0)]
    found = series.flag_conflicts(series.distinct_quotes(spark.createDataFrame(rows, tables.QUOTES_SCHEMA), 1))
    assert sorted((r.symbol, r.increment, r.price) for r in found.where("reason IS NOT NULL").collect()) == [
        ("AA", 2, 1.0), ("AA", 2, 2.0), ("AA", 2, 3.0), ("AA", 9, 1.0), ("AA", 9, 2.0)]


def test_stored_quotes_keep_one_copy_of_the_price(spark, quotes, tmp_path):
    numbered = jobs.usable_quotes(quotes, f"{tmp_path}/rejected")
    assert "cents" in numbered.columns and "price" not in numbered.columns
    assert sorted(trading.backtest_numbered(numbered).collect()) == sorted(trading.backtest(quotes).collect())


def test_rejected_specs(spark):
    specs = spark.createDataFrame([(1, [2], [4]), (2, [], None), (3, [2, None], [3]), (4, [3], [])],
                                  tables.SYSTEM_SPECS_SCHEMA)
    assert sorted(map(tuple, rejected_specs(specs).collect())) == [(2, "empty"), (3, "null_length"), (4, "bad_length")]


def test_streams_read_folders_and_empty_tables(spark, quotes, tmp_path):
    full, empty = f"{tmp_path}/full", f"{tmp_path}/empty"
    quotes.repartition(3).write.parquet(f"{full}/quotes.parquet")
    quotes.limit(0).write.parquet(f"{empty}/quotes.parquet")
    want = sorted(trading.backtest(quotes).collect())
    got = queries.backtest_streaming_job(spark, full)
    assert sorted(got.select(*tables.STATS_SCHEMA.names).collect()) == want
    assert queries.live_positions_stream(spark, full).count() > 0
    assert queries.backtest_streaming_job(spark, empty).count() == 0
    assert queries.live_positions_stream(spark, empty).count() == 0


def test_times_do_not_depend_on_the_session_zone(spark):
    rows = spark.createDataFrame([("3/8/2026 2:30",), ("2/30/2026 2:30",), (None,)], "start_date string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in rows.select(F.hour(trips.start_time())).collect()] == [2, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rejected_rows_are_named(spark, tmp_path):
    quotes = [("AA", 1, 10.0, 0), ("AA", 1, 10.0, 0), ("AA", 2, 11.0, 0), ("AA", 2, 12.0, 0), (None, 3, 1.0, 0)]
    spark.createDataFrame(quotes, tables.QUOTES_SCHEMA).write.parquet(f"{tmp_path}/quotes.parquet")
    got = queries.quote_rejects(spark, str(tmp_path)).select("symbol", "increment", "price", "reason")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("AA", 2, 11.0, "conflicting_repeat"), ("AA", 2, 12.0, "conflicting_repeat"), (None, 3, 1.0, "null_key")], key=str)
    # Made-up export lines: one good, one short, one with a bad duration.
    lines = [("f", 1, HEADER), ("f", 2, "1,60,d,s,5,e,f,6,7,Sub,z"), ("f", 3, "1,2"), ("f", 4, "1,n/a,d,s,5,e,f,6,7,Sub,z")]
    spark.createDataFrame(lines, tables.TRIP_LINES_SCHEMA).write.parquet(f"{tmp_path}/trip_lines.parquet")
    got = queries.trip_export_rejects(spark, str(tmp_path)).select("line_no", "reason")
    assert sorted(map(tuple, got.collect())) == [(3, "field_count"), (4, "bad_duration")]
